"""DataFrame operators: cleaning, joins, compliance reports, validation, graphs."""
