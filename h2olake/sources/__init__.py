"""Sources and sinks: input tables, archives, CSV folders and catalog tables."""
