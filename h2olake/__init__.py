"""h2olake: drinking-water quality monitoring on Apache Spark.

Yearly archives of public inspection files are landed, loaded as bronze
feeds, cleaned and joined into silver tables, summarised into gold
compliance reports and checked against declarative data-quality rules.
Every stage is a DataFrame operator or a job over an input folder.
"""

__version__ = "0.1.0"
