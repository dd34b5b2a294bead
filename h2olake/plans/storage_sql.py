"""Expected-result SQL (DuckDB dialect) for storing the sample feed as a table and reading it back."""

from h2olake.plans.medallion_sql import SAMPLE_COLUMN_NAMES

TABLE_SINK = """
SELECT 'bronze.bronze_plv' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       'Données PLV' AS comment, 'bronze' AS quality
FROM sampling_records"""

TABLE_SCAN = "SELECT " + ", ".join(SAMPLE_COLUMN_NAMES) + " FROM sampling_records"
