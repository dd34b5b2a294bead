"""Expected-result SQL (DuckDB dialect) for the final results of the streaming jobs."""

from h2olake.plans.ingest_sql import LAND_NEW_FILES
from h2olake.plans.medallion_sql import CLEAN_RESULTS, EVENTS_CTE, GOLD_ALERTS, GOLD_LATEST_STATUS

STREAM_LAND_MEMBERS = f"SELECT target, landed_year FROM ({LAND_NEW_FILES})"

STREAM_CLEAN_MEASUREMENTS = CLEAN_RESULTS

STREAM_ALERTS = GOLD_ALERTS

STREAM_LATEST_STATUS = GOLD_LATEST_STATUS

STREAM_MONTHLY_EVENT_COUNTS = f"""WITH {EVENTS_CTE}
SELECT CAST(date_trunc('month', dateprel) AS DATE) AS month, cdparametre, CAST(count(*) AS BIGINT) AS events
FROM events WHERE dateprel IS NOT NULL GROUP BY ALL"""
