"""Expected-result SQL (DuckDB dialect) for the row counts before and after a shipment is withdrawn."""

import re

from h2olake.plans.medallion_sql import (
    GOLD_ALERTS,
    GOLD_LATEST_STATUS,
    GOLD_NON_COMPLIANCE_EVENTS,
    GOLD_PARAM_STATS,
    GOLD_SAMPLE_SUMMARY,
    GOLD_TREND_PARAMETRE,
    SILVER_COM,
    SILVER_PLV,
    SILVER_RESULT,
)

TABLE_QUERIES = {
    "silver_com": SILVER_COM,
    "silver_plv": SILVER_PLV,
    "silver_result": SILVER_RESULT,
    "gold_sample_summary": GOLD_SAMPLE_SUMMARY,
    "gold_param_stats": GOLD_PARAM_STATS,
    "gold_non_compliance_events": GOLD_NON_COMPLIANCE_EVENTS,
    "gold_trend_parametre": GOLD_TREND_PARAMETRE,
    "gold_latest_status": GOLD_LATEST_STATUS,
    "gold_alerts": GOLD_ALERTS,
}
WITHDRAWN_YEAR = "2023"


def without_year(query: str, year: str = WITHDRAWN_YEAR) -> str:
    """The query over feeds that lack the rows of one shipment year."""
    left = f"(SELECT * FROM \\1 WHERE regexp_extract(source_file, '[0-9]{{4}}') <> '{year}')"
    return re.sub(r"(?<=FROM )(network_links|sampling_records|measurements)\b", left, query)


WITHDRAW_SHIPMENT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({query})) AS rows_before, (SELECT count(*) FROM ({without_year(query)})) AS rows_after"
    for name, query in TABLE_QUERIES.items()
)
