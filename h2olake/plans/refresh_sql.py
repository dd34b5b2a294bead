"""Expected-result SQL (DuckDB dialect) for the layer refresh jobs: row counts per written table."""

from h2olake.plans.medallion_sql import (
    GOLD_ALERTS,
    GOLD_LATEST_STATUS,
    GOLD_NON_COMPLIANCE_EVENTS,
    GOLD_PARAM_STATS,
    GOLD_SAMPLE_SUMMARY,
    GOLD_TREND_PARAMETRE,
    RESULT_COLUMN_NAMES,
    SAMPLE_COLUMN_NAMES,
    SILVER_COM,
    SILVER_PLV,
    SILVER_RESULT,
)


def _count(name: str, query: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({query})"


_BRONZE = [
    _count("bronze_com", "SELECT * FROM network_links"),
    _count("bronze_plv", "SELECT * FROM sampling_records"),
    _count("bronze_result", "SELECT * FROM measurements"),
]
_SILVER = [
    _count("silver_com", SILVER_COM),
    _count("silver_plv", SILVER_PLV),
    _count("silver_result", SILVER_RESULT),
]
_GOLD = [
    _count("gold_sample_summary", GOLD_SAMPLE_SUMMARY),
    _count("gold_param_stats", GOLD_PARAM_STATS),
    _count("gold_non_compliance_events", GOLD_NON_COMPLIANCE_EVENTS),
    _count("gold_trend_parametre", GOLD_TREND_PARAMETRE),
    _count("gold_latest_status", GOLD_LATEST_STATUS),
    _count("gold_alerts", GOLD_ALERTS),
]

LOAD_BRONZE_FEEDS = "\nUNION ALL\n".join(_BRONZE)

REFRESH_SILVER = "\nUNION ALL\n".join(_SILVER)

REFRESH_GOLD = "\nUNION ALL\n".join(_GOLD)

FULL_REFRESH = "\nUNION ALL\n".join(
    _BRONZE + _SILVER + _GOLD + ["SELECT 'validation_results' AS table_name, CAST(8 AS BIGINT) AS row_count"]
)

_LINK_FEED_COLUMNS = "inseecommune, nomcommune, quartier, cdreseau, nomreseau, debutalim"

BRONZE_COM = f"SELECT {_LINK_FEED_COLUMNS} FROM network_links"

BRONZE_PLV = "SELECT " + ", ".join(SAMPLE_COLUMN_NAMES) + " FROM sampling_records"

BRONZE_RESULT = "SELECT " + ", ".join(RESULT_COLUMN_NAMES) + " FROM measurements"
