"""Expected-result SQL (DuckDB dialect) for the data-quality checks of the sample summary.

RE2's ``\\s`` lacks the vertical tab that Java's includes, so the blank-name
rule spells the whitespace class out.
"""

from h2olake.plans.medallion_sql import SILVER_PLV_CTE

_SUMMARY_CTE = f"""{SILVER_PLV_CTE},
summary AS (
  SELECT inseecommuneprinc, nomcommuneprinc, year, total_samples,
         compliant_samples / total_samples AS compliance_rate
  FROM (
    SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
           count(*) AS total_samples,
           sum(CAST(plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AS INTEGER)) AS compliant_samples
    FROM silver_plv GROUP BY ALL)
),
counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE year IS NULL) AS m_year,
    count(*) FILTER (WHERE year < 2016 OR year > 2025) AS u_year,
    count(*) FILTER (WHERE inseecommuneprinc IS NULL) AS m_insee,
    count(*) FILTER (WHERE inseecommuneprinc IS NOT NULL
                     AND NOT regexp_full_match(inseecommuneprinc, '(?:[0-9]{{2}}|2A|2B)[0-9]{{3}}')) AS u_insee,
    count(*) FILTER (WHERE nomcommuneprinc IS NULL) AS m_name,
    count(*) FILTER (WHERE nomcommuneprinc IS NOT NULL
                     AND regexp_full_match(nomcommuneprinc, '[ \\t\\n\\x0B\\f\\r]*')) AS u_name,
    count(*) FILTER (WHERE total_samples IS NULL) AS m_total,
    count(*) FILTER (WHERE compliance_rate IS NULL) AS m_rate,
    count(*) FILTER (WHERE compliance_rate < 0 OR compliance_rate > 1) AS u_rate
  FROM summary
),
raw_rules AS (
  SELECT 1 AS rule_no, 'year' AS column_name, n, m_year AS missing, u_year AS bad, false AS all_rows,
         'expect_column_values_to_be_between' AS expectation, 'warning' AS severity,
         2016.0 AS min_value, 2025.0 AS max_value FROM counts
  UNION ALL SELECT 2, 'inseecommuneprinc', n, 0, m_insee, true, 'expect_column_values_to_not_be_null', 'critical',
         NULL, NULL FROM counts
  UNION ALL SELECT 3, 'inseecommuneprinc', n, m_insee, u_insee, false, 'expect_column_values_to_match_regex',
         'critical', NULL, NULL FROM counts
  UNION ALL SELECT 4, 'nomcommuneprinc', n, 0, m_name, true, 'expect_column_values_to_not_be_null', 'critical',
         NULL, NULL FROM counts
  UNION ALL SELECT 5, 'nomcommuneprinc', n, m_name, u_name, false, 'expect_column_values_to_not_match_regex',
         'critical', NULL, NULL FROM counts
  UNION ALL SELECT 6, 'year', n, m_year, u_year, false, 'expect_column_values_to_be_between', 'critical',
         2016.0, 2025.0 FROM counts
  UNION ALL SELECT 7, 'total_samples', n, 0, m_total, true, 'expect_column_values_to_not_be_null', 'critical',
         NULL, NULL FROM counts
  UNION ALL SELECT 8, 'compliance_rate', n, m_rate, u_rate, false, 'expect_column_values_to_be_between', 'critical',
         0.0, 1.0 FROM counts
),
rules AS (
  SELECT rule_no, column_name, CAST(n AS BIGINT) AS element_count, CAST(missing AS BIGINT) AS missing_count,
         CAST(bad AS BIGINT) AS unexpected_count,
         CASE WHEN (CASE WHEN all_rows THEN n ELSE n - missing END) = 0 THEN 0.0
              ELSE 100.0 * bad / (CASE WHEN all_rows THEN n ELSE n - missing END) END AS unexpected_percent,
         bad = 0 AS success, expectation, severity,
         CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value
  FROM raw_rules
)"""

_RULE_COLUMNS = "rule_no, column_name, element_count, missing_count, unexpected_count, unexpected_percent, success"

EXPECT_NOT_NULL = f"WITH {_SUMMARY_CTE}\nSELECT {_RULE_COLUMNS} FROM rules WHERE rule_no IN (2, 4, 7)"

EXPECT_BETWEEN = f"WITH {_SUMMARY_CTE}\nSELECT {_RULE_COLUMNS} FROM rules WHERE rule_no IN (1, 6, 8)"

EXPECT_MATCH_REGEX = f"WITH {_SUMMARY_CTE}\nSELECT {_RULE_COLUMNS} FROM rules WHERE rule_no = 3"

EXPECT_NOT_MATCH_REGEX = f"WITH {_SUMMARY_CTE}\nSELECT {_RULE_COLUMNS} FROM rules WHERE rule_no = 5"

VALIDATE_SUITE = f"WITH {_SUMMARY_CTE}\nSELECT * FROM rules"

VALIDATION_SUMMARY = f"""WITH {_SUMMARY_CTE}
SELECT bool_and(success) AS success, CAST(count(*) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS unsuccessful,
       100.0 * count(*) FILTER (WHERE success) / count(*) AS success_percent
FROM rules"""

VALIDATE_SAMPLE_SUMMARY = f"""WITH {_SUMMARY_CTE}
SELECT rule_no, expectation, column_name, severity, CASE WHEN success THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       element_count, unexpected_count, missing_count, printf('%.2f', unexpected_percent) AS unexpected_percent_text,
       CASE WHEN (SELECT bool_and(success) FROM rules) THEN 'SUCCESS' ELSE 'FAILED' END AS suite_status,
       printf('%.1f', 100.0 * (SELECT count(*) FILTER (WHERE success) FROM rules) / 8) AS suite_percent_text
FROM rules"""

UNEXPECTED_EXAMPLES = f"""WITH {_SUMMARY_CTE},
failures AS (
  SELECT 1 AS rule_no, CAST(year AS VARCHAR) AS value FROM summary WHERE year < 2016 OR year > 2025
  UNION ALL SELECT 3, inseecommuneprinc FROM summary WHERE inseecommuneprinc IS NOT NULL
         AND NOT regexp_full_match(inseecommuneprinc, '(?:[0-9]{{2}}|2A|2B)[0-9]{{3}}')
  UNION ALL SELECT 5, nomcommuneprinc FROM summary WHERE nomcommuneprinc IS NOT NULL
         AND regexp_full_match(nomcommuneprinc, '[ \\t\\n\\x0B\\f\\r]*')
  UNION ALL SELECT 6, CAST(year AS VARCHAR) FROM summary WHERE year < 2016 OR year > 2025
  UNION ALL SELECT 8, CAST(compliance_rate AS VARCHAR) FROM summary WHERE compliance_rate < 0 OR compliance_rate > 1
),
bounded AS (
  SELECT rule_no, value, row_number() OVER (PARTITION BY rule_no ORDER BY value) AS n FROM failures
)
SELECT rule_no, CAST(count(*) AS INTEGER) AS example_count, list_sort(list(value)) AS examples
FROM bounded WHERE n <= 20 GROUP BY rule_no"""

VALIDATION_REPORT = VALIDATE_SAMPLE_SUMMARY

_COMMUNE_CODE = "regexp_full_match(inseecommuneprinc, '(?:[0-9]{2}|2A|2B)[0-9]{3}')"

PUBLISH_VALIDATED_SUMMARY = f"""WITH {_SUMMARY_CTE},
checked AS (
  SELECT inseecommuneprinc, nomcommuneprinc, year, list_filter([
    CASE WHEN year < 2016 OR year > 2025 THEN 1 END,
    CASE WHEN inseecommuneprinc IS NULL THEN 2 END,
    CASE WHEN NOT {_COMMUNE_CODE} THEN 3 END,
    CASE WHEN nomcommuneprinc IS NULL THEN 4 END,
    CASE WHEN regexp_full_match(nomcommuneprinc, '[ \\t\\n\\x0B\\f\\r]*') THEN 5 END,
    CASE WHEN year < 2016 OR year > 2025 THEN 6 END,
    CASE WHEN total_samples IS NULL THEN 7 END,
    CASE WHEN compliance_rate < 0 OR compliance_rate > 1 THEN 8 END], lambda r: r IS NOT NULL) AS broken_rules
  FROM summary
)
SELECT * FROM checked WHERE len(broken_rules) > 0"""
