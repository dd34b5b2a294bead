"""Expected-result SQL (DuckDB dialect) for the operational reports, column functions and flags.

Standalone queries over the landed tables registered as views under their
table names; see ``medallion_sql`` for the dialect notes.
"""

from h2olake.plans.medallion_sql import (
    CLEAN_LINKS_CTE,
    CLEAN_RESULTS_CTE,
    CLEAN_SAMPLES_CTE,
    EVENTS_CTE,
    SILVER_PLV_CTE,
    RESULT_COLUMN_NAMES,
    SAMPLE_COLUMN_NAMES,
    SILVER_RESULT_CTE,
    _RESULT_RULES,
)

_STRICT_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

# Column functions.

TRIM_TEXT = "SELECT DISTINCT referenceprel AS raw, trim(referenceprel, ' ') AS cleaned FROM measurements"

UPPER_LABEL = (
    "SELECT DISTINCT nomcommuneprinc AS raw, replace(upper(trim(nomcommuneprinc, ' ')), 'ẞ', 'SS') AS cleaned "
    "FROM sampling_records"
)

PAD_CODE = """
SELECT DISTINCT 'cddept' AS column_name, 3 AS width, cddept AS raw, lpad(trim(cddept, ' '), 3, '0') AS cleaned
FROM sampling_records
UNION ALL
SELECT DISTINCT 'inseecommuneprinc', 5, inseecommuneprinc, lpad(trim(inseecommuneprinc, ' '), 5, '0')
FROM sampling_records
UNION ALL
SELECT DISTINCT 'cdreseau', 9, cdreseau, lpad(trim(cdreseau, ' '), 9, '0') FROM sampling_records"""

NULL_IF_PLACEHOLDER = """
SELECT DISTINCT quartier AS raw,
  CASE WHEN trim(quartier, ' ') IN ('-', '', 'null') THEN NULL ELSE trim(quartier, ' ') END AS cleaned
FROM network_links"""

PARSE_DATE = f"SELECT DISTINCT dateprel AS raw, {_STRICT_DATE.format(c='dateprel')} AS parsed FROM sampling_records"

DIGITS_TO_INT = """
SELECT DISTINCT pourcentdebit AS raw, TRY_CAST(regexp_replace(pourcentdebit, '[^0-9]', '', 'g') AS INTEGER) AS parsed
FROM sampling_records"""

CLOCK_TIME = """
SELECT DISTINCT heureprel AS raw, regexp_replace(heureprel, '^([0-9]{2})h([0-9]{2})$', '\\1:\\2') AS cleaned
FROM sampling_records"""

DECIMAL_COMMA = """
SELECT DISTINCT valtraduite AS raw, TRY_CAST(replace(valtraduite, ',', '.') AS DOUBLE) AS parsed FROM measurements"""

SAMPLE_YEAR = (
    f"SELECT DISTINCT dateprel AS raw, CAST(year({_STRICT_DATE.format(c='dateprel')}) AS INTEGER) AS year "
    "FROM sampling_records"
)

# Table operators.

NULLIFY_PLACEHOLDERS = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('-', '', 'null') THEN NULL ELSE {c} END AS {c}" for c in RESULT_COLUMN_NAMES
) + " FROM measurements"

DISTINCT_ROWS = "SELECT DISTINCT " + ", ".join(SAMPLE_COLUMN_NAMES) + " FROM sampling_records"

# Compliance flags.

SAMPLE_COMPLIANCE = f"""WITH {CLEAN_SAMPLES_CTE}
SELECT cddept, referenceprel, plvconformitebacterio, plvconformitechimique,
       plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AS is_compliant
FROM clean_samples"""

MEASUREMENT_COMPLIANCE = f"""WITH {CLEAN_RESULTS_CTE}
SELECT cddept, referenceprel, referenceanl, cdparametre, valtraduite, limitequal, qualitparam,
       valtraduite <= limitequal AND qualitparam = 'C' AS is_compliant
FROM clean_results"""

# Reports.

ORPHAN_MEASUREMENTS = f"""WITH {CLEAN_SAMPLES_CTE},{CLEAN_RESULTS_CTE}
SELECT r.cddept, r.referenceprel, CAST(count(*) AS BIGINT) AS measurements,
       CAST(count(DISTINCT r.cdparametre) AS BIGINT) AS parameters
FROM clean_results r
WHERE NOT EXISTS (SELECT 1 FROM clean_samples s WHERE s.cddept = r.cddept AND s.referenceprel = r.referenceprel)
GROUP BY r.cddept, r.referenceprel"""

UNLINKED_SAMPLES = f"""WITH {CLEAN_LINKS_CTE},{CLEAN_SAMPLES_CTE}
SELECT cddept, referenceprel, cdreseau, inseecommuneprinc, dateprel
FROM clean_samples s
WHERE s.cdreseau IS NULL OR NOT EXISTS (SELECT 1 FROM clean_links l WHERE l.cdreseau = s.cdreseau)"""

PARAMETER_CATALOG = f"""WITH {CLEAN_RESULTS_CTE}
SELECT cdparametre, libmajparametre, cdunitereference, CAST(count(*) AS BIGINT) AS measurements,
       CAST(count(DISTINCT limitequal) AS BIGINT) AS distinct_limits,
       min(cdparametresiseeaux) AS first_code_alias,
       CAST(count(*) FILTER (WHERE valtraduite IS NULL) AS BIGINT) AS null_values
FROM clean_results GROUP BY ALL"""

_NO_FANOUT_SUMMARY = """
no_fanout AS (
  SELECT inseecommuneprinc, nomcommuneprinc, year, total_samples, compliant_samples,
         total_samples - compliant_samples AS non_compliant_samples,
         compliant_samples / total_samples AS compliance_rate
  FROM (
    SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
           CAST(count(*) AS BIGINT) AS total_samples,
           CAST(sum(CAST(plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AS INTEGER)) AS BIGINT)
             AS compliant_samples
    FROM clean_samples GROUP BY ALL)
)"""

SAMPLE_SUMMARY_NO_FANOUT = f"WITH {CLEAN_SAMPLES_CTE},{_NO_FANOUT_SUMMARY}\nSELECT * FROM no_fanout"

COMPLIANCE_YEAR_OVER_YEAR = f"""WITH {CLEAN_SAMPLES_CTE},{_NO_FANOUT_SUMMARY}
SELECT inseecommuneprinc, nomcommuneprinc, year, compliance_rate,
       lag(year) OVER w AS prev_year, lag(compliance_rate) OVER w AS prev_rate,
       compliance_rate - lag(compliance_rate) OVER w AS delta
FROM no_fanout
WHERE year IS NOT NULL AND inseecommuneprinc IS NOT NULL
WINDOW w AS (PARTITION BY inseecommuneprinc, nomcommuneprinc ORDER BY year)"""

COMMUNE_YEAR_SCORECARD = f"""WITH {EVENTS_CTE},
summary AS (
  SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
         CAST(count(*) AS BIGINT) AS total_samples,
         sum(CAST(plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AS INTEGER)) / count(*)
           AS compliance_rate
  FROM silver_plv GROUP BY ALL
),
ev AS (
  SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
         count(*) AS alerts_count, count(DISTINCT cdparametre) AS failing_parameters
  FROM events GROUP BY ALL
)
SELECT coalesce(s.inseecommuneprinc, e.inseecommuneprinc) AS inseecommuneprinc,
       coalesce(s.nomcommuneprinc, e.nomcommuneprinc) AS nomcommuneprinc,
       coalesce(s.year, e.year) AS year,
       s.total_samples, s.compliance_rate,
       CAST(coalesce(e.alerts_count, 0) AS BIGINT) AS alerts_count,
       coalesce(e.alerts_count, 0) > 2 AS alert_flag,
       CAST(coalesce(e.failing_parameters, 0) AS BIGINT) AS failing_parameters
FROM summary s FULL OUTER JOIN ev e
  ON s.inseecommuneprinc IS NOT DISTINCT FROM e.inseecommuneprinc
 AND s.nomcommuneprinc IS NOT DISTINCT FROM e.nomcommuneprinc
 AND s.year IS NOT DISTINCT FROM e.year"""

_DATED_RESULTS = """
sample_dates AS (SELECT DISTINCT cddept, referenceprel, dateprel FROM clean_samples WHERE dateprel IS NOT NULL),
dated AS (
  SELECT r.*, d.dateprel,
         CASE WHEN r.valtraduite IS NOT NULL AND NOT isnan(r.valtraduite) THEN r.valtraduite END AS v
  FROM clean_results r JOIN sample_dates d ON r.cddept = d.cddept AND r.referenceprel = d.referenceprel
)"""

MONTHLY_PARAMETER_MEANS = f"""WITH {CLEAN_SAMPLES_CTE},{CLEAN_RESULTS_CTE},{_DATED_RESULTS}
SELECT cddept, cdparametre, CAST(date_trunc('month', dateprel) AS DATE) AS month,
       CAST(count(v) AS BIGINT) AS n, avg(v) AS mean_value, max(v) AS max_value
FROM dated WHERE cdparametre IS NOT NULL GROUP BY ALL"""

ROLLING_NITRATE_TREND = f"""WITH {SILVER_RESULT_CTE},
monthly AS (
  SELECT inseecommuneprinc, CAST(date_trunc('month', dateprel) AS DATE) AS month,
         count(*) AS n, sum(valtraduite) AS s,
         year(dateprel) * 12 + month(dateprel) AS idx
  FROM silver_result
  WHERE cdparametre = 'NO3' AND inseecommuneprinc IS NOT NULL AND dateprel IS NOT NULL
    AND valtraduite IS NOT NULL AND NOT isnan(valtraduite)
  GROUP BY inseecommuneprinc, CAST(date_trunc('month', dateprel) AS DATE), year(dateprel) * 12 + month(dateprel)
)
SELECT inseecommuneprinc, month, CAST(n AS BIGINT) AS n, s / n AS monthly_mean,
       sum(s) OVER w / sum(n) OVER w AS rolling_mean
FROM monthly
WINDOW w AS (PARTITION BY inseecommuneprinc ORDER BY idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

FIRST_EXCEEDANCE = f"""WITH {EVENTS_CTE}
SELECT inseecommuneprinc, cdparametre, min(dateprel) AS first_date, CAST(count(*) AS BIGINT) AS exceedances,
       max(CASE WHEN limitequal > 0 AND isfinite(limitequal) AND isfinite(valtraduite)
                THEN valtraduite / limitequal END) AS max_ratio
FROM events
WHERE coalesce(valtraduite > limitequal, false) AND dateprel IS NOT NULL
GROUP BY ALL"""

WORST_EXCEEDANCE_RATIOS = f"""WITH {CLEAN_RESULTS_CTE},
ratios AS (
  SELECT DISTINCT cddept, referenceprel, referenceanl, cdparametre, valtraduite / limitequal AS ratio
  FROM clean_results
  WHERE limitequal > 0 AND isfinite(limitequal) AND isfinite(valtraduite)
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY ratio DESC, cddept NULLS FIRST, referenceprel NULLS FIRST,
                                 referenceanl NULLS FIRST, cdparametre NULLS FIRST) AS INTEGER) AS rank,
         cddept, referenceprel, referenceanl, cdparametre, ratio
  FROM ratios
)
SELECT * FROM ranked WHERE rank <= 100"""

NONCOMPLIANCE_STREAKS = f"""WITH {CLEAN_SAMPLES_CTE},
days AS (
  SELECT cdreseau, dateprel,
         bool_or(NOT coalesce(plvconformitebacterio = 'C' AND plvconformitechimique = 'C', false)) AS bad
  FROM clean_samples WHERE cdreseau IS NOT NULL AND dateprel IS NOT NULL GROUP BY ALL
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY cdreseau ORDER BY dateprel)
          - row_number() OVER (PARTITION BY cdreseau, bad ORDER BY dateprel) AS g
  FROM days
),
streaks AS (SELECT cdreseau, g, count(*) AS len, max(dateprel) AS e FROM islands WHERE bad GROUP BY ALL),
best AS (
  SELECT cdreseau, len, e FROM (
    SELECT *, row_number() OVER (PARTITION BY cdreseau ORDER BY len DESC, e DESC) AS rn FROM streaks)
  WHERE rn = 1
),
per_network AS (
  SELECT cdreseau, count(*) AS sampled_days, count(*) FILTER (WHERE bad) AS bad_days FROM days GROUP BY ALL
)
SELECT p.cdreseau, CAST(sampled_days AS BIGINT) AS sampled_days, CAST(bad_days AS BIGINT) AS bad_days,
       CAST(coalesce(b.len, 0) AS BIGINT) AS longest_streak, b.e AS streak_end
FROM per_network p LEFT JOIN best b ON p.cdreseau = b.cdreseau"""

TOP_FAILING_PARAMETERS = f"""WITH {EVENTS_CTE},
counts AS (
  SELECT CAST(year(dateprel) AS INTEGER) AS year, cdparametre, count(*) AS events
  FROM events WHERE dateprel IS NOT NULL AND cdparametre IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY events DESC, cdparametre) AS INTEGER) AS rank,
         cdparametre, CAST(events AS BIGINT) AS events
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

_SAMPLE_SIDE = [
    "cdreseau", "inseecommuneprinc", "nomcommuneprinc", "cdreseauamont", "nomreseauamont", "pourcentdebit",
    "dateprel", "heureprel", "conclusionprel", "ugelib", "distrlib", "moalib", "plvconformitebacterio",
    "plvconformitechimique",
]

NETWORK_EVENTS_CTE = f"""{SILVER_RESULT_CTE},
network_event_rows AS (
  SELECT DISTINCT {", ".join(RESULT_COLUMN_NAMES + _SAMPLE_SIDE)}
  FROM silver_result
  WHERE coalesce(qualitparam = 'N', false) OR coalesce(valtraduite > limitequal, false)
),
network_events AS (
  SELECT cdreseau, CAST(year(dateprel) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS events,
         CAST(count(DISTINCT cdparametre) AS BIGINT) AS parameters
  FROM network_event_rows GROUP BY ALL
)"""

ALERTS_BY_NETWORK = f"""WITH {NETWORK_EVENTS_CTE}
SELECT cdreseau, year, events, parameters, events > 2 AS alert_flag FROM network_events"""

NETWORK_LINK_FANOUT = f"""WITH {SILVER_PLV_CTE},
link_stats AS (
  SELECT cdreseau, count(*) AS link_count, count(DISTINCT inseecommune) AS commune_count
  FROM clean_links GROUP BY ALL
),
sample_stats AS (SELECT cdreseau, count(*) AS samples_before FROM clean_samples GROUP BY ALL),
enriched_stats AS (SELECT cdreseau, count(*) AS samples_after FROM silver_plv GROUP BY ALL),
keys AS (
  SELECT coalesce(l.cdreseau, s.cdreseau) AS cdreseau, l.link_count, l.commune_count, s.samples_before
  FROM link_stats l FULL OUTER JOIN sample_stats s ON l.cdreseau IS NOT DISTINCT FROM s.cdreseau
)
SELECT k.cdreseau, CAST(coalesce(k.link_count, 0) AS BIGINT) AS link_count,
       CAST(coalesce(k.commune_count, 0) AS BIGINT) AS commune_count,
       CAST(coalesce(k.samples_before, 0) AS BIGINT) AS samples_before,
       CAST(coalesce(e.samples_after, 0) AS BIGINT) AS samples_after
FROM keys k LEFT JOIN enriched_stats e ON k.cdreseau IS NOT DISTINCT FROM e.cdreseau"""

DEPT_YEAR_ROLLUP = f"""WITH {CLEAN_SAMPLES_CTE},
rolled AS (
  SELECT grouping(cddept, year) AS g, cddept, year, count(*) AS samples,
         count(*) FILTER (WHERE coalesce(plvconformitebacterio = 'C' AND plvconformitechimique = 'C', false))
           AS compliant
  FROM (SELECT *, CAST(year(dateprel) AS INTEGER) AS year FROM clean_samples)
  GROUP BY ROLLUP (cddept, year)
)
SELECT CASE g WHEN 0 THEN 'dept_year' WHEN 1 THEN 'dept' ELSE 'all' END AS level, cddept, year,
       CAST(samples AS BIGINT) AS samples, CAST(compliant AS BIGINT) AS compliant, compliant / samples AS rate
FROM rolled"""

LATE_ARRIVALS = f"""WITH rows AS (
  SELECT lpad(trim(cddept, ' '), 3, '0') AS cddept, trim(referenceprel, ' ') AS referenceprel,
         CAST(year({_STRICT_DATE.format(c='dateprel')}) AS INTEGER) AS sample_year,
         TRY_CAST(regexp_extract(source_file, 'plv_([0-9]{{4}})', 1) AS INTEGER) AS file_year
  FROM sampling_records
)
SELECT cddept, referenceprel, min(sample_year) AS sample_year, file_year,
       file_year - min(sample_year) AS years_late
FROM rows WHERE file_year > sample_year
GROUP BY cddept, referenceprel, file_year"""


def _duplicates(feed: str, table: str, cols: list[str]) -> str:
    col_list = ", ".join(cols)
    return f"""
SELECT '{feed}' AS feed, source_file, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(CASE WHEN nf > 1 THEN c ELSE 0 END) AS BIGINT) AS cross_file_rows
FROM (
  SELECT *, count(*) OVER (PARTITION BY {col_list}) AS nf
  FROM (SELECT {col_list}, source_file, count(*) AS c FROM {table} GROUP BY ALL)
)
GROUP BY source_file"""


_LINK_FEED_COLUMNS = ["inseecommune", "nomcommune", "quartier", "cdreseau", "nomreseau", "debutalim"]

DUPLICATE_ROWS_REPORT = "\nUNION ALL\n".join(
    [
        _duplicates("COM", "network_links", _LINK_FEED_COLUMNS),
        _duplicates("PLV", "sampling_records", SAMPLE_COLUMN_NAMES),
        _duplicates("RESULT", "measurements", RESULT_COLUMN_NAMES),
    ]
)


def _unreadable(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"({t} IS NOT NULL AND {t} NOT IN ('', '-', 'null') AND TRY_CAST(replace({t}, ',', '.') AS DOUBLE) IS NULL)"


QUARANTINE_UNPARSED_ROWS = f"""
SELECT source_file, cddept, referenceprel, referenceanl, valtraduite, limitequal,
       CASE WHEN bv AND bl THEN 'both' WHEN bv THEN 'valtraduite' ELSE 'limitequal' END AS reason
FROM (SELECT *, {_unreadable('valtraduite')} AS bv, {_unreadable('limitequal')} AS bl FROM measurements)
WHERE bv OR bl"""

APPROX_DISTINCT_COMMUNES = f"""WITH {CLEAN_SAMPLES_CTE}
SELECT cddept, CAST(year(dateprel) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(DISTINCT inseecommuneprinc) AS BIGINT) AS communes
FROM clean_samples WHERE dateprel IS NOT NULL GROUP BY ALL"""

APPROX_FREQUENT_FAILURES = f"""WITH {EVENTS_CTE},
pairs AS (SELECT inseecommuneprinc, cdparametre, count(*) AS n FROM events GROUP BY ALL)
SELECT inseecommuneprinc, cdparametre, CAST(n AS BIGINT) AS est_events
FROM pairs WHERE n * 1000 >= (SELECT count(*) FROM events)"""

CHRONIC_EXCEEDANCES = f"""WITH {CLEAN_SAMPLES_CTE},{CLEAN_RESULTS_CTE}
SELECT inseecommuneprinc, cdparametre, CAST(count(*) AS BIGINT) AS exceedances,
       CAST(count(DISTINCT year(dateprel)) AS BIGINT) AS years_exceeded,
       CAST(min(year(dateprel)) AS INTEGER) AS first_year, CAST(max(year(dateprel)) AS INTEGER) AS last_year,
       count(DISTINCT year(dateprel)) >= 3 AS chronic
FROM clean_results LEFT JOIN clean_samples USING (cddept, referenceprel)
WHERE coalesce(valtraduite > limitequal, false) AND dateprel IS NOT NULL
GROUP BY ALL"""

SAMPLING_COVERAGE_GAPS = f"""WITH {CLEAN_LINKS_CTE},{CLEAN_SAMPLES_CTE},
latest AS (SELECT max(year(dateprel)) AS y FROM clean_samples),
last_sampled AS (
  SELECT cdreseau, max(dateprel) AS last_sample_date FROM clean_samples WHERE cdreseau IS NOT NULL GROUP BY ALL
),
served AS (SELECT DISTINCT inseecommune, nomcommune, cdreseau FROM clean_links WHERE cdreseau IS NOT NULL)
SELECT s.inseecommune, s.nomcommune, s.cdreseau, l.last_sample_date,
       CAST((SELECT y FROM latest) - year(l.last_sample_date) AS INTEGER) AS years_since_last
FROM served s LEFT JOIN last_sampled l ON s.cdreseau = l.cdreseau
WHERE l.last_sample_date IS NULL OR year(l.last_sample_date) < (SELECT y FROM latest)"""

PARAMETER_EXCEEDANCE_RATES = f"""WITH {CLEAN_SAMPLES_CTE},{CLEAN_RESULTS_CTE},{_DATED_RESULTS},
grouped AS (
  SELECT cdparametre, CAST(year(dateprel) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS measurements,
         CAST(count(*) FILTER (WHERE coalesce(valtraduite > limitequal, false)) AS BIGINT) AS above_limit,
         CAST(count(*) FILTER (WHERE qualitparam = 'N') AS BIGINT) AS verdict_n
  FROM dated WHERE cdparametre IS NOT NULL GROUP BY ALL
)
SELECT cdparametre, year, measurements, above_limit, verdict_n,
       above_limit / measurements AS above_limit_rate, verdict_n / measurements AS verdict_n_rate
FROM grouped"""

UPSTREAM_FED_COMPLIANCE = f"""WITH {CLEAN_SAMPLES_CTE},
grouped AS (
  SELECT CAST(year(dateprel) AS INTEGER) AS year, coalesce(ltrim(cdreseauamont, '0') NOT IN ('', '-', 'null'), false) AS upstream_fed,
         CAST(count(*) AS BIGINT) AS samples,
         CAST(count(*) FILTER (WHERE coalesce(plvconformitebacterio = 'C' AND plvconformitechimique = 'C', false))
              AS BIGINT) AS compliant
  FROM clean_samples WHERE dateprel IS NOT NULL GROUP BY ALL
)
SELECT year, upstream_fed, samples, compliant, compliant / samples AS compliance_rate FROM grouped"""

LATE_RESULTS_IMPACT = f"""WITH {SILVER_PLV_CTE},
shipped_rules AS (
  SELECT *, TRY_CAST(regexp_extract(source_file, 'resultats_([0-9]{{4}})', 1) AS INTEGER) AS file_year
  FROM ({_RESULT_RULES.replace("FROM measurements", ", source_file FROM measurements")})
),
shipped AS (
  SELECT {", ".join(f"CASE WHEN {c} IN ('-', '', 'null') THEN NULL ELSE {c} END AS {c}"
                    if c not in ("limitequal", "refqual", "valtraduite") else c for c in RESULT_COLUMN_NAMES)},
         min(file_year) AS first_shipped
  FROM shipped_rules GROUP BY ALL
),
joined AS (
  SELECT r.*, p.inseecommuneprinc, p.nomcommuneprinc, p.dateprel
  FROM shipped r LEFT JOIN silver_plv p ON r.cddept = p.cddept AND r.referenceprel = p.referenceprel
),
per_group AS (
  SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year, count(*) AS n_all,
         count(*) FILTER (WHERE NOT coalesce(first_shipped > year(dateprel), false)) AS n_on_time
  FROM joined
  WHERE coalesce(qualitparam = 'N', false) OR coalesce(valtraduite > limitequal, false)
  GROUP BY ALL
)
SELECT year, CAST(count(*) AS BIGINT) AS groups, CAST(count(*) FILTER (WHERE n_on_time > 0) AS BIGINT) AS groups_on_time,
       CAST(count(*) FILTER (WHERE n_all <> n_on_time) AS BIGINT) AS changed_groups,
       CAST(sum(n_all - n_on_time) AS BIGINT) AS late_events
FROM per_group GROUP BY year"""
