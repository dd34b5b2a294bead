"""Expected-result SQL (DuckDB dialect) for the surveillance jobs; see ``medallion_sql`` for the dialect notes."""

from h2olake.operators.feeds import LINK_COLUMNS, RESULT_COLUMNS, SAMPLE_COLUMNS
from h2olake.plans.medallion_sql import CLEAN_LINKS_CTE, CLEAN_RESULTS_CTE, CLEAN_SAMPLES_CTE, RESULT_COLUMN_NAMES, _RESULT_RULES

UNIFIED_CTE = f"""{CLEAN_RESULTS_CTE},
letters AS (
  SELECT cdparametre, min(cdparametresiseeaux) AS letter FROM clean_results
  WHERE cdparametre IS NOT NULL GROUP BY cdparametre HAVING count(DISTINCT cdparametresiseeaux) = 1
),
unified AS (
  SELECT r.*, coalesce(r.cdparametresiseeaux, l.letter, r.cdparametre) AS parameter
  FROM clean_results r LEFT JOIN letters l ON r.cdparametre = l.cdparametre
)"""

MATCHED_CTE = f"""{CLEAN_SAMPLES_CTE},{UNIFIED_CTE},
places AS (
  SELECT DISTINCT cddept, referenceprel, cdreseau, dateprel FROM clean_samples
  WHERE cdreseau IS NOT NULL AND dateprel IS NOT NULL
),
matched AS (
  SELECT u.*, p.cdreseau, p.dateprel FROM unified u JOIN places p
    ON u.cddept = p.cddept AND u.referenceprel = p.referenceprel
  WHERE u.parameter IS NOT NULL
)"""

UNIFY_PARAMETER_CODES = f"""WITH {UNIFIED_CTE}
SELECT cdparametre, cdparametresiseeaux, parameter AS unified_code, CAST(count(*) AS BIGINT) AS measurements
FROM unified GROUP BY ALL"""

SERVED_COMMUNE_COMPLIANCE = f"""WITH {CLEAN_LINKS_CTE},{CLEAN_SAMPLES_CTE},
numbered AS (SELECT *, row_number() OVER () AS id FROM clean_samples WHERE dateprel IS NOT NULL),
served AS (
  SELECT DISTINCT l.inseecommune, s.* FROM numbered s JOIN clean_links l ON s.cdreseau = l.cdreseau
  WHERE l.inseecommune IS NOT NULL AND (l.debutalim IS NULL OR l.debutalim <= s.dateprel)
)
SELECT inseecommune, CAST(year(dateprel) AS INTEGER) AS year, CAST(count(DISTINCT cdreseau) AS BIGINT) AS networks,
       CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE plvconformitebacterio = 'C' AND plvconformitechimique = 'C') AS BIGINT) AS compliant,
       count(*) FILTER (WHERE plvconformitebacterio = 'C' AND plvconformitechimique = 'C') / count(*) AS rate
FROM served GROUP BY inseecommune, year(dateprel)"""

CONTAMINATION_INCIDENTS = f"""WITH {MATCHED_CTE},
dates AS (
  SELECT cdreseau, parameter, dateprel,
         bool_or(coalesce(qualitparam = 'N', false) OR coalesce(valtraduite > limitequal, false)) AS fails
  FROM matched GROUP BY ALL
),
followed AS (
  SELECT f.*, (SELECT min(c.dateprel) FROM dates c WHERE c.cdreseau = f.cdreseau AND c.parameter = f.parameter
               AND NOT c.fails AND c.dateprel > f.dateprel) AS recovery_date
  FROM dates f WHERE fails
)
SELECT cdreseau, parameter, min(dateprel) AS first_date, max(dateprel) AS last_date,
       CAST(count(*) AS BIGINT) AS failing_dates, recovery_date,
       CAST(date_diff('day', min(dateprel), recovery_date) AS INTEGER) AS days_to_recovery
FROM followed GROUP BY cdreseau, parameter, recovery_date"""

LIMIT_CROSSING_FORECAST = f"""WITH {MATCHED_CTE},
points AS (
  SELECT *, date_diff('day', DATE '2020-01-01', dateprel) / 365.25 AS t FROM matched
  WHERE valtraduite IS NOT NULL AND isfinite(valtraduite)
),
fitted AS (
  SELECT cdreseau, parameter, min(limitequal) FILTER (WHERE isfinite(limitequal) AND limitequal > 0) AS limit_value,
         CAST(count(*) AS BIGINT) AS n, max(dateprel) AS last_date, regr_slope(valtraduite, t) AS rise,
         avg(valtraduite) + regr_slope(valtraduite, t) * (max(t) - avg(t)) AS level, count(DISTINCT dateprel) AS dates
  FROM points GROUP BY cdreseau, parameter
)
SELECT cdreseau, parameter, limit_value, n, last_date, round(rise, 9) AS slope, round(level, 9) AS expected,
       CASE WHEN rise > 0.001 * limit_value AND level <= limit_value THEN (limit_value - level) / rise END AS years_left
FROM fitted WHERE limit_value IS NOT NULL AND dates >= 3"""

_TEXT_COLUMNS = ",\n".join(
    c if c in ("refqual", "valtraduite") else f"CASE WHEN {c} IN ('-', '', 'null') THEN NULL ELSE {c} END AS {c}"
    for c in RESULT_COLUMN_NAMES
)
_TEXT_RULES = _RESULT_RULES.replace("TRY_CAST(replace(limitequal, ',', '.') AS DOUBLE) AS limitequal", "trim(limitequal, ' ') AS limitequal")
_BOUND = "([<>]=) *([0-9]+(?:[.,][0-9]+)?)(?: ([^ <>=][^<>=]*?))?"
_GROUPS = ["s1", "n1", "u1", "s2", "n2", "u2"]
_FITS = "(s1 <> '' AND s1 <> s2 AND (u1 = '' OR unit IS NULL OR lower(u1) = unit) AND (u2 = '' OR unit IS NULL OR lower(u2) = unit))"

JUDGE_TEXT_LIMITS = f"""WITH texts AS ({_TEXT_RULES}),
cleaned AS (SELECT DISTINCT {_TEXT_COLUMNS} FROM texts),
parts AS (
  SELECT *, lower(cdunitereference) AS unit,
         {", ".join(f"regexp_extract(limitequal, '^{_BOUND}(?: et {_BOUND})?$', {i}) AS {g}" for i, g in enumerate(_GROUPS, 1))}
  FROM cleaned WHERE contains(limitequal, '<=') OR contains(limitequal, '>=')
),
limits AS (
  SELECT *, {", ".join(f"CASE WHEN {_FITS} THEN CAST(replace(CASE WHEN s1 = '{s}' THEN n1 WHEN s2 = '{s}' THEN n2 END, ',', '.') AS DOUBLE) END AS {name}" for s, name in ((">=", "min_limit"), ("<=", "max_limit")))}
  FROM parts
),
judged AS (
  SELECT *, CASE WHEN valtraduite IS NOT NULL AND coalesce(min_limit, max_limit) IS NOT NULL
                 THEN coalesce(valtraduite < min_limit, false) OR coalesce(valtraduite > max_limit, false) END AS outside
  FROM limits
)
SELECT cddept, referenceprel, referenceanl, cdparametre, qualitparam, valtraduite, limitequal AS limit_text,
       min_limit, max_limit, outside, coalesce(outside, false) AND qualitparam IS DISTINCT FROM 'N' AS new_event
FROM judged"""

_VALID_COMMUNE = "regexp_full_match({c}, '([0-9]{{2}}|2A|2B)[0-9]{{3}}')"

REPAIR_COMMUNE_CODES = f"""WITH {CLEAN_SAMPLES_CTE},
codes AS (
  SELECT cdreseau, min(inseecommuneprinc) AS code, count(DISTINCT inseecommuneprinc) AS n FROM clean_samples
  WHERE {_VALID_COMMUNE.format(c='inseecommuneprinc')} AND cdreseau NOT IN ('000000000', '00000000-', '00000null')
  GROUP BY cdreseau
)
SELECT s.cddept, s.referenceprel, s.cdreseau, s.dateprel, s.inseecommuneprinc AS old_code,
       CASE WHEN n = 1 THEN code END AS new_code, CAST(coalesce(n, 0) AS BIGINT) AS candidates
FROM clean_samples s LEFT JOIN codes c ON s.cdreseau = c.cdreseau
WHERE NOT coalesce({_VALID_COMMUNE.format(c='inseecommuneprinc')}, false)"""

COMMUNE_FACT_SHEET = f"""WITH {CLEAN_LINKS_CTE},{MATCHED_CTE},
served AS (
  SELECT l.inseecommune, m.* FROM matched m JOIN clean_links l ON m.cdreseau = l.cdreseau
  WHERE l.inseecommune IS NOT NULL AND (l.debutalim IS NULL OR l.debutalim <= m.dateprel)
    AND m.valtraduite IS NOT NULL AND isfinite(m.valtraduite)
),
latest AS (SELECT inseecommune, parameter, max(dateprel) AS last_date FROM served GROUP BY ALL)
SELECT s.inseecommune, s.parameter, l.last_date, max(valtraduite) AS highest_value,
       bool_or(valtraduite > limitequal) AS above_limit
FROM served s JOIN latest l ON s.inseecommune = l.inseecommune AND s.parameter = l.parameter AND s.dateprel = l.last_date
GROUP BY ALL"""

_FAILS = "(coalesce(qualitparam = 'N', false) OR coalesce(valtraduite > limitequal, false))"

PEOPLE_EXPOSED = f"""WITH {MATCHED_CTE},
people AS (
  SELECT cdreseau, CAST(sum(p) AS BIGINT) AS people FROM (
    SELECT lpad(trim(inseecommune, ' '), 5, '0') AS c, lpad(trim(cdreseau, ' '), 9, '0') AS cdreseau, max(population) AS p
    FROM served_population WHERE population > 0 AND inseecommune IS NOT NULL AND cdreseau IS NOT NULL GROUP BY ALL
  ) GROUP BY cdreseau
),
tested AS (SELECT parameter, CAST(year(dateprel) AS INTEGER) AS year, cdreseau, bool_or{_FAILS} AS fails FROM matched GROUP BY ALL)
SELECT parameter, year, CAST(count(*) AS BIGINT) AS networks, CAST(sum(people) AS BIGINT) AS people_tested,
       CAST(coalesce(sum(people) FILTER (WHERE fails), 0) AS BIGINT) AS people_exposed,
       coalesce(sum(people) FILTER (WHERE fails), 0) / sum(people) AS share
FROM tested JOIN people USING (cdreseau) GROUP BY parameter, year"""

_DETECTION = "< *([0-9]+([.,][0-9]+)?)( .*)?"

DETECTION_LIMIT_MEANS = f"""WITH {MATCHED_CTE},
read AS (
  SELECT *, CASE WHEN regexp_full_match(rqana, '{_DETECTION}', 's')
                 THEN CAST(replace(regexp_extract(rqana, '{_DETECTION}', 1, 's'), ',', '.') AS DOUBLE) END AS dl
  FROM matched
)
SELECT cdreseau, parameter, CAST(year(dateprel) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(dl) AS BIGINT) AS undetected, avg(CASE WHEN dl IS NOT NULL THEN 0 ELSE valtraduite END) AS lower_mean,
       avg(coalesce(dl, valtraduite)) AS upper_mean
FROM read WHERE dl IS NOT NULL OR (coalesce(rqana NOT LIKE '<%', true) AND valtraduite IS NOT NULL AND isfinite(valtraduite))
GROUP BY cdreseau, parameter, year(dateprel)"""

SAMPLE_VERDICT_AUDIT = f"""WITH {CLEAN_SAMPLES_CTE},{UNIFIED_CTE},
measured AS (
  SELECT cddept, referenceprel, bool_or{_FAILS} AS fails,
         coalesce(list_sort(list(DISTINCT parameter) FILTER (WHERE {_FAILS} AND parameter IS NOT NULL)), []) AS failing_parameters
  FROM unified GROUP BY ALL
),
judged AS (
  SELECT s.cddept, s.referenceprel, cdreseau, dateprel, plvconformitebacterio, plvconformitechimique,
         CASE WHEN plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AND fails THEN 'missed failure'
              WHEN (plvconformitebacterio = 'N' OR plvconformitechimique = 'N') AND NOT fails THEN 'unexplained failure'
         END AS contradiction, failing_parameters
  FROM clean_samples s JOIN measured m ON s.cddept = m.cddept AND s.referenceprel = m.referenceprel
)
SELECT * FROM judged WHERE contradiction IS NOT NULL"""

CONTAMINATION_SOURCES = f"""WITH RECURSIVE incidents AS ({CONTAMINATION_INCIDENTS}),
{CLEAN_SAMPLES_CTE},
edges AS (
  SELECT DISTINCT cdreseau, cdreseauamont AS up FROM clean_samples WHERE cdreseau <> cdreseauamont
),
paths AS (
  SELECT cdreseau, up AS ancestor, 1 AS hops FROM edges
  UNION
  SELECT p.cdreseau, e.up, p.hops + 1 FROM paths p JOIN edges e ON p.ancestor = e.cdreseau WHERE p.hops < 12
),
ancestors AS (SELECT cdreseau, ancestor, min(hops) AS hops FROM paths WHERE ancestor <> cdreseau GROUP BY ALL),
explained AS (
  SELECT i.cdreseau, i.parameter, i.first_date, a.ancestor, u.first_date AS began,
         row_number() OVER (PARTITION BY i.cdreseau, i.parameter, i.first_date ORDER BY u.first_date, a.hops DESC, a.ancestor) AS rn,
         count(*) OVER (PARTITION BY i.cdreseau, i.parameter, i.first_date) AS n
  FROM incidents i JOIN ancestors a ON i.cdreseau = a.cdreseau
  JOIN incidents u ON u.cdreseau = a.ancestor AND u.parameter = i.parameter
  WHERE u.first_date <= i.first_date AND (u.recovery_date IS NULL OR u.recovery_date > i.first_date)
)
SELECT i.cdreseau, i.parameter, i.first_date, CAST(coalesce(n, 0) AS BIGINT) AS upstream_open, ancestor AS source_network,
       began AS source_first_date, CAST(date_diff('day', began, i.first_date) AS INTEGER) AS days_behind
FROM incidents i LEFT JOIN explained e
  ON i.cdreseau = e.cdreseau AND i.parameter = e.parameter AND i.first_date = e.first_date AND rn = 1"""


def _drift(feed: str, table: str, column: str) -> str:
    return f"""SELECT '{feed}' AS feed, '{column}' AS column_name, TRY_CAST(regexp_extract(source_file, '[0-9]{{4}}') AS INTEGER) AS year,
       CASE WHEN trim({column}, ' ') NOT IN ('', '-', 'null')
            THEN regexp_replace(regexp_replace({column}, '[0-9]', '9', 'g'), '\\p{{L}}+', 'A', 'g') END AS shape FROM {table}"""


_FEED_FIELDS = (("COM", "network_links", LINK_COLUMNS), ("PLV", "sampling_records", SAMPLE_COLUMNS), ("RESULT", "measurements", RESULT_COLUMNS))

SHIPMENT_DRIFT = f"""WITH shaped AS ({" UNION ALL ".join(_drift(feed, table, c) for feed, table, columns in _FEED_FIELDS for c in columns)}),
counted AS (SELECT feed, column_name, year, shape, count(*) AS n FROM shaped WHERE year IS NOT NULL GROUP BY ALL),
seen AS (SELECT *, shape IS NOT NULL AND year = min(year) OVER (PARTITION BY feed, column_name, shape) AS new FROM counted)
SELECT feed, column_name, year, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (WHERE shape IS NULL), 0) AS BIGINT) AS missing,
       CAST(count(shape) AS BIGINT) AS shapes, CAST(count(*) FILTER (WHERE new) AS BIGINT) AS new_shapes,
       CAST(coalesce(sum(n) FILTER (WHERE new), 0) AS BIGINT) AS new_rows
FROM seen GROUP BY feed, column_name, year"""
