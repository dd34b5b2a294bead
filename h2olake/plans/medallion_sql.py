"""Expected-result SQL (DuckDB dialect) for the cleaned, silver and gold layers.

Each constant is a standalone query over the landed tables registered as
views under their table names. The tests run them in DuckDB and compare the
results with the Spark jobs. Written for DuckDB's semantics: ``trim`` takes
the space character explicitly (DuckDB also strips no-break spaces), global
``regexp_replace`` needs the ``'g'`` flag, DuckDB upper-cases ``ß`` to ``ẞ``
where Spark gives ``SS``, and integer sums are cast back to BIGINT.
"""

# Cleaning CTEs shared by the queries below.

CLEAN_LINKS_CTE = """
clean_links AS (
  SELECT DISTINCT
    lpad(trim(inseecommune, ' '), 5, '0') AS inseecommune,
    replace(upper(trim(nomcommune, ' ')), 'ẞ', 'SS') AS nomcommune,
    CASE WHEN trim(quartier, ' ') IN ('-', '', 'null') THEN NULL ELSE trim(quartier, ' ') END AS quartier,
    lpad(trim(cdreseau, ' '), 9, '0') AS cdreseau,
    replace(upper(trim(nomreseau, ' ')), 'ẞ', 'SS') AS nomreseau,
    CASE WHEN regexp_full_match(debutalim, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(debutalim, '%Y-%m-%d') AS DATE) END AS debutalim
  FROM network_links
)"""

_SAMPLE_RULES = """
  SELECT
    lpad(trim(cddept, ' '), 3, '0') AS cddept,
    lpad(trim(cdreseau, ' '), 9, '0') AS cdreseau,
    lpad(trim(inseecommuneprinc, ' '), 5, '0') AS inseecommuneprinc,
    replace(upper(trim(nomcommuneprinc, ' ')), 'ẞ', 'SS') AS nomcommuneprinc,
    lpad(trim(cdreseauamont, ' '), 9, '0') AS cdreseauamont,
    replace(upper(trim(nomreseauamont, ' ')), 'ẞ', 'SS') AS nomreseauamont,
    TRY_CAST(regexp_replace(pourcentdebit, '[^0-9]', '', 'g') AS INTEGER) AS pourcentdebit,
    trim(referenceprel, ' ') AS referenceprel,
    CASE WHEN regexp_full_match(dateprel, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(dateprel, '%Y-%m-%d') AS DATE) END AS dateprel,
    regexp_replace(heureprel, '^([0-9]{2})h([0-9]{2})$', '\\1:\\2') AS heureprel,
    trim(conclusionprel, ' ') AS conclusionprel,
    trim(ugelib, ' ') AS ugelib,
    trim(distrlib, ' ') AS distrlib,
    trim(moalib, ' ') AS moalib,
    plvconformitebacterio,
    plvconformitechimique
  FROM sampling_records"""


def _nullify(cols: list[str], typed: set[str]) -> str:
    out = []
    for c in cols:
        if c in typed:
            out.append(f"    {c}")
        else:
            out.append(f"    CASE WHEN {c} IN ('-', '', 'null') THEN NULL ELSE {c} END AS {c}")
    return ",\n".join(out)


SAMPLE_COLUMN_NAMES = [
    "cddept", "cdreseau", "inseecommuneprinc", "nomcommuneprinc", "cdreseauamont", "nomreseauamont",
    "pourcentdebit", "referenceprel", "dateprel", "heureprel", "conclusionprel", "ugelib", "distrlib",
    "moalib", "plvconformitebacterio", "plvconformitechimique",
]

RESULT_COLUMN_NAMES = [
    "cddept", "referenceprel", "cdparametresiseeaux", "cdparametre", "libmajparametre", "libminparametre",
    "libwebparametre", "qualitparam", "insituana", "rqana", "cdunitereferencesiseeaux", "cdunitereference",
    "limitequal", "refqual", "valtraduite", "casparam", "referenceanl",
]

CLEAN_SAMPLES_CTE = f"""
sample_rules AS ({_SAMPLE_RULES}
),
clean_samples AS (
  SELECT DISTINCT
{_nullify(SAMPLE_COLUMN_NAMES, {"pourcentdebit", "dateprel"})}
  FROM sample_rules
)"""

_RESULT_RULES = """
  SELECT
    lpad(trim(cddept, ' '), 3, '0') AS cddept,
    trim(referenceprel, ' ') AS referenceprel,
    trim(cdparametresiseeaux, ' ') AS cdparametresiseeaux,
    trim(cdparametre, ' ') AS cdparametre,
    trim(libmajparametre, ' ') AS libmajparametre,
    trim(libminparametre, ' ') AS libminparametre,
    trim(libwebparametre, ' ') AS libwebparametre,
    replace(upper(trim(qualitparam, ' ')), 'ẞ', 'SS') AS qualitparam,
    trim(insituana, ' ') AS insituana,
    trim(rqana, ' ') AS rqana,
    trim(cdunitereferencesiseeaux, ' ') AS cdunitereferencesiseeaux,
    trim(cdunitereference, ' ') AS cdunitereference,
    TRY_CAST(replace(limitequal, ',', '.') AS DOUBLE) AS limitequal,
    TRY_CAST(replace(refqual, ',', '.') AS DOUBLE) AS refqual,
    TRY_CAST(replace(valtraduite, ',', '.') AS DOUBLE) AS valtraduite,
    trim(casparam, ' ') AS casparam,
    trim(referenceanl, ' ') AS referenceanl
  FROM measurements"""

CLEAN_RESULTS_CTE = f"""
result_rules AS ({_RESULT_RULES}
),
clean_results AS (
  SELECT DISTINCT
{_nullify(RESULT_COLUMN_NAMES, {"limitequal", "refqual", "valtraduite"})}
  FROM result_rules
)"""

SILVER_PLV_CTE = f"""{CLEAN_LINKS_CTE},{CLEAN_SAMPLES_CTE},
silver_plv AS (
  SELECT s.*, l.inseecommune, l.nomcommune, l.quartier, l.nomreseau, l.debutalim
  FROM clean_samples s LEFT JOIN clean_links l ON s.cdreseau = l.cdreseau
)"""

SILVER_RESULT_CTE = f"""{SILVER_PLV_CTE},{CLEAN_RESULTS_CTE},
silver_result AS (
  SELECT r.*, p.cdreseau, p.inseecommuneprinc, p.nomcommuneprinc, p.cdreseauamont, p.nomreseauamont,
         p.pourcentdebit, p.dateprel, p.heureprel, p.conclusionprel, p.ugelib, p.distrlib, p.moalib,
         p.plvconformitebacterio, p.plvconformitechimique, p.inseecommune, p.nomcommune, p.quartier,
         p.nomreseau, p.debutalim
  FROM clean_results r LEFT JOIN silver_plv p
    ON r.cddept = p.cddept AND r.referenceprel = p.referenceprel
)"""

EVENTS_CTE = f"""{SILVER_RESULT_CTE},
events AS (
  SELECT referenceprel, inseecommuneprinc, nomcommuneprinc, dateprel, cdparametre, libmajparametre,
         valtraduite, limitequal, qualitparam
  FROM silver_result
  WHERE coalesce(qualitparam = 'N', false) OR coalesce(valtraduite > limitequal, false)
)"""

# Queries.

SILVER_COM = f"WITH {CLEAN_LINKS_CTE}\nSELECT * FROM clean_links"

CLEAN_SAMPLES = f"WITH {CLEAN_SAMPLES_CTE}\nSELECT * FROM clean_samples"

CLEAN_RESULTS = f"WITH {CLEAN_RESULTS_CTE}\nSELECT * FROM clean_results"

SILVER_PLV = f"WITH {SILVER_PLV_CTE}\nSELECT * FROM silver_plv"

SILVER_RESULT = f"WITH {SILVER_RESULT_CTE}\nSELECT * FROM silver_result"

GOLD_SAMPLE_SUMMARY = f"""WITH {SILVER_PLV_CTE},
grouped AS (
  SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
         CAST(count(*) AS BIGINT) AS total_samples,
         CAST(sum(CAST(plvconformitebacterio = 'C' AND plvconformitechimique = 'C' AS INTEGER)) AS BIGINT)
           AS compliant_samples
  FROM silver_plv GROUP BY ALL
)
SELECT inseecommuneprinc, nomcommuneprinc, year, total_samples, compliant_samples,
       total_samples - compliant_samples AS non_compliant_samples,
       compliant_samples / total_samples AS compliance_rate
FROM grouped"""

GOLD_PARAM_STATS = f"""WITH {SILVER_RESULT_CTE},
grouped AS (
  SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year, cdparametre,
         libmajparametre,
         min(valtraduite) AS min_value, max(valtraduite) AS max_value, avg(valtraduite) AS avg_value,
         CAST(sum(CAST(valtraduite <= limitequal AND qualitparam = 'C' AS INTEGER)) AS BIGINT) AS compliant_count,
         CAST(count(*) AS BIGINT) AS n
  FROM silver_result GROUP BY ALL
)
SELECT inseecommuneprinc, nomcommuneprinc, year, cdparametre, libmajparametre, min_value, max_value,
       avg_value, compliant_count, n - compliant_count AS non_compliant_count
FROM grouped"""

GOLD_NON_COMPLIANCE_EVENTS = f"WITH {EVENTS_CTE}\nSELECT * FROM events"

GOLD_TREND_PARAMETRE = f"""WITH {SILVER_RESULT_CTE}
SELECT inseecommuneprinc, nomcommuneprinc, cdparametre, libmajparametre, dateprel, valtraduite
FROM silver_result WHERE cdparametre IN ('NO3', 'ECOLI', 'BSIR')"""

GOLD_LATEST_STATUS = f"""WITH {SILVER_RESULT_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY inseecommuneprinc, cdreseau
    ORDER BY dateprel DESC NULLS LAST, heureprel DESC NULLS LAST, nomcommuneprinc DESC NULLS LAST,
             nomreseau DESC NULLS LAST, qualitparam DESC NULLS LAST, libmajparametre DESC NULLS LAST,
             valtraduite DESC NULLS LAST, limitequal DESC NULLS LAST) AS rn
  FROM silver_result
)
SELECT inseecommuneprinc, nomcommuneprinc, cdreseau, nomreseau, dateprel, qualitparam, libmajparametre,
       valtraduite, limitequal
FROM ranked WHERE rn = 1"""

GOLD_ALERTS = f"""WITH {EVENTS_CTE}
SELECT inseecommuneprinc, nomcommuneprinc, CAST(year(dateprel) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS alerts_count, count(*) > 2 AS alert_flag
FROM events GROUP BY ALL"""
