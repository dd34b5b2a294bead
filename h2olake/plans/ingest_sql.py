"""Expected-result SQL (DuckDB dialect) for archive listing, routing and landing.

Landing queries state the result of a first run against the given landing
zone (``landed_files``).
"""

_BASE = "string_split(member_path, '/')[-1]"
_FEED = (
    "CASE WHEN upper({b}) LIKE '%PLV%' THEN 'PLV' WHEN upper({b}) LIKE '%COM%' THEN 'COM' "
    "WHEN upper({b}) LIKE '%RESULT%' THEN 'RESULT' ELSE 'AUTRES' END"
)

_YEAR_FILES_CTE = f"""
text_members AS (
  SELECT TRY_CAST(archive_year AS INTEGER) AS archive_year, member_path, {_BASE} AS base_name
  FROM archive_members WHERE suffix(member_path, '.txt')
),
year_files AS (
  SELECT archive_year, member_path, {_FEED.format(b='base_name')} || '/' || base_name AS target
  FROM text_members WHERE archive_year BETWEEN 2016 AND 2025
)"""

ARCHIVE_SCAN = """
WITH archives AS (
  SELECT DISTINCT TRY_CAST(year AS INTEGER) AS year, url FROM archive_manifest WHERE url IS NOT NULL
),
counts AS (
  SELECT TRY_CAST(archive_year AS INTEGER) AS year, count(*) AS n FROM archive_members GROUP BY ALL
)
SELECT a.year, a.url, CAST(coalesce(c.n, 0) AS BIGINT) AS member_count
FROM archives a LEFT JOIN counts c ON a.year = c.year"""

ARCHIVE_EXPAND = f"""
SELECT TRY_CAST(archive_year AS INTEGER) AS archive_year, member_path, {_BASE} AS base_name
FROM archive_members WHERE suffix(member_path, '.txt')"""

ROUTE_FILES = f"""
SELECT base_name, {_FEED.format(b='base_name')} AS feed
FROM (SELECT DISTINCT {_BASE} AS base_name FROM archive_members)"""

LIST_YEAR_FILES = f"WITH {_YEAR_FILES_CTE}\nSELECT * FROM year_files"

LAND_NEW_FILES = f"""WITH {_YEAR_FILES_CTE},
ranked AS (
  SELECT target, archive_year, member_path,
         row_number() OVER (PARTITION BY target ORDER BY archive_year, member_path) AS rn
  FROM year_files
)
SELECT target, CAST(archive_year AS VARCHAR) AS landed_year, member_path
FROM ranked WHERE rn = 1 AND target NOT IN (SELECT target FROM landed_files)"""

LAND_OVERWRITE_FILES = f"""WITH {_YEAR_FILES_CTE},
latest AS (SELECT target, CAST(max(archive_year) AS VARCHAR) AS landed_year FROM year_files GROUP BY target)
SELECT target, landed_year, 'incoming' AS source FROM latest
UNION ALL
SELECT target, landed_year, 'landed' FROM landed_files WHERE target NOT IN (SELECT target FROM latest)"""

INGEST_ARCHIVES = f"""WITH {_YEAR_FILES_CTE},
archives AS (SELECT DISTINCT TRY_CAST(year AS INTEGER) AS year FROM archive_manifest WHERE url IS NOT NULL),
fresh AS (
  SELECT target, CAST(min(archive_year) AS VARCHAR) AS landed_year
  FROM year_files
  WHERE archive_year IN (SELECT year FROM archives) AND target NOT IN (SELECT target FROM landed_files)
  GROUP BY target
)
SELECT target, split_part(target, '/', 1) AS feed, landed_year, false AS is_new FROM landed_files
UNION ALL
SELECT target, split_part(target, '/', 1), landed_year, true FROM fresh"""
