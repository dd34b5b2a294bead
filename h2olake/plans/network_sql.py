"""Expected-result SQL (DuckDB dialect) for the network supply graph.

The recursive walk is bounded by the number of networks, the longest path a
shortest path can have.
"""

from h2olake.plans.medallion_sql import CLEAN_SAMPLES_CTE
from h2olake.plans.reports_sql import NETWORK_EVENTS_CTE

_CLOSURE = """
edges AS (
  SELECT DISTINCT cdreseau, cdreseauamont FROM clean_samples
  WHERE cdreseau IS NOT NULL AND cdreseauamont IS NOT NULL AND cdreseau <> cdreseauamont
),
paths(cdreseau, ancestor, hops) AS (
  SELECT cdreseau, cdreseauamont, 1 FROM edges
  UNION
  SELECT p.cdreseau, e.cdreseauamont, p.hops + 1
  FROM paths p JOIN edges e ON p.ancestor = e.cdreseau
  WHERE p.hops < (SELECT count(*) FROM (SELECT cdreseau FROM edges UNION SELECT cdreseauamont FROM edges))
),
closure AS (
  SELECT cdreseau, ancestor, CAST(min(hops) AS INTEGER) AS hops,
         ancestor NOT IN (SELECT cdreseau FROM edges) AS is_source
  FROM paths GROUP BY cdreseau, ancestor
)"""

NETWORK_UPSTREAM_ROOTS = f"WITH RECURSIVE {CLEAN_SAMPLES_CTE},{_CLOSURE}\nSELECT * FROM closure"

UPSTREAM_CONTAMINATION_EXPOSURE = f"""WITH RECURSIVE {NETWORK_EVENTS_CTE},{_CLOSURE}
SELECT c.cdreseau, e.year, CAST(count(*) AS BIGINT) AS exposed_from, CAST(sum(e.events) AS BIGINT) AS upstream_events,
       CAST(coalesce(max(o.events), 0) AS BIGINT) AS own_events
FROM closure c
JOIN network_events e ON e.cdreseau = c.ancestor
LEFT JOIN network_events o ON o.cdreseau = c.cdreseau AND o.year IS NOT DISTINCT FROM e.year
WHERE c.ancestor <> c.cdreseau
GROUP BY c.cdreseau, e.year"""
