"""Expected-result SQL (DuckDB dialect) for the store after merging a new year of measurements.

After the merge the store holds every distinct cleaned measurement once, the
same rows as cleaning the whole feed.
"""

from h2olake.plans.medallion_sql import CLEAN_RESULTS

MERGE_NEW_YEAR_RESULTS = CLEAN_RESULTS
