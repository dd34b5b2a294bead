"""Helpers that compare Spark results with DuckDB results as multisets of rows."""

import datetime
import math
from collections import Counter

import duckdb


def duck_rows(data_dir, sql, tables):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def canon_rows(rows):
    return Counter(tuple(canon(v) for v in row) for row in rows)


def assert_same_rows(spark_df, data_dir, sql, tables, columns=None):
    cols, expected = duck_rows(data_dir, sql, tables)
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == columns, f"columns {got_cols} != {columns}"
    assert len(got_cols) == len(cols), f"{got_cols} vs {cols}"
    got = canon_rows([tuple(r) for r in spark_df.collect()])
    want = canon_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
