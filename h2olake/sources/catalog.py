"""Persisting DataFrames as catalog tables and reading them back.

Tables are grouped in one namespace per layer (``bronze``, ``silver``,
``gold``), carry a comment, and bronze and silver tables carry a ``quality``
property. Writing replaces any earlier version, so a rerun leaves one copy.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from h2olake.sources.files import locate

DEFAULT_FORMAT = "parquet"

# Two jobs of one application must not switch the same table at once.
_SWITCH = threading.Lock()

# Folders of the versions that this application wrote, by table.
_WRITTEN: dict[str, list[str]] = {}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(name: str, namespace: str | None) -> str:
    """``namespace.name`` unless ``name`` is already qualified or no namespace is given."""
    return name if namespace is None or "." in name else f"{namespace}.{name}"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Creates the catalog namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")


def save_table(
    df: DataFrame,
    name: str,
    namespace: str | None = None,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> str:
    """Write ``df`` as table ``namespace.name``, replacing it; returns the qualified name.

    Every version is written to a folder of its own, then the table switches to
    it. Jobs that still read the version before keep their files, and a failed
    write leaves the table as it was. Where the columns stay the same the switch is
    one step, and the table can be read at any moment. Replaced versions stay on disk
    until ``remove_replaced_versions`` or someone else removes them.
    ``bucket_by`` = (buckets, column) stores the table hash-bucketed on that
    column, so later joins on it read the table without shuffling it.
    """
    return save_version(df, name, namespace, comment, properties, fmt, partition_by, bucket_by)[0]


def save_version(
    df: DataFrame,
    name: str,
    namespace: str | None = None,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> tuple[str, DataFrame]:
    """As ``save_table``; also returns the rows written, whatever the table holds later."""
    spark = df.sparkSession
    full = qualified(name, namespace)
    if "." in full:
        ensure_namespace(spark, full.rsplit(".", 1)[0])
    version = uuid.uuid4().hex[:12]
    path, fresh = f"{_table_location(spark, full)}-{version}", f"{full}__{version}"
    writer = df.write.format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, column = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    writer.saveAsTable(fresh)
    written = spark.read.format(fmt).schema(spark.table(fresh).schema).load(path)
    with _SWITCH:
        _WRITTEN.setdefault(full, []).append(path)
        if not partition_by and table_exists(spark, full) and _same_layout(spark, full, fresh):
            # Outdated properties go first: none may vouch for the new rows.
            outdated = _properties(spark, full)
            if outdated:
                spark.sql(f"ALTER TABLE {full} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(_quote, outdated))})")
            spark.sql(f"ALTER TABLE {full} SET LOCATION {_quote(path)}")
            spark.sql(f"DROP TABLE {fresh}")  # only the name: files of a table with a path stay
            _describe(spark, full, comment, properties)
            spark.catalog.refreshTable(full)
        else:
            _describe(spark, fresh, comment, properties)
            spark.sql(f"DROP TABLE IF EXISTS {full}")
            spark.sql(f"ALTER TABLE {fresh} RENAME TO {full}")
    return full, written


def _describe(spark: SparkSession, table: str, comment: str | None, properties: Mapping[str, str] | None) -> None:
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {table} IS {_quote(comment)}")
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")


def _properties(spark: SparkSession, table: str) -> list[str]:
    """The names of the properties that someone gave the table."""
    known = ("transient", "spark.", "comment", "numFiles", "totalSize")
    return [r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if not r["key"].startswith(known)]


def _details(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _same_layout(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two tables have the same columns, format and buckets, and no partitions."""
    kept = ("Provider", "Num Buckets", "Bucket Columns", "Sort Columns", "# Partition Information")
    layouts = [[_details(spark, t).get(k) for k in kept] + [spark.table(t).schema.simpleString()] for t in (one, other)]
    return layouts[0] == layouts[1] and layouts[0][-2] is None


def stored_versions(name: str, namespace: str | None = None) -> list[str]:
    """Folders of the versions of a table that this application wrote and has not removed."""
    return list(_WRITTEN.get(qualified(name, namespace), []))


def remove_replaced_versions(spark: SparkSession, name: str, namespace: str | None = None) -> int:
    """Deletes the files of replaced versions of a table; returns how many versions went.

    Only versions that this application wrote itself are deleted, never the one the
    table shows. Call it when no job still reads an earlier version.
    """
    full = qualified(name, namespace)
    with _SWITCH:
        versions = _WRITTEN.get(full, [])
        current = _details(spark, full).get("Location", "").rstrip("/").rsplit("/", 1)[-1]
        replaced = [path for path in versions if path.rsplit("/", 1)[-1] != current]
        for path in replaced:
            filesystem, place = locate(path)
            filesystem.delete_dir(place)
            versions.remove(path)
    return len(replaced)


def _table_location(spark: SparkSession, full: str) -> str:
    """Default folder of a managed table: ``<namespace location>/<table name>``."""
    if "." in full:
        namespace, table = full.rsplit(".", 1)
        rows = spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect()
        location = next(r[1] for r in rows if r[0] == "Location")
    else:
        table = full
        location = spark.conf.get("spark.sql.warehouse.dir")
    return f"{location.rstrip('/')}/{table}"


def read_stored(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """A stored table by qualified name, or by bare name in ``namespace`` or the current one."""
    return spark.table(qualified(name, namespace))


def table_comment(spark: SparkSession, full_name: str) -> str | None:
    """The comment of a stored table, from the catalog's table metadata."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where("col_name = 'Comment'").select("data_type")
    first = rows.take(1)
    return first[0][0] if first else None


def table_property(spark: SparkSession, full_name: str, key: str) -> str | None:
    """A table property of a stored table, or None when it is not set."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {full_name} ({_quote(key)})").take(1)
    if not rows:
        return None
    value = rows[0]["value"]
    return None if value is None or "does not have property" in value else value


def table_exists(spark: SparkSession, full_name: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(full_name)
