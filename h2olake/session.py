"""Session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only once it is known to be small),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions of about this size, and scan splits of the same
    # size, keep a task's working set well inside executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Target size of one shuffle partition before adaptive coalescing.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, expansion: float = 3.0) -> int:
    """Initial ``spark.sql.shuffle.partitions`` for jobs over ``input_bytes`` of Parquet.

    Whole-row deduplication and the enrichment fan-out make the largest shuffle
    a few times the compressed input (``expansion``). The count aims at
    ``PARTITION_BYTES`` per partition and at least two waves of tasks over
    ``cores``; adaptive execution then merges partitions that come out small.
    """
    by_size = int(input_bytes * expansion // PARTITION_BYTES) + 1
    return max(by_size, 2 * cores)


def build_session(master: str | None = None, app_name: str = "h2olake", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state.

    The cluster names it in ``spark.checkpoint.dir``; without that setting the
    session's warehouse folder is used, which is shared storage wherever
    tables are stored.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_h2olake_state"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory the cluster already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = state_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()
