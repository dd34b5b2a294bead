"""Shared plumbing for the streaming jobs: state locations and running to the end of input."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from h2olake import __version__
from h2olake.session import state_root


def stream_home(spark: SparkSession, data_dir: str, name: str, shape: str = "") -> str:
    """Folder holding a streaming job's checkpoint and output, per input folder.

    It lives under the shared state folder (``spark.checkpoint.dir`` when the
    cluster sets it), so a restarted job on any machine resumes from it. The
    folder is also keyed by the library version and the query's output
    ``shape`` (its schema), so a changed query starts a new checkpoint instead
    of resuming from state it cannot read.
    """
    key = "|".join((data_dir.rstrip("/"), __version__, shape))
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{state_root(spark)}/streams/{name}-{digest}"


def run_available(query: StreamingQuery) -> None:
    """Waits until a query started with ``availableNow`` has processed all input present at start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
