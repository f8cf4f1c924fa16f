"""Session-level helpers: shared work folders, table access, size-checked broadcast."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions larger than this are joined with a shuffle instead of a broadcast.
DEFAULT_BROADCAST_ROWS = 200_000
# Canonical rows that one task of a shuffle gets, on average, at most.
ROWS_PER_TASK = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Persistent state (merge targets, report bundles, stream checkpoints) goes
    here so that every executor and a restarted driver see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return "/".join([base.rstrip("/"), "carelake", *parts])


def run_key(*parts: str) -> str:
    """Short stable folder name for a job over a given input."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check is a bounded count (``limit(max_rows + 1)``).  Above the bound
    the frame is returned unchanged so the planner falls back to a shuffle
    join, where adaptive execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold ``settings`` in the session for a while; a stream keeps those that it was started with."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def sized_shuffles(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> AbstractContextManager[None]:
    """Let shuffles of ``rows`` wide rows have as many partitions as they need, and never fewer than the session's.

    With a fixed number of partitions, what one task reads, sorts and spills grows with the input.  Holds for queries that
    are made and run inside; adaptive execution puts partitions together that turn out small.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)})
