"""Shared building blocks of the jobs: table access, canonical-row helpers, materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.layout import POS
from carelake.session import read_table, run_key, shared_dir


def v(name: str, values: str = "layout_values") -> Column:
    """A canonical column, taken from the layout array."""
    return F.col(values)[POS[name]]


def job_dir(spark: SparkSession, job: str, data_dir: str, *extra: str) -> str:
    """Stable shared folder for a job over one input folder."""
    return shared_dir(spark, job, run_key(data_dir, *extra))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet folder ``path``, or no rows if it doesn't exist yet; every other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def files_version(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> int:
    """Checksum of the names, sizes and change times of the files behind ``tables``; no content is read."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


class JobRun:
    """One run of a writing job, in a shared folder of its own.

    A later run never touches the folder, so DataFrames over it stay readable.  ``finish`` records the run with the
    version of its input files; ``finished_run`` finds it again.
    """

    RUNS_SCHEMA = "inputs long, folder string, finished_at timestamp"

    def __init__(self, spark: SparkSession, job: str, data_dir: str, tables: Sequence[str]):
        self.spark = spark
        self.base = job_dir(spark, job, data_dir)
        self.folder = f"{self.base}/run-{uuid.uuid4().hex}"
        self.inputs = files_version(spark, data_dir, tables)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def finish(self) -> None:
        row = self.spark.range(1).select(
            F.lit(self.inputs).alias("inputs"), F.lit(self.folder).alias("folder"), F.current_timestamp().alias("finished_at")
        )
        row.write.mode("append").parquet(f"{self.base}/finished")


def finished_run(
    spark: SparkSession, job: str, data_dir: str, tables: Sequence[str], run: Callable[[SparkSession, str], DataFrame]
) -> str:
    """Folder of the latest finished run over the present input files; without one, ``run`` makes it."""
    base, inputs = job_dir(spark, job, data_dir), files_version(spark, data_dir, tables)

    def latest():
        runs = read_or_empty(spark, f"{base}/finished", JobRun.RUNS_SCHEMA)
        return runs.where(F.col("inputs") == inputs).agg(F.max_by("folder", "finished_at")).first()[0]

    folder = latest()
    if folder is None:
        run(spark, data_dir)
        folder = latest()
    if folder is None:
        raise RuntimeError(f"the input files of {job} changed while it ran")
    return folder


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    Cuts the lineage at a durable copy in the shared folder, so a lost
    executor never forces recomputation of the upstream plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
