"""Incremental upsert of deliveries into a persistent merged table keyed by PCN.

The table consists of segments, folders that never change once written:

* every load writes one segment with the last line per delivery and PCN;
* several segments of one level are merged into one of the next level, which keeps only the latest line per PCN.

A small list says in which segment each delivery is read.  It is replaced as a whole after a segment is complete, so a
load or a merge that stops half-way changes nothing, and the next run does it again.  A read goes through a few segments
per level, however many deliveries there were.

The latest line per PCN is picked by delivery start, file name and line number, so it doesn't depend on when a delivery
arrived.  A delivery whose line count and checksum are known is skipped.  One that has changed is loaded again; the
deliveries merged with it are then read from their first segments until they are merged anew, as lines that had lost to
the changed delivery may count again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.relational import keep_last
from carelake.plans.common import job_dir, table, v
from carelake.session import broadcast_if_small
from carelake.sources.extracts import delivery_start, extract_rows
from carelake.sources.versions import VersionedState

RESULT_COLUMNS = ("PCN", "file_name", "line_no", "layout_values")
STATE_VERSION = "3"
DELIVERIES = "file_name string, lines long, checksum long, accounts long, first_segment string, segment string, level int"
# So many segments of one level are merged into one of the next.
SEGMENTS_PER_LEVEL = 8


def _latest_lines(rows: DataFrame) -> DataFrame:
    return keep_last(rows.withColumn("start", delivery_start()), ["PCN"], ["start", "file_name", "line_no"]).select(*RESULT_COLUMNS)


def _fingerprint(rows: DataFrame) -> tuple[int, int | None]:
    """Number of rows and a checksum that doesn't depend on their order."""
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*RESULT_COLUMNS))).first())


class MergeTarget:
    def __init__(self, spark: SparkSession, state_dir: str, segments_per_level: int = SEGMENTS_PER_LEVEL):
        self.spark, self.state_dir, self.segments_per_level = spark, state_dir.rstrip("/"), segments_per_level
        self.state = VersionedState(spark, f"{self.state_dir}/deliveries", DELIVERIES)

    def _rows(self, deliveries: DataFrame) -> DataFrame:
        """Stored lines of ``deliveries``, each from the segment that it is read in."""
        segments = [r.segment for r in deliveries.select("segment").distinct().collect()]  # a few per level
        if not segments:
            return self.spark.createDataFrame([], "PCN string, file_name string, line_no int, layout_values array<string>")
        stored = self.spark.read.parquet(*[f"{self.state_dir}/segments/{s}" for s in segments])
        return stored.join(broadcast_if_small(deliveries.select("file_name", "segment")), ["file_name", "segment"]).select(*RESULT_COLUMNS)

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.withColumn("segment", F.lit(name)).write.parquet(f"{self.state_dir}/segments/{name}")
        return name

    def current(self) -> DataFrame:
        """The merged table: the latest record per PCN over all loaded deliveries."""
        return _latest_lines(self._rows(self.state.read()))

    def apply(self, lines: DataFrame) -> None:
        """Load the deliveries of ``lines`` that are new or have changed, then merge levels that are full."""
        files = lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum"))
        known = self.state.read()
        new = files.join(known, ["file_name", "lines", "checksum"], "left_anti").checkpoint()
        if new.isEmpty():
            return
        names = broadcast_if_small(new.select("file_name"))
        rows = extract_rows(lines.join(names, "file_name", "left_semi")).select(v("PCN").alias("PCN"), "file_name", "line_no", "layout_values")
        segment = self._write(keep_last(rows, ["file_name", "PCN"], ["line_no"]))
        accounts = self.spark.read.parquet(f"{self.state_dir}/segments/{segment}").groupBy("file_name").agg(F.count("*").alias("accounts"))
        loaded = new.join(accounts, "file_name", "left").fillna(0, ["accounts"]).select(
            "file_name", "lines", "checksum", "accounts", F.lit(segment).alias("first_segment"), F.lit(segment).alias("segment"), F.lit(0).alias("level")
        )
        mixed = broadcast_if_small(known.join(names, "file_name", "left_semi").select("segment", F.lit(True).alias("changed")).distinct())
        kept = known.join(names, "file_name", "left_anti").join(mixed, "segment", "left").select(
            "file_name", "lines", "checksum", "accounts", "first_segment",
            F.when(F.col("changed"), F.col("first_segment")).otherwise(F.col("segment")).alias("segment"),
            F.when(F.col("changed"), 0).otherwise(F.col("level")).alias("level"),
        )
        self.state.write(kept.unionByName(loaded))
        self._merge_full_levels()

    def _merge_full_levels(self) -> None:
        level = 0
        while True:
            deliveries = self.state.read()
            here = deliveries.where(F.col("level") == level)
            if here.select("segment").distinct().count() >= self.segments_per_level:
                self._merge(deliveries, here, level + 1)
            elif deliveries.where(F.col("level") > level).isEmpty():
                return
            level += 1

    def _merge(self, deliveries: DataFrame, chosen: DataFrame, level: int) -> None:
        """Put the latest lines of the ``chosen`` deliveries into one segment; nothing changes unless it holds them all."""
        latest = _latest_lines(self._rows(chosen))
        segment = self._write(latest)
        if _fingerprint(latest) != _fingerprint(self.spark.read.parquet(f"{self.state_dir}/segments/{segment}")):
            raise ValueError(f"segment {segment} doesn't hold the rows that it was merged from")
        names = broadcast_if_small(chosen.select("file_name", F.lit(True).alias("moved")))
        self.state.write(deliveries.join(names, "file_name", "left").select(
            "file_name", "lines", "checksum", "accounts", "first_segment",
            F.when(F.col("moved"), segment).otherwise(F.col("segment")).alias("segment"),
            F.when(F.col("moved"), level).otherwise(F.col("level")).alias("level"),
        ))

    def compact(self) -> None:
        """Merge everything into one segment without superseded lines, unless that is done already."""
        deliveries = self.state.read()
        state = deliveries.agg(F.count_distinct("segment").alias("segments"), F.max("level").alias("level")).first()
        if state.segments > 1 or state.level == 0:
            self._merge(deliveries, deliveries, (state.level or 0) + 1)

    def contributions(self) -> DataFrame:
        """Accounts per delivery: delivered, still current, and superseded by other deliveries."""
        current = self.current().groupBy("file_name").agg(F.count("*").alias("current_accounts"))
        return self.state.read().join(current, "file_name", "left").fillna(0, ["current_accounts"]).select(
            "file_name", F.col("accounts").alias("delivered_accounts"), "current_accounts",
            (F.col("accounts") - F.col("current_accounts")).alias("superseded_accounts"),
        )


def incremental_merge(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Apply the deliveries of ``lines`` that the target doesn't have yet; return the merged table."""
    target = MergeTarget(spark, state_dir)
    target.apply(lines)
    return target.current()


def _state_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "incremental_extract_merge", data_dir, STATE_VERSION)


def incremental_extract_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the persistent target for ``data_dir`` and return it."""
    return incremental_merge(spark, table(spark, data_dir, "extract_lines"), _state_dir(spark, data_dir))


def compact_merged_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the persistent target up to date, compact it and show what each delivery still contributes."""
    target = MergeTarget(spark, _state_dir(spark, data_dir))
    target.apply(table(spark, data_dir, "extract_lines"))
    target.compact()
    return target.contributions()
