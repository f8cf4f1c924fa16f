"""Loading deliveries whole or not at all.

Every delivery is checked field by field.  The rows of all deliveries without an error are staged in a new folder of the
target, where no reader looks yet.  One change of the target's list of deliveries then takes them in, so a delivery is
never seen half-loaded, and one with an error leaves no row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import plain_number
from carelake.functions.dates import is_bad_date_text
from carelake.layout import DATE_COLUMNS
from carelake.plans.common import job_dir, materialize, read_or_empty, table, v
from carelake.session import broadcast_if_small
from carelake.sources.extracts import parse_extract_lines
from carelake.sources.versions import VersionedState

CHECKS = "file_name string, data_rows bigint, malformed_lines bigint, bad_dates bigint, bad_charges bigint, accepted boolean"
ROWS = "layout_values array<string>, file_name string"


def delivery_checks(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Errors per delivery: lines that don't fit the header, invalid dates and charges that are no numbers."""
    bad_dates = sum(is_bad_date_text(v(c)).cast("int") for c in DATE_COLUMNS)
    bad_charge = v("TOTALCLM").isNotNull() & plain_number(v("TOTALCLM")).isNull()
    fits = F.col("fields_ok")
    errors = parsed.groupBy("file_name").agg(
        F.count_if(~fits).alias("malformed_lines"), F.sum(F.when(fits, bad_dates).otherwise(0)).alias("bad_dates"), F.count_if(fits & bad_charge).alias("bad_charges")
    )
    counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_rows"))
    names = ("malformed_lines", "bad_dates", "bad_charges")
    return counts.join(errors, "file_name", "left").fillna(0).select(
        "file_name", "data_rows", *names, (sum(F.col(n) for n in names) == 0).alias("accepted")
    )


class StrictTarget:
    """Encounter rows of accepted deliveries: staged folders, and the list that says which delivery is read from where."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self.deliveries = VersionedState(spark, f"{self.base}/deliveries", f"{CHECKS}, run string")

    def load(self, lines: DataFrame) -> None:
        """Check all deliveries of ``lines`` and take the accepted ones in; a delivery loaded before is replaced."""
        run = uuid.uuid4().hex
        parsed = parse_extract_lines(lines)
        checks = materialize(delivery_checks(lines, parsed), f"{self.base}/checks/{run}")
        accepted = broadcast_if_small(checks.where("accepted").select("file_name"))
        rows = parsed.join(accepted, "file_name", "left_semi").select("layout_values", "file_name").distinct()
        rows.write.parquet(f"{self.base}/rows/run={run}")
        others = self.deliveries.read().join(broadcast_if_small(checks.select("file_name")), "file_name", "left_anti")
        self.deliveries.write(others.unionByName(checks.withColumn("run", F.lit(run))))

    def rows(self) -> DataFrame:
        """Rows of the deliveries that are loaded, with their file name."""
        loaded = broadcast_if_small(self.deliveries.read().where("accepted").select("file_name", "run"))
        return read_or_empty(self.spark, f"{self.base}/rows", f"{ROWS}, run string").join(loaded, ["file_name", "run"]).select("file_name", "layout_values")

    def report(self) -> DataFrame:
        """The checks of every delivery with the rows that the target now has of it."""
        counts = self.rows().groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
        return self.deliveries.read().drop("run").join(counts, "file_name", "left").fillna(0, ["loaded_rows"])


# ----------------------------------------------------------------------------- jobs


def strict_delivery_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the strict target for ``data_dir`` and report on each."""
    target = StrictTarget(spark, job_dir(spark, "strict_delivery_load", data_dir))
    lines = table(spark, data_dir, "extract_lines")
    target.load(lines)
    return target.report().join(broadcast_if_small(lines.select("file_name").distinct()), "file_name", "left_semi")
