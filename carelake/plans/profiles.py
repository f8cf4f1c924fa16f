"""Summaries of the merged deliveries: physicians and revenue centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import plain_number
from carelake.layout import REV_SLOTS
from carelake.plans.common import table, v
from carelake.plans.extracts import merge_latest
from carelake.plans.quality_report import merged_encounter_table_job
from carelake.session import broadcast_if_small
from carelake.sources.extracts import extract_rows


def physician_profile(encounters: DataFrame, physicians: DataFrame) -> DataFrame:
    """Cases, deaths, mean stay and mean charge per facility and attending physician, with name and specialty.

    Encounters are summed first; only the sums meet the physician table.
    """
    sums = encounters.groupBy("PROVNUM", "ATTMD").agg(
        F.count("*").alias("cases"), F.sum("Died").alias("deaths"), F.avg("LOS").alias("average_los"), F.avg("TOTALCLM").alias("average_charge")
    )
    known = broadcast_if_small(physicians.select(F.col("md_id").alias("ATTMD"), "md_name", "specialty"))
    return sums.join(known, "ATTMD", "left").select(
        "PROVNUM", "ATTMD", "md_name", "specialty", "cases", "deaths", "average_los", "average_charge"
    )


def revenue_lines(rows: DataFrame) -> DataFrame:
    """One row per revenue code that an encounter carries: PROVNUM, revenue_code, lines and charge.

    The fifty slots are summed by code within the row, so encounters with a code can be counted without a second shuffle.
    """
    slots = F.array(*[F.struct(v(f"REVCOD{n}").alias("code"), plain_number(v(f"CHARGE{n}")).alias("charge")) for n in range(1, REV_SLOTS + 1)])
    filled = rows.select(v("PROVNUM").alias("PROVNUM"), F.filter(slots, lambda s: s["code"].isNotNull()).alias("slots"))
    codes = filled.select("PROVNUM", "slots", F.explode(F.array_distinct(F.col("slots")["code"])).alias("revenue_code"))
    own = codes.withColumn("slots", F.filter("slots", lambda s: s["code"] == F.col("revenue_code")))
    charges = F.filter(F.col("slots")["charge"], lambda c: c.isNotNull())
    charge = F.when(F.size(charges) > 0, F.aggregate(charges, F.lit(0.0), lambda total, c: total + c))
    return own.select("PROVNUM", "revenue_code", F.size("slots").alias("lines"), charge.alias("charge"))


def revenue_center_charges(rows: DataFrame) -> DataFrame:
    """Revenue lines, encounters and charges per facility and revenue code."""
    return revenue_lines(rows).groupBy("PROVNUM", "revenue_code").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("encounters"), F.sum("charge").alias("total_charge")
    )


# ----------------------------------------------------------------------------- jobs


def physician_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return physician_profile(merged_encounter_table_job(spark, data_dir), table(spark, data_dir, "physicians"))


def revenue_center_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_center_charges(merge_latest(extract_rows(table(spark, data_dir, "extract_lines"))))
