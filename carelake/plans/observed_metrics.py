"""Quarterly metrics computed from discharges: deaths, length of stay and readmissions within 30 days.

These are the observed values of the quarterly metric sheet.  The expected values are what average care would give for
the same mix of cases: every stay counts the rate of its case type over all facilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import length_of_stay, parse_date
from carelake.plans.common import table
from carelake.plans.quality_report import DIED_STATUS
from carelake.plans.split_files import seq_int
from carelake.session import broadcast_if_small

READMISSION_DAYS = 30
PATIENT = ("PROVNUM", "MRN")
STAY = (*PATIENT, "PCN", "admitted", "discharged")
CASE_TYPE_LENGTH = 3


def stays(discharges: DataFrame) -> DataFrame:
    """Distinct stays, dates parsed; one is ``fatal`` if any of its rows says that the patient died."""
    dated = discharges.select(
        *PATIENT, "PCN", parse_date("ADMDATE").alias("admitted"), parse_date("DISDATE").alias("discharged"), "STATUS"
    )
    died = F.coalesce(F.col("STATUS") == DIED_STATUS, F.lit(False))
    return dated.groupBy(*STAY).agg(F.max(died).alias("fatal"))


def with_readmissions(found: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Mark stays after which the patient was admitted again, under another account, within ``days`` days.

    Per patient and day only the smallest and the largest account admitted matter: another account exists if either is
    not the stay's own.  A range window over those days replaces a join of stays with stays, and a patient number that
    very many rows share has no more rows in it than the calendar has days.
    """
    admitted = found.where("admitted is not null").groupBy(*PATIENT, F.unix_date("admitted").alias("day")).agg(
        F.min("PCN").alias("lowest"), F.max("PCN").alias("highest")
    )
    left = found.where("discharged is not null").select(*PATIENT, F.unix_date("discharged").alias("day"), F.lit(True).alias("leaves")).distinct()
    soon = Window.partitionBy(*PATIENT).orderBy("day").rangeBetween(0, days)
    ahead = (
        admitted.unionByName(left, allowMissingColumns=True)
        .select(*PATIENT, "day", "leaves", F.min("lowest").over(soon).alias("lowest"), F.max("highest").over(soon).alias("highest"))
        .where("leaves and lowest is not null")
    )
    again = F.coalesce((F.col("lowest") != F.col("PCN")) | (F.col("highest") != F.col("PCN")), F.lit(False))
    return (
        found.withColumn("day", F.unix_date("discharged"))
        .join(ahead.drop("leaves"), [*PATIENT, "day"], "left")
        .select(*STAY, "fatal", again.alias("readmitted"))
    )


def _year_quarter(day: str) -> Column:
    return F.concat(F.year(day).cast("string"), F.lit(" Q"), F.quarter(day).cast("string"))


def _metric_sums() -> list[Column]:
    """Per metric the stays that qualify and their observed total: deaths (M), days (L) and readmissions (R)."""
    with_days, survived = F.col("admitted").isNotNull(), ~F.col("fatal")
    sums = {
        "M": (F.count(F.lit(1)), F.count_if("fatal")),
        "L": (F.count_if(with_days), F.sum(length_of_stay("admitted", "discharged"))),
        "R": (F.count_if(survived), F.count_if(survived & F.col("readmitted"))),
    }
    return [
        F.struct(F.lit(code).alias("metric_code"), n.cast("double").alias("qualified"), F.coalesce(total, F.lit(0)).cast("double").alias("observed_src")).alias(code)
        for code, (n, total) in sums.items()
    ]


def metric_totals(marked: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of the three metrics for stays with a discharge date, per facility, quarter and further ``keys``."""
    quarters = marked.where("discharged is not null").select(F.col("PROVNUM").alias("medicare_id"), _year_quarter("discharged").alias("year_quarter"), "*")
    per_group = quarters.groupBy("medicare_id", "year_quarter", *keys).agg(*_metric_sums())
    return per_group.select("medicare_id", "year_quarter", *keys, F.inline(F.array("M", "L", "R"))).where("qualified > 0")


def observed_metrics(discharges: DataFrame) -> DataFrame:
    """Observed total and average per facility, quarter and metric."""
    totals = metric_totals(with_readmissions(stays(discharges)), [])
    return totals.withColumn("average_observed", F.col("observed_src") / F.col("qualified"))


def case_types(diagnoses: DataFrame) -> DataFrame:
    """The case type of every account: the first characters of its principal diagnosis."""
    principal = diagnoses.where(seq_int("DXSQN") == 1)
    return principal.groupBy("PROVNUM", "PCN").agg(F.substring(F.min("DX"), 1, CASE_TYPE_LENGTH).alias("case_type"))


def risk_adjusted_metrics(discharges: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Observed and expected totals per facility, quarter and metric, and their ratio.

    Totals are summed per case type first, so that only these sums meet the rates.  Stays without a principal diagnosis
    are a case type of their own.
    """
    cases = with_readmissions(stays(discharges)).join(case_types(diagnoses), ["PROVNUM", "PCN"], "left")
    totals = metric_totals(cases.withColumn("case_type", F.coalesce("case_type", F.lit(""))), ["case_type"]).checkpoint()
    rates = totals.groupBy("metric_code", "case_type").agg((F.sum("observed_src") / F.sum("qualified")).alias("rate"))
    sums = totals.join(broadcast_if_small(rates), ["metric_code", "case_type"]).groupBy("medicare_id", "year_quarter", "metric_code").agg(
        F.sum("qualified").alias("qualified"), F.sum("observed_src").alias("observed_src"),
        F.sum(F.col("qualified") * F.col("rate")).alias("expected_src"),
    )
    return sums.withColumn("oe_ratio_src", F.try_divide("observed_src", "expected_src"))


# ----------------------------------------------------------------------------- jobs


def observed_quarter_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_metrics(table(spark, data_dir, "discharge_file"))


def risk_adjusted_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_adjusted_metrics(table(spark, data_dir, "discharge_file"), table(spark, data_dir, "diagnosis_file"))
