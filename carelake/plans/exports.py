"""Check files: report tables as comma-delimited text for people to look through, proven by reading them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.relational import head
from carelake.plans import dashboard, infections
from carelake.plans.common import JobRun
from carelake.sources.delimited import read_delimited, write_delimited

INPUTS = ("quarter_metrics", "reference_codes", "hai_counts", "facilities", "metric_benchmarks")
SCORECARD_ORDER = ("facility_name", "metric_code", "rolling_year")


def without_nan(df: DataFrame) -> DataFrame:
    """NaN as null, which an export shows as an empty field."""
    numbers = [name for name, kind in df.dtypes if kind in ("double", "float")]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in numbers})


def write_checks(spark: SparkSession, exports: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write every export to a folder of its own under ``path`` and count what is read back.

    Returns export, facility_name, rows and filled_fields.  Empty text reads back as null.
    """
    found = []
    for name, df in exports.items():
        write_delimited(without_nan(df), f"{path}/{name}", ",")
        back = read_delimited(spark, f"{path}/{name}", ",", null_tokens=())
        filled = sum(F.col(f"`{c}`").isNotNull().cast("int") for c in back.columns)
        found.append(back.groupBy("facility_name").agg(F.count("*").alias("rows"), F.sum(filled).alias("filled_fields")).select(
            F.lit(name).alias("export"), "facility_name", "rows", "filled_fields"
        ))
    result = found[0]
    for counts in found[1:]:
        result = result.union(counts)
    return result


def check_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend tables and the ordered infection scorecard, show its first rows, and read all files back."""
    scorecard = infections.scorecard_display(infections.infection_scorecard_job(spark, data_dir))
    head(scorecard, SCORECARD_ORDER).show(truncate=False)
    exports = {
        "trend_table": dashboard.trend_table_job(spark, data_dir),
        "trend_spine": dashboard.trend_spine_job(spark, data_dir),
        "trend_facts": dashboard.prepare_quarter_metrics_job(spark, data_dir).drop("lu_key", "benchmark_class"),
        "infection_scorecard": scorecard,
    }
    run = JobRun(spark, "check_exports", data_dir, INPUTS)
    result = write_checks(spark, exports, run.path("exports"))
    run.finish()
    return result
