"""Healthcare-associated infection scorecards from quarterly infection counts.

Counts are summed per facility, measure and rolling year; the standardized
infection ratio (observed over expected) is reported only when at least one
infection was expected.  The composite is the plain mean of a facility-year's
valid ratios.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import guarded_ratio, ratio_display, recode_exact, rolling_year
from carelake.plans.common import JobRun, table
from carelake.sources.catalog import write_by_facility
from carelake.plans.dashboard import metric_descriptions
from carelake.session import broadcast_if_small


@dataclass(frozen=True)
class InfectionConfig:
    last_year: int = 2023
    last_quarter: int = 2
    years: int = 4
    expected_floor: float = 1.0
    composite_code: str = "I"
    code_prefix: str = "I-"
    # Measure names as delivered and the code suffix each one is reported under.
    measure_relabels: dict[str, str] = field(default_factory=lambda: {
        "CDIF": "CDIFF", "SSI Colon": "SSI-CS", "SSI Hyst": "SSI-HY",
    })
    codes: tuple[str, ...] = ("I", "I-CAUTI", "I-CDIFF", "I-CLABSI", "I-MRSA", "I-SSI-CS", "I-SSI-HY")
    complete_rows: int = 7


DEFAULT = InfectionConfig()
# Counts are summed as decimals: exact, and the same whatever order rows arrive in.  Digits beyond the twelfth place
# after the point are rounded.
SUM_TYPE = "decimal(38,12)"
SCORECARD_COLUMNS = ("medicare_id", "facility_name", "facility_abbreviation", "metric_code", "metric_description",
                     "rolling_year", "sir", "sir_display", "expected_sir", "observed_c", "expected_c")


def exact_sum(c: str):
    """Sum of a double column in decimal arithmetic, so the result does not depend on row order."""
    return F.sum(F.col(c).cast(SUM_TYPE)).cast("double")


def rolling_year_sums(hai: DataFrame, cfg: InfectionConfig = DEFAULT) -> DataFrame:
    """Observed and expected sums and the guarded ratio per facility, measure and rolling year.

    One aggregate that combines map-side; a group whose values are all null
    sums to 0.
    """
    ry = rolling_year("year", "quarter_number", cfg.last_year, cfg.last_quarter, cfg.years)
    rows = hai.where(F.col("facility_id").isNotNull() & F.col("measure").isNotNull()).withColumn("rolling_year", ry)
    sums = rows.where(F.col("rolling_year").isNotNull()).groupBy("facility_id", "measure", "rolling_year").agg(
        F.coalesce(exact_sum("observed_c"), F.lit(0.0)).alias("observed_c"),
        F.coalesce(exact_sum("expected_c"), F.lit(0.0)).alias("expected_c"),
    )
    sir = guarded_ratio("observed_c", "expected_c", cfg.expected_floor)
    return sums.select(
        F.col("facility_id").alias("medicare_id"),
        F.concat(F.lit(cfg.code_prefix), recode_exact("measure", cfg.measure_relabels)).alias("metric_code"),
        "rolling_year",
        "observed_c",
        "expected_c",
        sir.alias("sir"),
        ratio_display(sir).alias("sir_display"),
    )


def composite(ratios: DataFrame, cfg: InfectionConfig = DEFAULT) -> DataFrame:
    """Unweighted mean of the valid ratios per facility-year; no row when none is valid.

    A facility-year has one ratio per measure, so its ratios are collected
    (a handful of values) and added in ascending order: the mean is then the
    same double whatever order the rows arrived in.
    """
    vals = F.array_sort(F.collect_list("sir"))
    return (
        ratios.where(F.col("sir").isNotNull())
        .groupBy("medicare_id", "rolling_year")
        .agg(vals.alias("__v"))
        .select(
            "medicare_id",
            "rolling_year",
            F.lit(cfg.composite_code).alias("metric_code"),
            (F.aggregate("__v", F.lit(0.0), lambda acc, x: acc + x) / F.size("__v")).alias("sir"),
        )
    )


def scorecard(ratios: DataFrame, facilities: DataFrame, reference_codes: DataFrame, benchmarks: DataFrame,
              cfg: InfectionConfig = DEFAULT) -> DataFrame:
    """Measure ratios and composites with facility names, descriptions and expected ratio."""
    comp = composite(ratios, cfg).select(
        "medicare_id", "metric_code", "rolling_year",
        F.lit(None).cast("double").alias("observed_c"), F.lit(None).cast("double").alias("expected_c"),
        "sir", F.col("sir").cast("string").alias("sir_display"),
    )
    rows = ratios.unionByName(comp)
    fac = broadcast_if_small(facilities.select(
        F.col("medicare_id").alias("__mid"), "facility_name", "facility_abbreviation"
    ))
    descs = broadcast_if_small(metric_descriptions(reference_codes).withColumnRenamed("metric_code", "__code"))
    exp = broadcast_if_small(
        benchmarks.where(F.col("benchmark_class").isNull()).select(F.col("metric_code").alias("__bcode"), "expected_sir")
    )
    j = (
        rows.join(fac, F.col("medicare_id") == F.col("__mid"), "left")
        .join(descs, F.col("metric_code") == F.col("__code"), "left")
        .join(exp, F.col("metric_code") == F.col("__bcode"), "left")
    )
    return j.select(*SCORECARD_COLUMNS)


def ordered_scorecard(card: DataFrame) -> DataFrame:
    return card.orderBy(*[F.asc_nulls_last(c) for c in ("facility_name", "metric_code", "rolling_year")])


def scorecard_display(card: DataFrame) -> DataFrame:
    """Report form: composite rows show 'N/A' for the observed and expected counts."""
    na = F.lit("N/A")
    return card.withColumns({
        "observed_c": F.when(F.col("observed_c").isNull(), na).otherwise(F.col("observed_c").cast("string")),
        "expected_c": F.when(F.col("expected_c").isNull(), na).otherwise(F.col("expected_c").cast("string")),
    })


def incomplete_years(card: DataFrame, cfg: InfectionConfig = DEFAULT) -> DataFrame:
    return (
        card.groupBy("medicare_id", "rolling_year")
        .agg(F.count(F.lit(1)).alias("n_metrics"))
        .where(F.col("n_metrics") < cfg.complete_rows)
    )


def slices(card: DataFrame, cfg: InfectionConfig = DEFAULT) -> DataFrame:
    return card.where(F.col("metric_code").isin(list(cfg.codes))).select(
        "facility_name", "metric_code", "rolling_year", "sir", "sir_display", "expected_sir", "observed_c", "expected_c"
    )


# ----------------------------------------------------------------------------- jobs


def _ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_year_sums(table(spark, data_dir, "hai_counts"))


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(
        _ratios(spark, data_dir),
        table(spark, data_dir, "facilities"),
        table(spark, data_dir, "reference_codes"),
        table(spark, data_dir, "metric_benchmarks"),
    )


def hai_rolling_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratios(spark, data_dir)


def hai_composite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return composite(_ratios(spark, data_dir))


def infection_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordered_scorecard(_scorecard(spark, data_dir))


def hai_incomplete_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incomplete_years(_scorecard(spark, data_dir))


def hai_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each infection code's slice as its own table partitioned by facility, and return the slices."""
    out = slices(_scorecard(spark, data_dir))
    run = JobRun(spark, "hai_slices", data_dir, ("hai_counts", "facilities", "reference_codes", "metric_benchmarks"))
    write_by_facility(out, run.path("slices"), "metric_code")
    run.finish()
    return out
