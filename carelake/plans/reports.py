"""Per-facility report bundle: fourteen tables written once, partitioned by facility.

Instead of filtering every table once per facility, each report table is
computed for all rostered facilities and written in one job, partitioned by
facility; the seven infection slices are one table partitioned by code and
facility.  The bundle is read back to count rows per
(facility, report); the roster is expanded to its 14 reports with an
``explode`` so a facility without rows still lists its empty reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.relational import union_by_name
from carelake.plans import dashboard as D
from carelake.plans import infections as H
from carelake.plans.common import JobRun, finished_run, materialize, table
from carelake.sources.catalog import write_by_facility

FACILITY_REPORT_COLUMNS = ("medicare_id", "facility_name", "facility_abbreviation", "benchmark_class", "quarters_available")
TABLE_REPORTS = (
    "dashboard_2x2", "trend_table", "current_four_quarters", "current_quarter", "facility_quarters",
    "infection_scorecard", "facility",
)
HAI_PREFIX = "hai_"
INPUTS = ("facility_metrics", "quarter_metrics", "hai_counts", "facilities", "reference_codes", "metric_benchmarks")


def report_names(cfg: H.InfectionConfig = H.DEFAULT) -> list[str]:
    return list(TABLE_REPORTS) + [HAI_PREFIX + c for c in cfg.codes]


def prepared_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The sheets that several reports are made from."""
    card = H.scorecard(
        H.rolling_year_sums(table(spark, data_dir, "hai_counts")), table(spark, data_dir, "facilities"),
        table(spark, data_dir, "reference_codes"), table(spark, data_dir, "metric_benchmarks"),
    )
    return {
        "metrics": D.prepare_metrics(table(spark, data_dir, "facility_metrics")),
        "quarters": D.prepare_quarter_metrics(table(spark, data_dir, "quarter_metrics")),
        "scorecard": card,
    }


def report_tables(spark: SparkSession, data_dir: str, sheets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each report for all facilities, and the roster: every name in the facilities table."""
    metrics, quarters, card = sheets["metrics"], sheets["quarters"], sheets["scorecard"]
    facilities = table(spark, data_dir, "facilities")
    return {
        "roster": facilities.select("facility_name").where("facility_name IS NOT NULL").distinct(),
        "dashboard_2x2": D.dashboard_2x2(metrics),
        "trend_table": D.trend_table(D.trend_spine(quarters, table(spark, data_dir, "reference_codes")), quarters),
        "current_four_quarters": D.current_four_quarters(metrics),
        "current_quarter": D.current_quarter(quarters, table(spark, data_dir, "metric_benchmarks")),
        "facility_quarters": D.facility_quarters(quarters),
        "infection_scorecard": H.scorecard_display(card),
        "facility": facilities.select(*FACILITY_REPORT_COLUMNS),
        "hai": H.slices(card),
    }


def write_bundle(tables: dict[str, DataFrame], base: str) -> None:
    """Write the roster and each report restricted to rostered facilities."""
    roster = materialize(tables["roster"], f"{base}/roster")
    for name in TABLE_REPORTS:
        write_by_facility(tables[name].join(roster, "facility_name", "left_semi"), f"{base}/{name}")
    write_by_facility(tables["hai"].join(roster, "facility_name", "left_semi"), f"{base}/hai", "metric_code")


def bundle_counts(spark: SparkSession, base: str, cfg: H.InfectionConfig = H.DEFAULT) -> DataFrame:
    """(facility_name, report, rows) for every roster facility and all 14 reports, 0 included.

    Counts come from the written files; a facility matches its rows by exact name.
    """
    names = [
        spark.read.schema("facility_name string").parquet(f"{base}/{name}").select("facility_name", F.lit(name).alias("report"))
        for name in TABLE_REPORTS
    ]
    hai = spark.read.schema("facility_name string, metric_code string").parquet(f"{base}/hai")
    counts = union_by_name(*names, hai.select("facility_name", F.concat(F.lit(HAI_PREFIX), "metric_code").alias("report")))
    counts = counts.groupBy("facility_name", "report").agg(F.count("*").alias("rows"))
    grid = spark.read.parquet(f"{base}/roster").select(
        "facility_name", F.explode(F.array(*[F.lit(r) for r in report_names(cfg)])).alias("report")
    )
    return grid.join(counts, ["facility_name", "report"], "left").fillna(0, ["rows"])


def manifest(counts: DataFrame) -> DataFrame:
    """Per roster facility: reports listed, empty reports and total rows."""
    return counts.groupBy("facility_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("rows") == 0).cast("long").alias("empty_reports"),
        F.sum("rows").cast("long").alias("total_rows"),
    )


# ----------------------------------------------------------------------------- jobs


def report_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bundle and return the rows of every report per facility."""
    run = JobRun(spark, "report_bundle", data_dir, INPUTS)
    sheets = {name: materialize(df, run.path(f"sheets/{name}")) for name, df in prepared_sheets(spark, data_dir).items()}
    write_bundle(report_tables(spark, data_dir, sheets), run.path("reports"))
    run.finish()
    return bundle_counts(spark, run.path("reports"))


def report_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports of the bundle that was written last; write it if there is none for the present tables."""
    folder = finished_run(spark, "report_bundle", data_dir, INPUTS, report_fanout_job)
    return manifest(bundle_counts(spark, f"{folder}/reports"))
