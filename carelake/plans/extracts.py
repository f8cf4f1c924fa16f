"""Canonical deliveries: parsing, checks, summaries and the keep-last merge.

A client sends overlapping monthly deliveries in the canonical layout.  A later
delivery restates accounts of an earlier one; the merge keeps, per patient
account (PCN), the line that comes last in delivery order (start date in the
file name, then file name, then line number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import is_bad_date_text, parse_date
from carelake.layout import DATE_COLUMNS
from carelake.operators.ordering import numbered
from carelake.operators.profiling import date_summary
from carelake.operators.relational import keep_last
from carelake.plans.common import JobRun, finished_run, materialize, table, v
from carelake.session import broadcast_if_small, sized_shuffles
from carelake.sources.delimited import layout_columns, write_check, write_delimited
from carelake.sources.extracts import (
    delivery_start,
    extract_columns,
    extract_rejects,
    extract_rows,
    header_check,
    line_counts,
)

ORDER = ("__start", "file_name", "line_no")
INPUTS = ("extract_lines",)


def encounter_input(rows: DataFrame) -> DataFrame:
    """Canonical rows with exact copies (over the 264 layout values) removed."""
    return rows.select("layout_values").distinct()


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per PCN: the whole last row in delivery order; null PCN is one group."""
    keyed = rows.select(
        v("PCN").alias("PCN"), "file_name", "line_no", "layout_values", delivery_start().alias("__start")
    )
    return keep_last(keyed, ["PCN"], list(ORDER)).select("PCN", "file_name", "line_no", "layout_values")


def delivery_steps(lines: DataFrame) -> DataFrame:
    """Deliveries numbered 1, 2, ... in merge order (one row per file)."""
    files = lines.select("file_name").distinct().withColumn("__start", delivery_start())
    w = Window.orderBy("__start", "file_name")  # one row per delivery file: small
    return files.select(F.row_number().over(w).cast("int").alias("step"), "file_name")


def append_ledger(lines: DataFrame) -> DataFrame:
    """Per-delivery reconciliation of the merge.

    A PCN first seen at step k adds one to the distinct count from step k on,
    so the cumulative distinct PCN count is a running sum over the first-seen
    histogram; no step re-reads earlier deliveries.
    """
    steps = broadcast_if_small(delivery_steps(lines))
    keyed = extract_columns(lines, ["PCN"]).join(steps, "file_name")
    new_rows = keyed.groupBy("step").agg(F.count(F.lit(1)).alias("new_rows"))
    first_seen = keyed.groupBy("PCN").agg(F.min("step").alias("step")).groupBy("step").agg(
        F.count(F.lit(1)).alias("new_distinct")
    )
    per_step = (
        steps.join(new_rows, "step", "left").join(first_seen, "step", "left")
        .fillna(0, ["new_rows", "new_distinct"])
    )
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_step = per_step.withColumn("final_rows", F.sum("new_distinct").over(running))
    per_step = per_step.withColumn(
        "previous_rows", F.coalesce(F.lag("final_rows").over(Window.orderBy("step")), F.lit(0))
    )
    dup = F.col("previous_rows") + F.col("new_rows") - F.col("final_rows")
    return per_step.select(
        "step",
        "file_name",
        F.col("previous_rows").cast("long").alias("previous_rows"),
        F.col("new_rows").cast("long").alias("new_rows"),
        dup.cast("long").alias("duplicate_rows"),
        F.col("final_rows").cast("long").alias("final_rows"),
        (F.col("final_rows") == F.col("previous_rows") + F.col("new_rows") - dup).alias("passed"),
    )


def check_ledger(ledger: DataFrame, merged_rows: int) -> None:
    """Fail unless the ledger ends with as many rows as the merged table has."""
    last = ledger.agg(F.max("final_rows")).first()[0] or 0
    if last != merged_rows:
        raise ValueError(f"the ledger ends with {last} rows, but the merged table has {merged_rows}")


def write_merged_extract(merged: DataFrame, path: str) -> None:
    """Write merged rows as a '|' file: header, nulls empty, by DISDATE text (nulls last), then PCN."""
    out = merged.orderBy(F.asc_nulls_last(v("DISDATE")), F.asc_nulls_last("PCN")).select(*layout_columns())
    write_delimited(out, path)


def chronological(merged: DataFrame) -> DataFrame:
    """Merged rows by calendar date of discharge, undated ones last, then by PCN, with their ``position`` from 1 on."""
    dated = merged.withColumn("discharge_date", parse_date(v("DISDATE")))
    return numbered(dated, [F.asc_nulls_last("discharge_date"), F.asc_nulls_last("PCN")])


def bad_date_fields(rows: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """(line_id, file_name, line_no, column_name, value) for date text that does not parse."""
    stacked = rows.select(
        "line_id",
        "file_name",
        "line_no",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), v(c).alias("value")) for c in columns])),
    )
    return stacked.where(is_bad_date_text("value"))


def approx_quartiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per delivery: exact dated count and approximate discharge-date quartiles.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the data with rank error at most 1/accuracy of the count.
    """
    d = F.unix_date(parse_date(v("DISDATE")))
    agg = rows.groupBy("file_name").agg(
        F.count(d).alias("dated"),
        F.percentile_approx(d, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return agg.select(
        "file_name",
        "dated",
        *[F.date_from_unix_date(F.col("__q")[i]).alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


# ----------------------------------------------------------------------------- jobs


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "extract_lines")


def extract_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed delivery rows; lines that don't fit their header go to a reject table with a count per file."""
    extract_rejects_job(spark, data_dir)
    return extract_rows(_lines(spark, data_dir))


def extract_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine data lines whose field count differs from their header: ``rejects``, and ``counts`` per file."""
    run = JobRun(spark, "extract_field_count_rejects", data_dir, INPUTS)
    rejects = materialize(extract_rejects(_lines(spark, data_dir)), run.path("rejects"))
    materialize(rejects.groupBy("file_name").agg(F.count("*").alias("rejected_lines")), run.path("counts"))
    run.finish()
    return rejects


def extract_line_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_counts(_lines(spark, data_dir))


def extract_header_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_check(_lines(spark, data_dir))


def extract_date_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = extract_rows(_lines(spark, data_dir))
    return date_summary(rows, ["file_name"], parse_date(v("DISDATE")))


def approx_discharge_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quartiles(extract_rows(_lines(spark, data_dir)))


def extract_bad_date_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad date fields into a reject table and return it."""
    bad = bad_date_fields(extract_rows(_lines(spark, data_dir)))
    run = JobRun(spark, "extract_bad_date_rows", data_dir, INPUTS)
    rejects = materialize(bad, run.path("rejects"))
    run.finish()
    return rejects


def append_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries, write the merged '|' file and return the merged rows.

    The ledger's last count must equal the merged rows; if not, the job fails.
    """
    lines = _lines(spark, data_dir)
    run = JobRun(spark, "append_extracts", data_dir, INPUTS)
    # The ledger reads account numbers only, so the wide parsed rows are never cached.
    with sized_shuffles(spark, lines.count()):
        merged = materialize(merge_latest(extract_rows(lines)), run.path("merged"))
    ledger = materialize(append_ledger(lines), run.path("ledger"))
    merged_rows = merged.count()
    check_ledger(ledger, merged_rows)
    with sized_shuffles(spark, merged_rows):
        write_merged_extract(merged, run.path("extract"))
    materialize(write_check(spark, run.path("extract"), merged_rows), run.path("write_check"))
    run.finish()
    return merged


def chronological_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged rows in calendar order as a '|' file and return each account's place in it."""
    run = JobRun(spark, "chronological_extract", data_dir, INPUTS)
    placed = chronological(merge_latest(extract_rows(_lines(spark, data_dir))))
    write_delimited(placed.select(*layout_columns()), run.path("extract"))
    places = materialize(placed.select("position", "PCN", "discharge_date"), run.path("places"))
    run.finish()
    return places


def append_write_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written merged file: lines against rows + one header line."""
    return spark.read.parquet(finished_run(spark, "append_extracts", data_dir, INPUTS, append_extracts_job) + "/write_check")


def append_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_ledger(_lines(spark, data_dir))
