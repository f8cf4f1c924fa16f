"""What later deliveries changed: restated fields of accounts, and how complete a month was after every refresh.

An account's version in a delivery is its last line there.  Deliveries are ordered by start date, then by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import plain_number
from carelake.functions.dates import parse_date
from carelake.operators.relational import keep_last
from carelake.plans.common import table, v
from carelake.sources.extracts import delivery_start, extract_rows, layout_array


def account_versions(rows: DataFrame) -> DataFrame:
    """The last line per delivery and PCN; a null PCN is one account."""
    keyed = rows.select(v("PCN").alias("PCN"), "file_name", "line_no", "layout_values")
    return keep_last(keyed, ["PCN", "file_name"], ["line_no"])


def restated_fields(rows: DataFrame) -> DataFrame:
    """One row per layout column in which an account differs from its version in the delivery before.

    An account has one version per delivery, so the window over an account stays small however often it was delivered.
    """
    order = Window.partitionBy("PCN").orderBy(delivery_start(), "file_name")
    pairs = account_versions(rows).select(
        "PCN", "file_name", "layout_values",
        F.lag("file_name").over(order).alias("previous_file_name"), F.lag("layout_values").over(order).alias("previous_values"),
    )
    fields = F.arrays_zip(layout_array().alias("column_name"), F.col("previous_values").alias("old_value"), F.col("layout_values").alias("new_value"))
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return pairs.where("previous_file_name is not null").select("PCN", "file_name", "previous_file_name", F.inline(changed))


def month_completeness(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Accounts and charges per facility and discharge month as they stood after every refresh.

    A refresh is all deliveries of one start date.  Every version of an account holds from its refresh until the next one
    that restates the account.  Versions are first summed by that span, so only sums are repeated for the refreshes in it.
    """
    refreshes = sorted(r.start for r in lines.select(delivery_start().alias("start")).distinct().collect())  # one per date
    if not refreshes:
        refreshes = [""]
    versions = keep_last(
        rows.select(v("PCN").alias("PCN"), delivery_start().alias("since"), "file_name", "line_no", "layout_values"),
        ["PCN", "since"], ["file_name", "line_no"],
    )
    discharged = parse_date(v("DISDATE"))
    group = ["PROVNUM", "Disch_Year", "Disch_Month"]
    spans = versions.select(
        v("PROVNUM").alias("PROVNUM"), F.year(discharged).alias("Disch_Year"), F.month(discharged).alias("Disch_Month"),
        "since", F.lead("since").over(Window.partitionBy("PCN").orderBy("since")).alias("until"), plain_number(v("TOTALCLM")).alias("charge"),
    ).groupBy(*group, "since", "until").agg(F.count("*").alias("accounts"), F.sum("charge").alias("charge"))

    def holds(refresh: Column) -> Column:
        return (refresh >= F.col("since")) & (F.col("until").isNull() | (refresh < F.col("until")))

    states = spans.select(*group, F.explode(F.filter(F.array(*map(F.lit, refreshes)), holds)).alias("refresh"), "accounts", "charge")
    totals = states.groupBy(*group, "refresh").agg(F.sum("accounts").alias("accounts"), F.sum("charge").alias("total_charge"))
    final = F.max(F.when(F.col("refresh") == refreshes[-1], F.col("accounts"))).over(Window.partitionBy(*group))
    return totals.withColumn("completeness", F.col("accounts") / final)


# ----------------------------------------------------------------------------- jobs


def restatement_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated_fields(extract_rows(table(spark, data_dir, "extract_lines")))


def month_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "extract_lines")
    return month_completeness(lines, extract_rows(lines))
