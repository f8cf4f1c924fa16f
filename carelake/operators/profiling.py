"""Profiling, data-quality counts and reconciliation checks.

Every check returns a DataFrame.  Counts are single aggregates that combine
map-side; distributions are computed on aggregated (small) results, so a hot
value never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import days_to_timestamp_ntz


def value_distribution(df: DataFrame, fields: Mapping[str, Column] | Sequence[str],
                       drop_nulls: bool = False) -> DataFrame:
    """(field, value, rows, share) for each listed field; null is a value of its own.

    The fields are stacked with one ``inline`` and counted in one aggregate; the
    share divides by the field total over the aggregated rows.
    """
    if not isinstance(fields, Mapping):
        fields = {f: F.col(f) for f in fields}
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("field"), c.cast("string").alias("value")) for n, c in fields.items()]))
    )
    if drop_nulls:
        stacked = stacked.where(F.col("value").isNotNull())
    counts = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("field"))
    return counts.withColumn("share", F.col("rows") / total)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, position, non_null, nulls) in one pass over ``df``."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"__c{i}").alias("non_null"))
        for i, c in enumerate(cols)
    ]
    return agg.select(F.col("__n"), F.inline(F.array(*structs))).select(
        "column_name", "position", "non_null", (F.col("__n") - F.col("non_null")).alias("nulls")
    )


def array_profile(df: DataFrame, values: str, names: Sequence[str]) -> DataFrame:
    """``column_profile`` over the elements of a fixed-length array column."""
    arr = F.col(values)
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(arr[i]).alias(f"__c{i}") for i in range(len(names))])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"__c{i}").alias("non_null"))
        for i, c in enumerate(names)
    ]
    return agg.select(F.col("__n"), F.inline(F.array(*structs))).select(
        "column_name", "position", "non_null", (F.col("__n") - F.col("non_null")).alias("nulls")
    )


def duplicate_audit(df: DataFrame, keys: Sequence[str | Column], full: Sequence[str | Column] | None = None,
                    key_name: str = "key_duplicates") -> DataFrame:
    """rows, key duplicates (rows - distinct keys), full duplicates, rows left after exact-copy removal.

    Two chained aggregates, both combined map-side: distinct whole rows with
    their multiplicity, then distinct keys over those (a key is distinct over
    rows exactly when it is distinct over distinct rows).  Nulls group
    together, so they compare equal.  ``keys`` may be expressions over the
    ``full`` columns.
    """
    fcols = [F.col(c) if isinstance(c, str) else c for c in (full or df.columns)]
    kcols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return duplicate_audit_of_counts(df.groupBy(*fcols).agg(F.count(F.lit(1)).alias("copies")), kcols, "copies", key_name)


def duplicate_audit_of_counts(whole: DataFrame, keys: Sequence[str | Column], copies: str, key_name: str = "key_duplicates") -> DataFrame:
    """``duplicate_audit`` from distinct whole rows and their number of ``copies``."""
    per_key = whole.groupBy(*keys).agg(F.sum(copies).alias("__n"), F.count(F.lit(1)).alias("__v"))
    agg = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("__k"),
        F.coalesce(F.sum("__v"), F.lit(0)).cast("long").alias("__f"),
    )
    return agg.select(
        "rows",
        (F.col("rows") - F.col("__k")).alias(key_name),
        (F.col("rows") - F.col("__f")).alias("full_duplicates"),
        F.col("__f").alias("rows_after"),
    )


def date_summary(df: DataFrame, group: Sequence[str], date_col: str | Column) -> DataFrame:
    """count, mean, min, quartiles and max of a date column per group.

    Quartiles are exact and linearly interpolated at position p * (n - 1) of
    the sorted non-null dates.  They are read from a per-group histogram of
    distinct dates, so no group's values are ever collected: the histogram is
    bounded by the number of calendar days, however many rows share a date.
    Returns rows, dated, mean, min, q25, q50, q75, max (timestamps without
    time zone; all null when a group has no date).
    """
    d = F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col)
    hist = df.select(*group, d.alias("__d")).groupBy(*group, "__d").agg(F.count(F.lit(1)).alias("__n"))
    dated_n = F.when(F.col("__d").isNotNull(), F.col("__n")).otherwise(F.lit(0))
    part = Window.partitionBy(*group) if group else Window.partitionBy()
    ordered = part.orderBy(F.asc_nulls_last("__d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum(dated_n).over(ordered)).withColumn("__tot", F.sum(dated_n).over(part))

    def quantile(p: float) -> Column:
        pos = F.lit(p) * (F.col("__tot") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        v_lo = F.min(F.when(F.col("__d").isNotNull() & (F.col("__cum") > lo), F.col("__d")))
        v_hi = F.min(F.when(F.col("__d").isNotNull() & (F.col("__cum") > hi), F.col("__d")))
        frac = F.first(pos - lo)
        return days_to_timestamp_ntz(v_lo + frac * (v_hi - v_lo))

    agg = hist.groupBy(*group).agg(
        F.sum("__n").cast("long").alias("rows"),
        F.sum(dated_n).cast("long").alias("dated"),
        days_to_timestamp_ntz(F.try_divide(F.sum(F.col("__d") * F.col("__n")).cast("double"), F.sum(dated_n))).alias("mean"),
        days_to_timestamp_ntz(F.min("__d")).alias("min"),
        quantile(0.25).alias("q25"),
        quantile(0.50).alias("q50"),
        quantile(0.75).alias("q75"),
        days_to_timestamp_ntz(F.max("__d")).alias("max"),
    )
    return agg


def reconcile(checks: Sequence[tuple[str, Column, Column]], source: DataFrame) -> DataFrame:
    """(check_name, expected, actual, passed) rows computed from one-row ``source``."""
    structs = [
        F.struct(F.lit(n).alias("check_name"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
        for n, e, a in checks
    ]
    out = source.select(F.inline(F.array(*structs)))
    return out.withColumn("passed", F.col("expected") == F.col("actual"))
