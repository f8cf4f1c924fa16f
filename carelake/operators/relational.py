"""Filters, joins, deduplication, unions and sorts with the report semantics.

Two-valued logic: a not-equal or NOT IN filter keeps rows whose value is null,
and join keys that are null match each other where a join says so.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose ``column`` is one of ``values``; nulls are kept."""
    return df.where(~F.coalesce(F.col(column).isin(list(values)), F.lit(False)))


def left_join_marked(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
    marker: str = "_matched",
) -> DataFrame:
    """Left join on ``keys`` that adds a boolean ``marker``: did the row find a partner.

    Key columns are taken from the left side; the right side contributes its
    other columns.  With ``null_safe`` null keys match each other.
    """
    r = right.withColumn(marker, F.lit(True))
    if null_safe:
        renamed = r.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in r.columns if c not in keys])
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        joined = left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])
    else:
        joined = left.join(r, list(keys), "left")
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def natural_left_join(left: DataFrame, right: DataFrame, marker: str = "_matched") -> DataFrame:
    """Left join on every column name the two sides share; null keys match."""
    keys = [c for c in left.columns if c in set(right.columns)]
    return left_join_marked(left, right, keys, null_safe=True, marker=marker)


def match_audit(joined: DataFrame, join_name: str, marker: str = "_matched") -> DataFrame:
    """Counts of matched output rows and unmatched left rows of a marked left join."""
    return joined.agg(
        F.lit(join_name).alias("join_name"),
        F.count_if(F.col(marker)).cast("long").alias("both"),
        F.count_if(~F.col(marker)).cast("long").alias("left_only"),
        F.lit(0).cast("long").alias("right_only"),
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the whole row that comes last in ``order``.

    Implemented as a ``max_by`` aggregate rather than a ranking window: the
    aggregate combines map-side, so a key that holds a large share of all rows
    is reduced within each input partition before the shuffle.  Null keys form
    one group.
    """
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    won = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order_key).alias("__w"))
    return won.select(*keys, *[F.col("__w")[c].alias(c) for c in payload])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; columns a frame lacks are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def select_periods(
    df: DataFrame, code_col: str, period_col: str, periods: Sequence[tuple[Sequence[str], str]]
) -> DataFrame:
    """Keep each code family at its own period: OR of (code IN family AND period = p)."""
    cond = F.lit(False)
    for codes, period in periods:
        cond = cond | (F.col(code_col).isin(list(codes)) & (F.col(period_col) == period))
    return df.where(cond)


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in a total order, for inspection."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in order]).limit(n)


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep and rename columns in one select: ``{old: new}``; other columns are dropped."""
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in mapping.items()])


def conform(df: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None,
            required: Sequence[str] = ()) -> DataFrame:
    """Fixed column order; absent columns become typed nulls, extras are dropped.

    Columns listed in ``required`` must exist; their absence fails at plan time.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    types = types or {}
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{c}`") if c in present else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in columns
    ])


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or replace columns holding constants."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def drop_null(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose ``column`` is null (empty slots)."""
    return df.where(F.col(column).isNotNull())


def cap_sequence(df: DataFrame, seq: str, limit: int, low: int = 1) -> DataFrame:
    """Keep rows whose integer sequence lies in ``low..limit``; non-integer text is dropped."""
    s = F.col(seq).try_cast("int")
    return df.where((s >= low) & (s <= limit))


def recode_columns(df: DataFrame, columns: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value recode applied to a family of columns (e.g. POA 'E' to '1')."""
    return df.replace(dict(mapping), subset=list(columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a default."""
    return df.fillna(dict(defaults))


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast text columns; strict fails the query on bad text, lenient gives null."""
    return df.withColumns({
        c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()
    })


def count_distinct(df: DataFrame, column: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(column).alias(name))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(column).distinct()
