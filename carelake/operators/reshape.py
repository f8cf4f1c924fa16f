"""Reshaping between long detail rows and numbered slot families.

Slots travel as arrays: a wide slot family is an ``array<struct<code,
companion>>`` and the canonical row is an ``array<string>``.  Going long is a
projection (``inline`` of a filtered array) with no join; going wide is one
bounded aggregate per account.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.layout import POS, RepeatingGroup


def pivot_slots(
    details: DataFrame,
    keys: Sequence[str],
    seq: str,
    code: str,
    companion: str,
    slots: int,
    on_conflict: str = "error",
) -> DataFrame:
    """Long (key, 1-based sequence, code, companion) rows to one slot array per key.

    Sequence 1 lands in slot 0 (the principal), sequence n in slot n - 1;
    missing sequences leave null slots and sequences outside 1..``slots``
    are ignored.  Two different rows at one (key, sequence) are an error
    (``on_conflict='error'``) or resolved to the largest row (``'max'``).

    The rows are dealt out by key once.  Two bounded aggregates follow in the
    same tasks: per (key, sequence) the smallest and largest row (exact copies
    collapse, conflicts show as smallest != largest), then per key at most
    ``slots`` entries.  No key ever collects more than ``slots`` values,
    however many lines it has.
    """
    s = F.col(seq).try_cast("int")
    kept = details.where((s >= 1) & (s <= slots)).select(
        *keys, s.alias("__seq"), F.struct(F.col(code).alias("code"), F.col(companion).alias("companion")).alias("__v")
    )
    per_seq = kept.repartition(*keys).groupBy(*keys, "__seq").agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    pick = "__hi" if on_conflict == "max" else "__lo"
    per_key = per_seq.groupBy(*keys).agg(
        F.collect_list(F.struct("__seq", F.col(pick).alias("__v"))).alias("__e"),
        F.bool_or(~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("__conflict"),
    )
    entries = F.col("__e")
    if on_conflict == "error":
        entries = F.when(F.col("__conflict"), F.raise_error(F.lit("two different detail rows share one sequence"))).otherwise(entries)
    found = per_key.select(*keys, entries.alias("__e")).select(*keys, F.col("__e.__seq").alias("__at"), F.col("__e.__v").alias("__v"))
    # Each slot looks up the place of its sequence; a missing sequence has place 0 and leaves the slot null.
    slot_array = F.transform(F.sequence(F.lit(1), F.lit(slots)), lambda n: F.get("__v", (F.array_position("__at", n) - 1).cast("int")))
    return found.select(*keys, slot_array.alias("slots"))


def filled_slots(group: RepeatingGroup, values: str = "layout_values", seq_name: str = "SEQ", code_name: str = "code",
                 companion_name: str = "companion") -> Column:
    """The slots of ``group`` that hold a code, as structs of sequence (from 0), code and companion.

    The slots lie next to each other in the layout, so their places are computed: an expression per slot would make the
    generated code too long for the JVM to compile.
    """
    arr, first = F.col(values), POS[group.code_name(0)]
    slots = F.transform(F.sequence(F.lit(0), F.lit(group.slots - 1)), lambda n: F.struct(
        n.alias(seq_name), F.get(arr, n * 2 + first).alias(code_name), F.get(arr, n * 2 + (first + 1)).alias(companion_name),
    ))
    return F.filter(slots, lambda x: x[code_name].isNotNull())


def unpivot_paired(
    df: DataFrame,
    ids: Sequence[str | Column],
    group: RepeatingGroup,
    values: str = "layout_values",
    seq_name: str = "SEQ",
    code_name: str = "code",
    companion_name: str = "companion",
) -> DataFrame:
    """Canonical rows to one row per filled slot of ``group``.

    Each code is paired with the companion of its own slot; a slot without a
    code gives no row.  ``SEQ`` is 0 for the principal slot and n for the n-th
    secondary slot.  Pure projection: no shuffle, no join.  ``ids`` are evaluated once per row of ``df``, and each slot is
    looked at where it lies, without an array of all slots.
    """
    first = POS[group.code_name(0)]
    with_ids = df.select(F.struct(*ids).alias("__ids"), F.col(values).alias("__values"))
    slots = with_ids.select("*", F.explode(F.sequence(F.lit(0), F.lit(group.slots - 1))).alias("__slot"))
    code, companion = (F.get("__values", F.col("__slot") * 2 + at) for at in (first, first + 1))
    return slots.where(code.isNotNull()).select(
        "__ids.*", F.col("__slot").alias(seq_name), code.alias(code_name), companion.alias(companion_name)
    )


def unpivot_slots(df: DataFrame, ids: Sequence[str], columns: Sequence[str], seq_name: str = "SEQ",
                  value_name: str = "value") -> DataFrame:
    """One column family to rows (nulls kept); sequence is the family position."""
    structs = [F.struct(F.lit(i).alias(seq_name), F.col(c).alias(value_name)) for i, c in enumerate(columns)]
    return df.select(*ids, F.inline(F.array(*structs)))


def expand_codes(df: DataFrame, column: str, children: Mapping[str, Sequence[str]]) -> DataFrame:
    """Copy each row of a parent code once per child code, carrying the child code.

    Rows of other codes are not returned; union them with the result to keep
    parents.  One ``explode`` of a literal map lookup, no join.
    """
    m = F.create_map(*[x for p, cs in children.items() for x in (F.lit(p), F.array(*[F.lit(c) for c in cs]))])
    kids = F.try_element_at(m, F.col(column))
    return (
        df.where(kids.isNotNull())
        .withColumn("__child", F.explode(kids))
        .withColumn(column, F.col("__child"))
        .drop("__child")
    )
