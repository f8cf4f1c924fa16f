r"""Conversations as training texts, formatted with Spark expressions alone.

The turns of a conversation are collected and sorted, and neighbouring turns of one role are merged into a block:

    ### user: first text</turn>
    ### assistant: one text</part>another text</turn>

A backslash goes after every backslash of a text, between two neighbouring #, and between < and /, so no text can hold
a control string.  Formatting is therefore reversible, whatever people wrote.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, PART, END = "### ", ": ", "</part>", "</turn>\n"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|#(?=#)|<(?=/)", r"$0\\")


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One text per conversation from its rows (conv_id, turn, role, text).

    Returns conv_id, formatted and loss_mask: the lengths in code points of the stretches that ``formatted`` consists of,
    and whether a model should learn to write them.  That is the case for the texts of ``learned_role``, without any
    control string.

    Turns are sorted by number, then role and text, those without a number last.  Repeated rows are turns of their own.
    A null role or text counts as empty.  A row without conv_id belongs to none of the others; only equal ones meet.
    An empty table gives no row, and other columns are left out whatever their names.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64(turn))
    talks = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"), alone.alias("alone")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Where the role changes a block starts; the last entry is the end.
    changes = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
    )
    talks = talks.withColumn("starts", F.concat(changes, F.array(F.size("turns") + 1)))

    def block(start: Column, place: Column) -> Column:
        parts = F.slice("turns", start, F.get("starts", place + 1) - start)
        speaker = F.get(parts, F.lit(0))["role"]
        head = _segment(F.concat(F.lit(OPEN), F.regexp_replace(_escaped(speaker), ":(?= )", r":\\"), F.lit(BETWEEN)), F.lit(False))
        merged = F.transform(
            parts,
            lambda part, i: F.array(
                _segment(_escaped(part["text"]), speaker == learned_role),
                _segment(F.when(i + 1 == F.size(parts), END).otherwise(PART), F.lit(False)),
            ),
        )
        return F.concat(F.array(head), F.flatten(merged))

    blocks = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), block)
    segments = talks.select("conv_id", F.flatten(blocks).alias("segments"))
    return segments.select(
        "conv_id",
        F.array_join(F.col("segments")["text"], "").alias("formatted"),
        F.transform("segments", lambda s: F.struct(F.length(s["text"]).alias("n_chars"), s["learned"].alias("learned"))).alias("loss_mask"),
    )


def _plain(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, merged turns apart again."""
    turns = []
    for block in formatted.split(END)[:-1]:
        role, _, texts = block.removeprefix(OPEN).partition(BETWEEN)
        turns += [(_plain(role), _plain(text)) for text in texts.split(PART)]
    return turns


def read_learned(formatted: str, mask: list[tuple[int, bool]]) -> list[str]:
    """What stands under the loss mask, one text per stretch."""
    ends = list(accumulate(n for n, _ in mask))
    return [_plain(formatted[end - n : end]) for end, (n, learned) in zip(ends, mask) if learned]


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read the result of ``format_conversations`` back: conv_id, formatted, turns (role, text) and learned (texts)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = part.column("formatted").to_pylist()
                masks = [[(s["n_chars"], s["learned"]) for s in mask] for mask in part.column("loss_mask").to_pylist()]
                turns = [[{"role": role, "text": text} for role, text in read_turns(t)] for t in texts]
                learned = [read_learned(t, mask) for t, mask in zip(texts, masks)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), part.column("formatted"), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.list_(pa.string()))],
                    ["conv_id", "formatted", "turns", "learned"],
                )

    return formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        each, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned array<string>"
    )
