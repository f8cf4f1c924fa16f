"""Removal of passages that repeat across or within texts, found by overlapping windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST_ID = (1 << 63) - 1
_WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _windows(lines: Column, width: int) -> Column:
    """Two 64-bit hashes and the places of the lines of every run of ``width`` lines that aren't blank."""
    stripped = F.transform(lines, lambda x: F.btrim(x, F.lit(_WHITE)))
    hashed = F.transform(stripped, lambda x, i: F.struct(
        F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), i.alias("place"), (x != "").alias("filled"),
    ))
    filled = F.filter(hashed, lambda x: x["filled"])
    length = F.greatest(F.size(filled) - (width - 1), F.lit(0))
    # Neighbours are zipped rather than looked up by index, which would hash all lines again for every line.
    return F.transform(
        F.arrays_zip(*[F.slice(filled, k + 1, length) for k in range(width)]),
        lambda x: F.struct(
            F.xxhash64(*[x[str(k)]["a"] for k in range(width)]).alias("a"),
            F.xxhash64(*[x[str(k)]["b"] for k in range(width)]).alias("b"),
            F.array(*[x[str(k)]["place"] for k in range(width)]).alias("places"),
        ),
    )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Drop the lines of every text that belong to a later occurrence of a window of ``width`` lines.

    Lines are compared without surrounding white space, and blank lines don't count.  Occurrences are ordered by doc_id
    (null last), text and position; the first stays, and the lines that any later one covers go.  A line therefore
    only goes if an equal line stands earlier, so no line is lost from the corpus altogether.

    Returns every row and column of ``docs`` with the new ``text`` and ``lines_removed`` (which replaces a column of
    that name).  Texts with fewer lines than a window, empty texts and nulls stay as they are; a text that loses all
    its lines becomes empty.  Repeated rows (same doc_id and text) count as one text and are treated alike.
    """
    columns = [c for c in docs.columns if c != "lines_removed"]
    # The text travels as its lines, so that they are split once.
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in columns if c != "text"]).alias("row"), F.split(docs["text"], "\n").alias("lines"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64(docs["text"]).alias("key"),
    )
    found = rows.select("id", "key", F.explode(_windows(F.col("lines"), width)).alias("w")).select(
        "w.a", "w.b", F.struct("id", "key", "w.places").alias("at")
    )
    # Its own table, so that the join below can split a window that occurs very often.
    first = (
        found.groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("first < last").select("a", "b", "first").checkpoint()
    )
    later = (
        found.join(first, ["a", "b"]).where("at > first").groupBy(F.col("at.id").alias("id"), F.col("at.key").alias("key"))
        .agg(F.array_distinct(F.flatten(F.collect_list("at.places"))).alias("covered"))
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    left = F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("covered").isNull(), F.array_join("lines", "\n")).otherwise(F.regexp_replace(left, f"^[{_WHITE}]+$", ""))
    return rows.join(later, ["id", "key"], "left").select(
        *[text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns],
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("lines_removed"),
    )
