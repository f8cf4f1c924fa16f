"""Sampling of documents whose words are distributed like those of a target, by importance weights.

Word sequences are counted in hashed buckets, once over all documents and once over the target.  A document's weight is
the mean log ratio of the two shares over its sequences, and documents are drawn without replacement by the Gumbel rule:
each gets its weight plus a random number that depends only on its id, and the highest sums win.

Texts repeat many lines, so they are cut at line breaks first.  The sequences of every distinct line are hashed once and
count as often as the line occurs; sequences that run across a line break are added separately.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.ordering import numbered

BUCKETS = 10_000
# Lines that make up more than one in so many of all lines are joined by broadcast; there are at most so many of them.
HOT_SHARE = 5_000
# UTF-8 bytes of words: digits, letters in lower case and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GUMBEL_STEPS = 1 << 32


def _buckets(words: list[bytes], longest: int, buckets: int) -> list[int]:
    """Buckets of all runs of one to ``longest`` words."""
    found = [crc32(word) % buckets for word in words]
    for size in range(2, longest + 1):
        found += [crc32(b" ".join(words[i : i + size])) % buckets for i in range(len(words) - size + 1)]
    return found


def _crossing(text: bytes, longest: int, buckets: int) -> list[int]:
    """Buckets of the runs that stand on more than one line."""
    edge = longest - 1
    near: list[tuple[int, bytes | None]] = []  # the words near line breaks with their lines; None stands for all between
    for number, line in enumerate(text.lower().split(b"\n")):
        words = _WORD.findall(line)
        near += [(number, word) for word in (words if len(words) <= 2 * edge else [*words[:edge], None, *words[-edge:]])]
    found: list[int] = []
    for start, (number, first) in enumerate(near):
        run = [first]
        for last_number, word in near[start + 1 : start + longest]:
            if run[-1] is None or word is None:
                break
            run.append(word)
            if last_number != number:
                found.append(crc32(b" ".join(run)) % buckets)
    return found


def _hashed(lines: DataFrame, longest: int, buckets: int) -> DataFrame:
    """line_a, line_b, occurrences, n_words and the buckets of every distinct line of ``lines``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_WORD.findall(line.as_py().lower()) for line in batch.column("line")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_a"), batch.column("line_b"), batch.column("occurrences"), pa.array(map(len, words), pa.int64()),
                 pa.array([_buckets(w, longest, buckets) for w in words], pa.list_(pa.int32()))],
                ["line_a", "line_b", "occurrences", "n_words", "found"],
            )

    distinct = lines.groupBy("line").agg(F.count("*").alias("occurrences"))
    return distinct.select(*_line_key(), "occurrences", F.col("line").cast("binary").alias("line")).mapInArrow(
        each, "line_a long, line_b long, occurrences long, n_words long, found array<int>"
    )


def _line_key() -> list[Column]:
    return [F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(7), "line").alias("line_b")]


def _crossing_lines(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc, copy and the buckets of every text's runs across line breaks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_crossing(text.as_py(), longest, buckets) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_key"), pa.array(found, pa.list_(pa.int32()))], ["doc", "text_key", "found"]
            )

    return texts.select("doc", "text_key", F.col("text").cast("binary").alias("text")).mapInArrow(
        each, "doc long, text_key long, found array<int>"
    )


def _bucket_sums(found: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs, from lists of buckets with their occurrences; one row per task and bucket is shuffled."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            lists = batch.column("found")
            times = np.repeat(batch.column("occurrences").to_numpy(), lists.value_lengths().to_numpy())
            np.add.at(total, lists.flatten().to_numpy(), times)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    sums = np.zeros(buckets, np.int64)
    # At most ``buckets`` rows.
    for row in found.mapInArrow(each, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[row.bucket] = row.n
    return sums


def _gained(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """``found`` with the number of buckets and the sum of their gains in place of the list."""
    kept = [c for c in found.columns if c != "found"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("found")
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            sums = np.concatenate(([0], np.cumsum(gains[lists.flatten().to_numpy()])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(sums[ends]))], [*kept, "n", "gain"]
            )

    return found.mapInArrow(each, ", ".join(f"{c} long" for c in [*kept, "n", "gain"]))


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _lines(texts: DataFrame) -> DataFrame:
    return texts.select("doc", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))


def _counted(texts: DataFrame, longest: int, buckets: int) -> tuple[DataFrame, DataFrame | None, np.ndarray]:
    """The distinct lines with their buckets, the runs across lines, and how often every bucket occurs."""
    lines = _hashed(_lines(texts), longest, buckets).checkpoint()
    sums = _bucket_sums(lines.select("occurrences", "found"), buckets)
    if longest == 1:
        return lines, None, sums
    crossing = _crossing_lines(texts, longest, buckets).checkpoint()
    return lines, crossing, sums + _bucket_sums(crossing.select(F.lit(1).cast("long").alias("occurrences"), "found"), buckets)


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the documents, each count raised by one."""
    size, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (all_documents + size) / ((s + 1.0) * (all_target + size))))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        np.int64,
    )


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, least_words: int = 20, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring those that read like ``target``.

    ``docs`` has doc_id and text, ``target`` text.  Returns doc_id, n_features (runs of one to ``longest`` words), weight,
    score and rank, one row per row of ``docs``; rank counts the drawn documents from the highest score, ties to the
    smaller doc_id, and is null for the others.  Null and empty texts have no features and the weight 0.  Repeated rows
    get the same score; an empty target favours rare words.  A missing doc_id counts as an id of its own.  Other columns
    are left out, whatever their names, and an empty table gives no row.
    """
    texts = _texts(docs)
    lines, crossing, documents = _counted(texts, longest, buckets)
    gains = bucket_gains(documents, _counted(_texts(target.withColumn("doc_id", F.lit(0))), longest, buckets)[2])

    valued = _gained(lines, gains).checkpoint()
    all_lines = valued.agg(F.sum("occurrences")).first()[0] or 0
    is_hot = F.col("occurrences") * HOT_SHARE > all_lines
    key = ["line_a", "line_b"]
    hot = valued.where(is_hot).select(*key, F.col("n").alias("hot_n"), F.col("n_words").alias("hot_words"), F.col("gain").alias("hot_gain"))
    placed = _lines(texts).select("doc", "text_key", (F.col("place") == 0).cast("long").alias("copies"), *_line_key())
    placed = placed.join(F.broadcast(hot), key, "left")
    # Lines that have their values already are dealt by document, so that they don't meet in one task.
    known = F.col("hot_n").isNotNull()
    placed = placed.withColumns({"known": known, "line_a": F.when(known, F.xxhash64("doc", "text_key")).otherwise(F.col("line_a"))})
    rest = valued.where(~is_hot).select(*key, "n", "n_words", "gain", F.lit(False).alias("known"))
    found = placed.join(rest, [*key, "known"], "left").select(
        "doc", "text_key", "copies",
        *[F.coalesce(a, b, F.lit(0)).alias(b) for a, b in (("hot_n", "n"), ("hot_words", "n_words"), ("hot_gain", "gain"))],
    )
    if crossing is not None:
        zero = F.lit(0).cast("long")
        found = found.unionByName(_gained(crossing, gains).withColumns({"copies": zero, "n_words": zero}))
    sums = found.groupBy("doc", "text_key").agg(*[F.sum(c).alias(c) for c in ("copies", "n", "n_words", "gain")])
    each = lambda c: F.expr(f"{c} div copies")
    weighed = sums.select("doc", "copies", each("n").alias("n"), each("n_words").alias("n_words"), each("gain").alias("gain"))
    weight = F.when(F.col("n") > 0, F.expr("(gain - pmod(gain, n)) div n")).otherwise(0)
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    luck = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / _GUMBEL_STEPS)))
    scored = weighed.select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_features"), weight.cast("long").alias("weight"),
        (weight + luck).cast("long").alias("score"), (F.col("n_words") >= least_words).alias("eligible"),
        F.explode(F.expr("array_repeat(0, cast(copies as int))")).alias("copy"),
    ).drop("copy")
    ranked = numbered(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = ranked.where("eligible").count() * percent // 100
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank")).alias("rank")
    )
