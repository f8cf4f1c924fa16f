"""Groups of texts whose sets of word grams are alike: an exact Jaccard join that splits the gram order.

All word grams stand in one global order: rare ones first, by hash, then the most frequent ones by their count.
Two sets that reach the threshold share a gram among the first few of each in that order (the prefix), so texts
meet on those.  For the pairs that meet, the order is cut into fragments; the overlap inside each fragment is
counted by itself and the counts are summed per pair.

A group of thousands of near copies is never expanded into all its pairs.  Texts that meet on a gram are first
compared with one of them only, and linked texts are joined into components.  Then, where a gram still holds
texts of different components, every pair across components is compared.  Links inside a component cannot change
the result, so it equals that of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.word_grams import grams, set_hash, word_hashes
from carelake.session import broadcast_if_small

# At most so many grams get a place by frequency; all others are ordered by hash. This affects speed only.
MAX_RANKED_GRAMS = 1_000_000
# Counts below this are too rare to matter for the order.
MIN_RANKED_COUNT = 6
# The overlap is counted in 2 ** FRAGMENT_BITS fragments of the gram order.
FRAGMENT_BITS = 2
# Parts of a shape hold between half this number of grams and this number, so that chance differences show.
_GRAMS_PER_PART = 12
_BATCH_GRAMS = 2_000_000
_LAST_ID = (1 << 63) - 1


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        texts = (x.as_py() for x in batch.column("text"))
        for i, hashes in enumerate(word_hashes(texts)):
            yield batch, i, np.unique(grams(hashes, words))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def gram_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, ``node``, which is equal for equal sets (else null), and shape.

    The shape tells how many grams lie in each of 2 ** level equal parts of the order by hash; the coarse shape
    does so for half as many parts.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, levels, shapes, coarse = [], [], [], [], []
            for _, _, found in _sets(iter([batch]), words):
                level = max(3, (len(found) // _GRAMS_PER_PART).bit_length())
                shape = np.bincount((found >> np.uint64(64 - level)).view(np.int64), minlength=1 << level).clip(max=10_000)
                sizes.append(len(found))
                nodes.append(int(set_hash(found).view(np.int64)) if len(found) else None)
                levels.append(level)
                shapes.append(shape.astype(np.int16))
                coarse.append(shape.reshape(-1, 2).sum(1).astype(np.int16))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int16()), pa.list_(pa.int16())]
            made = [pa.array(x, k) for x, k in zip((sizes, nodes, levels, shapes, coarse), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *made],
                ["doc_id", "text_key", "n_shingles", "node", "level", "shape", "coarse"],
            )

    return docs.mapInArrow(
        each, "doc_id long, text_key long, n_shingles long, node long, level int, shape array<short>, coarse array<short>"
    )


def _possible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that their shapes don't rule out: sets that are alike have few grams apart in every part."""
    sides = [nodes.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "level", "shape", "coarse")]) for s in "ab"]

    def apart(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.abs(p - q).cast("int")), F.lit(0), lambda s, v: s + v)

    least = (
        F.when(F.col("level_a") == F.col("level_b"), apart("shape_a", "shape_b"))
        .when(F.col("level_a") == F.col("level_b") + 1, apart("coarse_a", "shape_b"))
        .when(F.col("level_a") + 1 == F.col("level_b"), apart("shape_a", "coarse_b")).otherwise(0)
    )
    return (
        pairs.join(sides[0], "a").join(sides[1], "b")
        .where(least * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
        .select("a", "b", "n_a", "n_b")
    )


def frequent_grams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams and their counts, sorted by gram; at most MAX_RANKED_GRAMS.

    Every text is counted.  A task reports only grams that it met more than once, which a frequent gram is in
    some task.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([_long(found[n > 1]), pa.array(n[n > 1])], ["gram", "n"])

        parts, size = [], 0
        for _, _, found in _sets(batches, words):
            parts.append(found)
            size += len(found)
            if size > _BATCH_GRAMS:
                yield counted(parts)
                parts, size = [], 0
        if parts:
            yield counted(parts)

    counts = (
        docs.select("text").mapInArrow(each, "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_RANKED_COUNT).checkpoint()
    )
    total, least = 0, MIN_RANKED_COUNT
    # One row per order of magnitude, whatever the number of grams.
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count("*").alias("c"), F.min("n").alias("n"))
    for row in sizes.orderBy(F.desc("step")).collect():
        total += row.c
        if total > MAX_RANKED_GRAMS:
            break
        least = row.n
    else:
        least = MIN_RANKED_COUNT
    found = counts.where(F.col("n") >= least).toPandas() if total else None
    if found is None or not len(found):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    names = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], found["n"].to_numpy(np.int64)[order]


def prefix_grams(docs: DataFrame, words: int, percent: int, ranked: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(gram, node, place) for the first grams of every set in the global order.

    Sets that reach the threshold share one of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranked)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = shared.value
        seen: set[int] = set()
        keys, nodes, sizes, total = [], [], [], 0

        def out() -> pa.RecordBatch:
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            owners = np.repeat(np.array(nodes, np.uint64), sizes)
            return pa.RecordBatch.from_arrays([_long(np.concatenate(keys)), _long(owners), pa.array(places)], ["gram", "node", "place"])

        for _, _, found in _sets(batches, words):
            if not len(found) or (node := int(set_hash(found))) in seen:
                continue
            seen.add(node)
            length = len(found) - -(-percent * len(found) // 100) + 1
            if len(names):
                at = np.searchsorted(names, found)
                at[at == len(names)] = 0
                rank = np.where(names[at] == found, counts[at], 0)
                found = found[np.argsort(rank, kind="stable")]
            keys.append(found[:length])
            nodes.append(node)
            sizes.append(len(keys[-1]))
            total += sizes[-1]
            if total > 200_000:
                yield out()
                keys, nodes, sizes, total = [], [], [], 0
        if keys:
            yield out()

    return docs.select("text").mapInArrow(each, "gram long, node long, place int")


def _fragments(docs: DataFrame, words: int) -> DataFrame:
    """(node, fragment, part): the set of every text, cut along the gram order."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, places, parts, total = [], [], [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [_long(np.array(nodes, np.uint64)), pa.array(places, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                ["node", "fragment", "part"],
            )

        for _, _, found in _sets(batches, words):
            if not len(found):
                continue
            node = set_hash(found)
            cuts = np.searchsorted(found >> np.uint64(64 - FRAGMENT_BITS), np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64))
            for i, part in enumerate(np.split(found.view(np.int64), cuts)):
                nodes.append(node)
                places.append(i)
                parts.append(part)
            total += len(found)
            if total > 200_000:
                yield out()
                nodes, places, parts, total = [], [], [], 0
        if nodes:
            yield out()

    return docs.select("text").mapInArrow(each, "node long, fragment int, part array<long>")


def linked_pairs(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of nodes whose Jaccard similarity is at least ``percent`` / 100."""
    pairs = _possible_pairs(pairs, nodes, percent).checkpoint()
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # One text stands for all that have the same set.
    keys = nodes.join(wanted, "node").select("text_key").checkpoint()
    parts = _fragments(docs.join(broadcast_if_small(keys, 2_000_000), "text_key", "left_semi"), words)
    parts = parts.groupBy("node", "fragment").agg(F.first("part").alias("part"))
    fragments = F.explode(F.sequence(F.lit(0), F.lit((1 << FRAGMENT_BITS) - 1))).alias("fragment")
    counted = (
        pairs.select("*", fragments).join(parts.select(F.col("node").alias("a"), "fragment", F.col("part").alias("part_a")), ["a", "fragment"])
        .join(parts.select(F.col("node").alias("b"), "fragment", F.col("part").alias("part_b")), ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("common"))
    )
    return (
        counted.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
        .where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")
    )


def _near(place_a: str, place_b: str, n_a: str, n_b: str, percent: int) -> Column:
    """Whether two sets can reach the threshold if the gram at these places is the first that they share.

    The grams before it are in one set only, which bounds the overlap.
    """
    n, m, i, j = F.col(n_a), F.col(n_b), F.col(place_a), F.col(place_b)
    common = F.least(n - i, m - j)
    return common * (100 + percent) >= (n + m) * percent


def similar_text_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose sets of word grams are alike, directly or through others.

    Two texts are linked when their sets of ``words``-word grams have a Jaccard similarity of at least
    ``percent`` / 100.  Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group), text_key (a hash of the text) and is_first, which is true for one text of every group.

    A null or empty text has no grams and is linked with nothing: its component_id is its own doc_id.  Repeated
    rows and repeated ids are kept.  A null doc_id joins its group but never names it, unless all are null.  Other
    columns are ignored.  An empty table gives an empty result.  Sets are told apart by a 64-bit hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    sets = gram_sets(docs, words).checkpoint()
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"),
        *[F.first(c).alias(c) for c in ("level", "shape", "coarse")],
    ).checkpoint()
    keys = prefix_grams(docs, words, percent, frequent_grams(docs, words))
    shared = keys.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select("gram").checkpoint()
    # The repeated grams have their own table, so that one with very many texts can be split in this join.
    met = keys.join(shared, "gram").distinct().join(nodes.select("node", "n"), "node").checkpoint()
    # The text with the fewest grams before the common one is most like the others.
    chosen = met.groupBy("gram").agg(F.min(F.struct("place", "node", "n")).alias("other"))
    first = (
        met.join(chosen, "gram").where("node != other.node").select("node", "place", "n", "other")
        .where(_near("place", "other.place", "n", "other.n", percent))
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct().checkpoint()
    )
    edges = linked_pairs(docs, nodes, first, words, percent).checkpoint()
    labels = connected_components(edges)

    labelled = met.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("gram").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi").select("gram").checkpoint()
    apart = labelled.join(mixed, "gram").checkpoint()
    one, two = apart.alias("one"), apart.alias("two")
    across = (
        one.join(two, (F.col("one.gram") == F.col("two.gram")) & (F.col("one.label") != F.col("two.label")) & (F.col("one.node") < F.col("two.node"))
                 & _near("one.place", "two.place", "one.n", "two.n", percent))
        .select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti").checkpoint()
    )
    if not across.isEmpty():
        more = linked_pairs(docs, nodes, across, words, percent).checkpoint()
        if not more.isEmpty():
            labels = connected_components(edges.union(more))

    # The first text of a group has the smallest id; null ids come last.
    place = F.struct(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), "text_key")
    named = (
        sets.where("node is not null").groupBy("node").agg(F.min(place).alias("own")).join(labels, "node", "left")
        .select("node", "own", F.coalesce("label", "node").alias("label")).checkpoint()
    )
    lowest = named.groupBy("label").agg(F.min("own").alias("first"))
    names = named.join(lowest, "label").select("node", "first").checkpoint()
    alone = F.col("first").isNull()
    return sets.join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.nullif("first.id", F.lit(_LAST_ID))).alias("component_id"),
        "text_key", (alone | (place == F.col("first"))).alias("is_first"),
    )
