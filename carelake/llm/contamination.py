"""Search for short test items inside long documents: MinHash containment, then an exact check.

The word grams of an item are ordered by hash and its sketch holds the smallest of them.  The sketch is just long
enough that a document without any gram of it can't reach the containment asked for, so nothing is missed however
long the document is.  Items are partitioned by the size of their sets, and a document only searches partitions
whose items it is large enough to contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.word_grams import grams, word_hashes

# Items are sent to the tasks in blocks of about so many grams; each block is a pass over the documents.
BLOCK_GRAMS = 4_000_000


def _item_grams(items: DataFrame, words: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(grams(x, words)).view(np.int64) for x in word_hashes(t.as_py() for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.int64()))], ["item_id", "grams"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(each, "item_id long, grams array<long>").where("size(grams) > 0")


def _needed(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _partitions(sets: list[np.ndarray], percent: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per power of two of the set size: the smallest document size, the sketch grams in order, and their items."""
    classes: dict[int, list[int]] = {}
    for i, found in enumerate(sets):
        classes.setdefault(len(found).bit_length(), []).append(i)
    made = []
    for members in classes.values():
        sketches = [sets[i][: len(sets[i]) - _needed(len(sets[i]), percent) + 1] for i in members]
        names = np.concatenate(sketches)
        order = np.argsort(names, kind="stable")
        owners = np.repeat(members, [len(x) for x in sketches])
        made.append((min(_needed(len(sets[i]), percent) for i in members), names[order], owners[order]))
    return made


def find_contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item (item_id, text) of whose ``words``-word grams it holds ``percent`` % or more.

    Returns doc_id, item_id, item_shingles, found_shingles, containment and text_key (a hash of the text), one row
    per pair and row of ``docs``.
    An item with fewer than ``words`` words only matches a document that consists of just these words.  Null and
    empty texts match nothing.  Equal items under one id count once; items with a null id are reported with null.
    """
    sets = _item_grams(items, words).distinct().checkpoint()
    total = sets.agg(F.sum(F.size("grams"))).first()[0] or 0
    blocks = total // BLOCK_GRAMS + 1
    return reduce(DataFrame.union, (
        _search(docs, sets.where(F.pmod(F.hash("grams"), F.lit(blocks)) == i), words, percent) for i in range(blocks)
    ))


def _search(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    rows = sets.collect()
    found = [np.sort(np.array(r.grams, np.int64).view(np.uint64)) for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], found, _partitions(found, percent)))

    def candidates(have: np.ndarray) -> set[int]:
        near: set[int] = set()
        for least, names, owners in shared.value[2]:
            if len(have) >= least:
                low, high = np.searchsorted(names, have), np.searchsorted(names, have, "right")
                for at in np.flatnonzero(high > low):
                    near.update(owners[low[at] : high[at]].tolist())
        return near

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, _ = shared.value
        for batch in batches:
            pairs = []
            for doc, key, hashes in zip(batch.column("doc_id"), batch.column("text_key"), word_hashes(t.as_py() for t in batch.column("text"))):
                have = np.unique(grams(hashes, words))
                for i in sorted(candidates(have)):
                    both = len(np.intersect1d(texts[i], have, assume_unique=True))
                    if both >= _needed(len(texts[i]), percent):
                        pairs.append((doc.as_py(), ids[i], len(texts[i]), both, both / len(texts[i]), key.as_py()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
            columns = list(zip(*pairs)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "item_id", "item_shingles", "found_shingles", "containment", "text_key"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        each, "doc_id long, item_id long, item_shingles long, found_shingles long, containment double, text_key long"
    )
