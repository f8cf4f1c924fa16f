"""Text quality from compression: how much better does a dictionary of good texts help than one of bad texts?

zstandard dictionaries are built from labelled texts.  A text is compressed in small blocks with either dictionary,
and the difference of the two sizes, divided by their sum, tells which class it resembles.  This is done for the text
itself and for its outline (every letter, capital and digit reduced to one sign), which shows style whatever the
language.  A logistic curve over the two differences and the compression ratio turns them into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the labelled sample that the model is fitted on: texts per class, and characters of such a text.
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 100_000
# At most so many of a class make its dictionary; the others calibrate the score.
DICTIONARY_TEXTS = 300
DICTIONARY_BYTES = 1 << 16
_LEVEL = 3
_BLOCKS = {"outline": 256, "text": 512}
_OUTLINE = bytes(
    ord("a") if 97 <= i <= 122 or i >= 128 else ord("A") if 65 <= i <= 90 else ord("0") if 48 <= i <= 57 else i
    for i in range(256)
)


def _blocks(text: str, view: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    if view == "outline":
        data = data.translate(_OUTLINE)
    return [data[i : i + _BLOCKS[view]] for i in range(0, len(data), _BLOCKS[view])]


def _dictionary(texts: list[str], view: str) -> bytes:
    samples = [block for text in texts for block in _blocks(text, view)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples for statistics
        return b"".join(samples)[-DICTIONARY_BYTES:]


class QualityModel:
    """Dictionaries per view and class, and the weights of the logistic curve; ``prior`` is the score without them."""

    def __init__(self, dictionaries: dict[str, tuple[bytes, bytes]], weights: list[float], prior: float) -> None:
        self.dictionaries, self.weights, self.prior = dictionaries, weights, prior

    def compressors(self) -> dict[str, list[zstandard.ZstdCompressor]]:
        made = {}
        for view, pair in self.dictionaries.items():
            made[view] = []
            for data in pair:
                known = zstandard.ZstdCompressionDict(data)
                known.precompute_compress(level=_LEVEL)
                made[view].append(zstandard.ZstdCompressor(
                    dict_data=known, level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
                ))
        return made


def _features(text: str, compressors: dict[str, list[zstandard.ZstdCompressor]]) -> list[float]:
    found, size = [], 0
    for view, (good, bad) in compressors.items():
        blocks = _blocks(text, view)
        a, b = (sum(len(c.compress(x)) - 2 for x in blocks) for c in (good, bad))
        found.append(10 * (b - a) / (a + b) if blocks else 0.0)
        size = min(a, b)
    return [*found, log(max(size, 1) / len(text.encode("utf-8", "replace"))) if text else 0.0, 1.0]


def _fit(features: np.ndarray, good: np.ndarray, good_share: float) -> list[float]:
    """Logistic regression by Newton's method, slightly regularised, as if ``good_share`` of all texts were good."""
    weights = np.zeros(features.shape[1])
    counts = np.where(good == 1, good_share / good.sum(), (1 - good_share) / (1 - good).sum())
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (p - good)) + 1e-3 * weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights.tolist()


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> QualityModel:
    """Fit on texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks as good or bad.

    ``usable`` is a condition on doc_id that training documents must meet.  The sample holds at most SAMPLE_TEXTS per
    class, chosen by a hash of the id, and each class counts as much as it has labels.  Ids with contradictory labels
    aren't used.  If a class has no text, every score is the share of good texts in the sample.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & (usable if usable is not None else F.lit(True)))
    marked = marked.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most")
    texts: dict[int, list[str]] = {}
    for quality in (0, 1):
        ids = marked.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS).select("doc_id")
        rows = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS)).join(F.broadcast(ids), "doc_id")
        rows = rows.groupBy("doc_id").agg(F.min("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id")
        texts[quality] = [r.text for r in rows.collect()]
    bad, good = texts[0], texts[1]
    prior = (len(good) + 1) / (len(good) + len(bad) + 2)
    if not good or not bad:
        return QualityModel({}, [], prior)
    split = {k: min(DICTIONARY_TEXTS, (len(v) + 1) // 2) for k, v in texts.items()}
    dictionaries = {view: (_dictionary(good[: split[1]], view), _dictionary(bad[: split[0]], view)) for view in _BLOCKS}
    compressors = QualityModel(dictionaries, [], prior).compressors()
    rest = [(_features(t, compressors), k) for k, v in texts.items() for t in (v[split[k] :] or v)]
    good_share = marked.agg(F.avg("quality")).first()[0]
    return QualityModel(dictionaries, _fit(np.array([f for f, _ in rest]), np.array([k for _, k in rest]), good_share), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and score, from 0 (bad) to 1 (good), one row per row of ``docs``.

    Null and empty texts score as far as the fitted curve goes without any evidence, like all texts if there is none.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()

        def score(text: str | None) -> float:
            if not model.weights:
                return model.prior
            x = sum(w * f for w, f in zip(model.weights, _features(text or "", compressors)))
            return 1 / (1 + exp(-max(-30.0, min(30.0, x))))

        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        each, "doc_id long, text_key long, score double"
    )
