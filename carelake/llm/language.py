"""Language of texts in two steps: first the family, then one-versus-one between the languages of the family.

Both steps are linear support vector machines over the frequencies of three-byte sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
}
# Bounds of the training sample: texts per language, and characters of such a text.  Shorter texts than the least only
# teach a language that has no others.
SAMPLE_TEXTS = 300
LEAST_CHARS = 20
SAMPLE_CHARS = 50_000
UNDETERMINED = "und"
_CODES = 4096
_CHUNK = 1 << 20
# Bytes as letters without case; everything else is a gap.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def _frequencies(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, gaps included: a vector of length 1."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    total = np.zeros(_CODES)
    for start in range(0, len(data) - 2, _CHUNK):
        part = data[start : start + _CHUNK + 2].astype(np.uint32)
        codes = (part[:-2] * 31**2 + part[1:-1] * 31 + part[2:]) * np.uint32(2654435761) >> np.uint32(20)
        total += np.bincount(codes[(part[:-2] != 32) | (part[1:-1] != 32)], minlength=_CODES)
    return np.sqrt(total / max(total.sum(), 1))


def _machine(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Weights and offset of a linear support vector machine (squared hinge loss), positive for ``one``."""
    x = np.hstack([np.vstack([one, other]), np.ones((len(one) + len(other), 1))])
    y = np.concatenate([np.ones(len(one)), -np.ones(len(other))])
    share = np.concatenate([np.full(len(one), 0.5 / len(one)), np.full(len(other), 0.5 / len(other))])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(150):
        loss = np.maximum(0, 1 - y * (x @ weights))
        slope = -2 * x.T @ (share * y * loss) + 1e-4 * weights
        speed = 0.9 * speed - 0.2 * slope
        weights = weights + speed
    return weights


def _family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


class LanguageModel:
    """Machines between families and, in each family, between languages; ``samples`` has vectors per language."""

    def __init__(self, samples: dict[str, np.ndarray]) -> None:
        self.members: dict[str, list[str]] = {}
        for lang in sorted(samples):
            self.members.setdefault(_family(lang), []).append(lang)
        families = {name: np.vstack([samples[x] for x in langs]) for name, langs in self.members.items()}
        self.pairs = {(a, b): _machine(families[a], families[b]) for a, b in combinations(families, 2)}
        for langs in self.members.values():
            self.pairs |= {(f"={a}", f"={b}"): _machine(samples[a], samples[b]) for a, b in combinations(langs, 2)}

    def _choose(self, names: list[str], vector: np.ndarray, mark: str = "") -> tuple[str, float]:
        """The name that wins most duels, and how sure its closest duel is."""
        wins, sure = dict.fromkeys(names, 0), dict.fromkeys(names, 1.0)
        for a, b in combinations(names, 2):
            weights = self.pairs[mark + a, mark + b]
            p = 1 / (1 + exp(-4 * max(-8.0, min(8.0, float(vector @ weights[:-1] + weights[-1])))))
            wins[a if p >= 0.5 else b] += 1
            sure[a], sure[b] = min(sure[a], p), min(sure[b], 1 - p)
        best = max(names, key=lambda x: (wins[x], sure[x]))
        return best, sure[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.members or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = _frequencies(text)
        family, sure = self._choose(list(self.members), vector)
        lang, surer = self._choose(self.members[family], vector, "=")
        return lang, sure * surer


def fit_language_model(docs: DataFrame, usable: Column | None = None) -> LanguageModel:
    """Learn from texts of ``docs`` (doc_id, text, lang) with a language; ``usable`` is a condition on doc_id.

    The sample holds at most SAMPLE_TEXTS per language, chosen by a hash of the id.  Texts without a letter teach nothing.
    """
    fit = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS) & (usable if usable is not None else F.lit(True)))
    fit = fit.where(F.col("text").rlike(r"\p{L}"))
    is_long = F.length("text") >= LEAST_CHARS
    samples = {}
    for row in fit.groupBy("lang").agg(F.count("*").alias("short"), F.count_if(is_long).alias("long")).orderBy("lang").collect():
        of_lang = fit.where((F.col("lang") == row.lang) & (is_long if row.long else F.lit(True)))
        share = of_lang.where(F.pmod(F.xxhash64("doc_id"), F.lit((row.long or row.short) // SAMPLE_TEXTS + 1)) == 0)
        # A share of few texts can be empty.
        for some in (share, of_lang):
            texts = [r.text for r in some.orderBy(F.xxhash64("doc_id"), "text").limit(SAMPLE_TEXTS).select("text").collect()]
            if texts:
                samples[row.lang] = np.array([_frequencies(t) for t in texts])
                break
    return LanguageModel(samples)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text; ``und`` and 0 for null and texts without a letter.

    One row per row of ``docs``, so an empty table gives none; other columns are left out, whatever their names.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, lang_pred string, score double")
