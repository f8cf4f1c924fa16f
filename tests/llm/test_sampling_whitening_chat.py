"""Importance sampling, whitening and chat formatting against brute force. All texts and turns are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import chat, importance, whitening

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    """All runs of words of a text, found without cutting it into lines."""
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORDS.findall(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def brute_sample(docs, target, percent, longest, least, buckets, seed):
    count = lambda texts: np.bincount([zlib.crc32(g.encode()) % buckets for t in texts for g in runs(t, longest)[0]], minlength=buckets)
    s, t = count([text for _, text in docs]), count(target)
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s.tolist(), t.tolist())]
    scored = []
    for doc_id, text in docs:
        grams, n_words = runs(text, longest)
        weight = sum(gains[zlib.crc32(g.encode()) % buckets] for g in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((x for x in scored if x[4] >= least), key=lambda x: (-x[3], x[0]))
    ranks = {x[0]: i + 1 for i, x in enumerate(able[: len(able) * percent // 100])}
    return sorted((*x[:4], ranks.get(x[0])) for x in scored)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_sample_equals_counting_without_lines(spark, longest):
    rng = random.Random(longest)
    words = ["Alpha", "beta", "x1", "Éa", "中", "é", "to", "a_b", "it's"]
    line = lambda: " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 4, 9])))
    common = [line() for _ in range(4)] + [""]
    docs = [(i, "\n".join(rng.choice([line(), rng.choice(common)]) for _ in range(rng.randint(0, 12)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "beta " * 20_000), (203, docs[3][1])]
    target = ["beta x1 beta x1\nbeta", None, "中 x1"]
    table = spark.createDataFrame([(*d, "n", 1) for d in docs], "doc_id long, text string, n string, rank int")
    got = importance.importance_sample(
        table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, least_words=5, buckets=97, seed=3
    )
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == brute_sample(docs, target, 30, longest, 5, 97, 3)


def test_sample_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "a b"), (None, "a"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.importance_sample(docs, docs.limit(0), percent=100, least_words=2).collect()
    assert sorted((str(r.doc_id), r.n_features, str(r.rank)) for r in got if r.n_features < 2) == [("None", 0, "None"), ("None", 1, "None")]
    assert sorted(r.n_features for r in got) == [0, 1, 2, 3, 3] and sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert importance.importance_sample(docs.limit(0), docs, percent=10).count() == 0


def test_eigenvectors_with_close_and_equal_values():
    rng = np.random.default_rng(2)
    for values in ([5.0] * 9 + [5 + 1e-9] * 3 + [1, 2, 3], [1 + i * 1e-10 for i in range(12)] + [7.0], [4.0] * 6, [1e6, 1, 1, 1e-6], [0.0] * 3, [2.0]):
        turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
        matrix = (turn * np.array(values)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.refined_eigenvectors(matrix)
        wide = vectors.astype(np.longdouble)
        assert np.abs(wide.T @ wide - np.eye(len(values))).max() < 3e-16
        assert np.abs(matrix @ wide - wide * found).max() <= 3e-16 * max(values)
        assert list(found) == sorted(found, reverse=True)


def test_whitened_vectors_equal_a_plain_projection(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(400, 6)) * [900, 500, 300, 100, 30, 0] + 1000).astype(int)
    rows = [(i, p) for i, p in enumerate(points.tolist())] + [(7, points[7].tolist())]
    odd = [(900, None), (901, [1, 2]), (902, []), (903, [1, None, 3, 4, 5, 6])]
    table = spark.createDataFrame(rows + odd, "vec_id long, x array<long>").withColumn("component", F.lit("clash"))
    got = whitening.whiten(table, components=8).collect()
    assert len(got) == 401 * 5  # one dimension doesn't vary
    every = np.array([x for _, x in rows])
    centred = every - every.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 401)
    want = (centred @ axes[:, ::-1][:, :5]) / np.sqrt(values[::-1][:5])
    for r in got:
        assert abs(r.whitened) == pytest.approx(abs(want[r.vec_id][r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        assert r.n == 401 and r.identity_error < 1e-9
        assert r.deviation == int(((401 * every[r.vec_id] - every.sum(0)) ** 2).sum())
    for few in (table.limit(0), table.where("vec_id = 3"), table.where("vec_id >= 900 and vec_id != 901")):
        assert whitening.whiten(few).count() == 0


def test_conversations_read_back_exactly(spark):
    parts = ["\\", "#", "##", "###", "### ", "<", "</", "</turn>", "</part>", "\n", ": ", "assistant", "user: ", "ok", "", "/", "é\U0001f389"]
    rng = random.Random(8)
    said = lambda: "".join(rng.choices(parts, k=rng.randint(0, 7)))
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a: b", "#", None]), rng.choice([said(), None])) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(100, None, "user", "last"), (100, 2, "user", "b"), (100, 1, "user", "a"), (100, 1, "user", "a"), (None, 1, "user", "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    formatted = chat.format_conversations(table)
    want = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv_id if conv_id is not None else (turn, role), []).append((role or "", text or ""))
    got = chat.read_conversations(formatted).collect()
    assert len(got) == len(want)
    for r in got:
        turns = [(t.role, t.text) for t in r.turns]
        assert turns == want[r.conv_id if r.conv_id is not None else (1, turns[0][0])]
        assert r.learned == [text for role, text in turns if role == "assistant"]
        merged = len(list(itertools.groupby(turns, key=lambda t: t[0])))
        assert r.formatted.count(chat.END) == merged and r.formatted.count(chat.PART) == len(turns) - merged
    assert all(len(r.formatted) == sum(s.n_chars for s in r.loss_mask) for r in formatted.collect())
    assert chat.read_conversations(chat.format_conversations(table.limit(0))).count() == 0


def test_formatting_stays_in_the_jvm(spark):
    table = spark.createDataFrame([(1, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    plan = chat.format_conversations(table)._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_long_conversation_takes_linear_time(spark):
    rows = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.lit("text").alias("text")
    )
    got = chat.read_conversations(chat.format_conversations(rows)).first()
    assert len(got.turns) == 20_000
