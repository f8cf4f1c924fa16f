"""Exact top-k search by inner product with a pivot table.

Every vector's distances to many pivots are computed once and stored beside it.  By the triangle inequality each pivot
bounds the distance of a query and a candidate from below, and so their inner product from above; the tightest bound
counts.  A query evaluates candidates in the order of that bound and stops when no bound reaches its k-th best score.
A few pivots are looked at first, and the others for the candidates that these leave, if a few of them show that it pays.

How many candidates the bounds rule out depends on the vectors: nearly all if they form clusters, few if they lie at
random in many dimensions.

Queries and candidates meet in blocks of a fixed size, so no task holds more than one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
FIRST_PIVOTS = 8
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
# Candidates that a query evaluates first; every further step takes sixteen times as many.
_STEP = 256
# Candidates that show whether the other pivots pay.
_SAMPLE = 32


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(table.num_rows, -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _bounds(totals: np.ndarray, far: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Upper bounds of inner products, from squared norms in sum and from distances to pivots (one row per pivot)."""
    apart = np.abs(far - distances[:, None]).max(0)
    # Raised by more than rounding can take from it.
    return (totals - apart**2) / 2 + 1e-5 * totals + 0.5


class Candidates:
    """A block of candidates with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, (vectors**2).sum(1)
        self.far = np.ascontiguousarray(distances.T, np.float32)
        self.evaluated = 0

    def _others(self, places: np.ndarray, totals: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Bounds of some candidates by all pivots but the first."""
        return _bounds(totals[places], self.far[FIRST_PIVOTS:, places], distances[FIRST_PIVOTS:])

    def best(self, query: int, vector: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but the query itself, ties to the smaller id."""
        ids, totals, distances = self.ids, self.norms + vector @ vector, distances.astype(np.float32)
        bounds = _bounds(totals, self.far[:FIRST_PIVOTS], distances[:FIRST_PIVOTS])
        left = np.flatnonzero(ids != query)
        kept, scores, step, least = left[:0], np.empty(0), _STEP, -np.inf
        products: np.ndarray | None = None
        while len(left):
            if len(left) > step:
                parted = left[np.argpartition(-bounds[left], step)]
                now, left = parted[:step], parted[step:]
            else:
                now, left = left, left[:0]
            self.evaluated += len(now)
            # Picking rows costs more than multiplying all of them once many are asked for.
            if products is None and 8 * len(now) >= len(ids):
                products = self.vectors @ vector
            fresh = self.vectors[now] @ vector if products is None else products[now]
            good = fresh >= least
            kept, scores = np.concatenate([kept, now[good]]), np.concatenate([scores, fresh[good]])
            order = np.lexsort((ids[kept], -scores))[:k]
            kept, scores = kept[order], scores[order]
            if len(kept) == k:
                least = scores[-1]
                left = left[bounds[left] >= least]
                if step == _STEP and len(left):
                    # The other pivots cost as much as the products, so they must rule out half of a few candidates first.
                    some = left[:: 1 + len(left) // _SAMPLE]
                    if 2 * np.count_nonzero(self._others(some, totals, distances) < least) >= len(some):
                        bounds[left] = np.minimum(bounds[left], self._others(left, totals, distances))
                        left = left[bounds[left] >= least]
            step *= 16
        return ids[kept], scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for every query: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and vector, an array of integers; rows with ``is_query`` are queries, and every row with
    another vec_id is a candidate.  Ties go to the smaller vec_id.  Rows without an id or a vector take no part,
    repeated rows count once, and vectors only meet others of their length.  An empty table gives no row, and other columns
    are left out whatever their names.
    """
    rows = vectors.where("vec_id is not null and size(vector) > 0").select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
    rows = rows.withColumn("length", F.size("vector")).distinct().checkpoint()
    counts = rows.groupBy("length").agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
    counts = counts.select("length", F.ceil(F.col("n") / CANDIDATE_BLOCK).alias("parts"), F.ceil(F.col("queries") / QUERY_BLOCK).alias("query_parts"))
    rows = rows.join(F.broadcast(counts), "length").where("query_parts > 0")
    # Any choice of pivots gives the same result.
    chosen = rows.groupBy("length", F.pmod(F.xxhash64("vec_id"), F.lit(PIVOTS))).agg(F.min_by("vector", "vec_id").alias("vector"))
    pivots: dict[int, list[list[int]]] = {}
    for row in chosen.collect():
        pivots.setdefault(row.length, []).append(row.vector)

    def measure(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            lists, lengths = batch.column("vector"), batch.column("length").to_numpy()
            values, ends = lists.flatten().to_numpy().astype(np.float64), np.cumsum(lengths)
            distances: list[np.ndarray] = [np.empty(0, np.float32)] * len(lengths)
            for length in np.unique(lengths):
                places = np.flatnonzero(lengths == length)
                points = values[(ends[places] - length)[:, None] + np.arange(length)]
                for place, found in zip(places, _distances(points, np.array(pivots[length], np.float64)).astype(np.float32)):
                    distances[place] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances, pa.list_(pa.float32()))], [*batch.schema.names, "distances"])

    # The pivot table: computed once per vector, however many blocks it meets.
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows = rows.mapInArrow(measure, f"{fields}, distances array<float>").checkpoint()

    place, query_place = F.pmod(F.xxhash64("vec_id"), F.col("parts")), F.pmod(F.xxhash64("vec_id"), F.col("query_parts"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    candidates = rows.select(
        F.col("length").alias("in_length"), place.alias("in_part"), every("query_parts").alias("in_query_part"),
        F.col("vec_id").alias("id"), F.col("vector").alias("point"), "distances",
    )
    queries = rows.where("is_query").select(
        F.col("length").alias("of_length"), every("parts").alias("of_part"), query_place.alias("of_query_part"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "distances",
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            candidates = Candidates(left.column("id").to_numpy(), _matrix(left, "point"), _matrix(left, "distances"))
            for query, vector, distances in zip(right.column("query_id").to_numpy(), _matrix(right, "asked"), _matrix(right, "distances")):
                best, scores = candidates.best(query, vector, distances, k)
                found.append((np.full(len(best), query), best, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    pairs = candidates.groupBy("in_length", "in_part", "in_query_part").cogroup(queries.groupBy("of_length", "of_part", "of_query_part"))
    near = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
