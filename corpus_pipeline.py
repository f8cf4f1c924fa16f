"""The corpus pipeline: from raw documents to encoded training texts.

Every stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before it kept, and its result is written
before the next one reads it.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import contamination, pieces, quality, queries, repeated_lines, similar_texts
from carelake.session import broadcast_if_small, read_table, shared_dir

_ID, _KEY = "_row_id", "_row_key"
# Keys of rows to drop are broadcast up to this number (16 bytes each) and joined by a shuffle beyond it.
MAX_BROADCAST_KEYS = 1_000_000


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` but those whose id and text are among ``found`` (doc_id, text_key)."""
    keys = found.select(F.coalesce("doc_id", F.lit(-1)).alias(_ID), F.col("text_key").alias(_KEY)).distinct().checkpoint()
    return _keyed(docs).join(broadcast_if_small(keys, MAX_BROADCAST_KEYS), [_ID, _KEY], "left_anti").select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with keys that are never null: a repeated id with another text is another row."""
    return docs.withColumns({_ID: F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), _KEY: F.xxhash64("text")})


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; all of them if there are no labels to learn from."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"), ~queries.held_out())
    if not model.weights:
        return docs
    return _without(docs, quality.score_quality(docs, model).where(F.col("score") < queries.GOOD_SCORE))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; those of which nothing is left go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    cut = cut.where((F.col("lines_removed") == 0) | (F.col("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of similar ones."""
    groups = similar_texts.similar_text_groups(docs).checkpoint()
    kept = _without(docs, groups.where(~F.col("is_first")))
    # A repeated row is as much the first as its copy; only these rows are compared with each other.
    repeated = groups.where("is_first").groupBy("doc_id", "text_key").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return kept
    others = _keyed(kept).join(_keyed(_without(kept, repeated)).select(_ID, _KEY), [_ID, _KEY], "left_anti")
    return _without(kept, repeated).union(others.dropDuplicates([_ID, _KEY]).select(docs.columns))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.find_contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as SentencePiece ids."""
    return pieces.encode_texts(docs, queries.piece_model()).select("doc_id", "pieces", "n_pieces", "exact")


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("similar documents", one_of_each_group),
    ("contamination", uncontaminated_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to a new shared folder."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
