"""The corpus operators applied to the tables in a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    chat,
    contamination,
    importance,
    language,
    page_text,
    pieces,
    quality,
    repeated_lines,
    secret_scan,
    similar_texts,
    token_lengths,
    vector_search,
    whitening,
)
from carelake.session import read_table

GOOD_SCORE = 0.7


def held_out() -> Column:
    """Whether a document is kept from all training: every fourth, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"), ~held_out())
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, decoded again to show that nothing is lost."""
    return pieces.encode_texts(read_table(spark, data_dir, "documents"), piece_model())


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file of the tokenizer folder, TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return contamination.find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of three lines or more that an earlier one holds."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar_texts.similar_text_groups(read_table(spark, data_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents that every context limit keeps."""
    lengths = token_lengths.encoded_lengths(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_lengths.context_limit_totals(lengths)


def finite_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """vec_id and x, the embedding in doubles, of all rows whose embedding is whole and finite."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    return rows.where(F.forall("x", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, in steps of 1/64 per component."""
    rows = finite_embeddings(spark, data_dir).select("vec_id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector"))
    return vector_search.top_inner_products(rows, F.col("vec_id") % 20 == 0, k=20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs, ~held_out())
    return language.predict_languages(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, those that read like the benchmark first."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return importance.importance_sample(docs, target, percent=10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of every embedding, in steps of 1/1024 per dimension."""
    rows = finite_embeddings(spark, data_dir)
    return whitening.whiten(rows.select("vec_id", F.transform("x", lambda v: F.floor(v * 1024) + 100_000).alias("x")), components=8)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: checksums of the turns and of what a model learns from them."""
    read = chat.read_conversations(chat.format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
