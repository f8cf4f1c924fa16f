"""Token counts for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How a text is split before pairs are merged, as the rank files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space from this length on are counted by themselves; the pattern above can't look ahead so far.
LONG_RUN = 10_000
# Lengths per block of the histogram; sums run inside blocks and over the blocks' totals.
_BLOCK = 1024


class TokenCounter:
    """Counts the tokens of whole texts; ``ranks`` holds a .tiktoken file."""

    def __init__(self, ranks: bytes, long_run: int = LONG_RUN) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(a): int(b) for a, b in pairs}
        self.encoding, self.white = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens={})
            for name, pattern in (("texts", PATTERN), ("white space", r"\s+"))
        )
        # What the pattern takes for white space; Python adds four control characters.
        self.long = re.compile(r"[^\S\x1c-\x1f]{%d,}+" % max(long_run, 2))

    def count(self, text: str) -> int:
        """Tokens of ``text``; the last character of a run belongs to what follows it, as in the pattern."""
        total = at = 0
        for run in self.long.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self.encoding.encode_ordinary(text[at : run.start()])) + len(self.white.encode_ordinary(text[run.start() : end]))
            at = end
        return total + len(self.encoding.encode_ordinary(text[at:]))


def encoded_lengths(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and n_tokens of every text, one row per row of ``docs``; ``ranks`` holds a .tiktoken file.

    Null and empty texts have no tokens, an empty table gives no row, and other columns are left out whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            lengths = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, n_tokens long")


def context_limit_totals(lengths: DataFrame) -> DataFrame:
    """What every context limit keeps, from the texts' ``n_tokens``.

    Returns one row per length that occurs: context_limit, n_docs (texts of just this length), n_longer, tokens_longer
    (tokens of the longer texts), kept_tokens (all tokens if every text is cut at the limit) and share_within (texts
    that fit, so that a quantile is the first limit with that share).  A limit between two rows keeps what the lower
    one keeps and one token more per longer text for each step.  An empty table gives no row.
    """
    counts = lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)).checkpoint()
    tokens = F.col("n_tokens") * F.col("n_docs")
    # One row per block: few, however many texts there are.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).select(
        "block", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everywhere).alias("all_docs"), F.sum("tokens").over(everywhere).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = counts.join(blocks, "block").select(
        F.col("n_tokens").alias("context_limit"), "n_docs", "all_docs", "all_tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")).alias("n_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_above")).alias("tokens_longer"),
    )
    return summed.select(
        "context_limit", "n_docs", "n_longer", "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_longer") * F.col("context_limit")).alias("kept_tokens"),
        (1 - F.col("n_longer") / F.col("all_docs")).alias("share_within"),
    )
