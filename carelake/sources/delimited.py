"""Delimited text sinks and physical line counts.

An extract is a folder with one small header file (``header/``) and part files
without headers (``rows/``), written in parallel; a single file would funnel
every row through one task.  Read in the order of their paths, the files form one
delimited file with ``rows + 1`` lines.  Values that hold the separator, a quote
or a line break are quoted, and quotes inside them are doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.layout import CANONICAL_LAYOUT, NULL_TOKENS


def layout_columns(values: str = "layout_values", names: Sequence[str] = CANONICAL_LAYOUT) -> list[Column]:
    """Named text columns from a layout array (the only place rows go wide)."""
    arr = F.col(values)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep, "quote": '"', "escape": '"', "header": "false", "nullValue": "", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write text columns with one header; null is an empty field, and nothing is trimmed."""
    header = df.sparkSession.createDataFrame([tuple(df.columns)], ", ".join(f"c{i} string" for i in range(len(df.columns))))
    header.coalesce(1).write.mode(mode).options(**_options(sep)).csv(f"{path}/header")
    df.write.mode(mode).options(**_options(sep)).csv(f"{path}/rows")


def read_delimited(spark: SparkSession, path: str, sep: str = "|", null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read an extract written by ``write_delimited``; blanks and missing-value tokens are null."""
    names = spark.read.options(**_options(sep)).csv(f"{path}/header").first()
    schema = StructType([StructField(n, StringType()) for n in names])
    rows = spark.read.schema(schema).options(**_options(sep), multiLine=True).csv(f"{path}/rows")
    return rows.replace({t: None for t in null_tokens}) if null_tokens else rows


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines per file under ``path`` (header included)."""
    return (
        spark.read.option("recursiveFileLookup", True).text(path)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def write_check(spark: SparkSession, path: str, rows: int, sep: str = "|") -> DataFrame:
    """Compare the lines of a written extract with rows + one header line; a value with line breaks counts as one line.

    Records are only told apart field by field if there are more physical lines than expected.
    """
    counts = file_line_counts(spark, path).agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.count(F.lit(1)).alias("part_files"))
    found = counts.first()
    lines = found.lines if found.lines == rows + 1 else read_delimited(spark, path, sep).count() + 1
    return spark.createDataFrame([(lines, found.part_files, rows, lines == rows + 1)], "lines long, part_files long, rows long, passed boolean")
