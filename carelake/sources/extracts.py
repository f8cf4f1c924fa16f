"""Canonical-layout deliveries stored as physical lines.

Each delivered file is a header line (``line_no`` 1) followed by ``|``-joined
data lines.  Files may order or omit columns, so every data line is aligned by
its own file's header: the header is turned into a 264-element index array
(position of each layout column in the header, 0 when absent) and the data
line is gathered through it with one ``transform``.  The header table has one
row per file, so it is broadcast after a size check; the line table itself is
never shuffled for parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import null_if_token
from carelake.layout import CANONICAL_LAYOUT, NULL_TOKENS
from carelake.session import broadcast_if_small

# Files with more header rows than this are joined with a shuffle instead.
MAX_BROADCAST_FILES = 100_000


def layout_array() -> Column:
    """The canonical column names as a literal array."""
    return F.array(*[F.lit(c) for c in CANONICAL_LAYOUT])


def split_fields(c: str | Column) -> Column:
    """Split on ``|`` keeping trailing empty fields."""
    return F.split(F.col(c) if isinstance(c, str) else c, r"\|", -1)


def delivery_start(file_name: str | Column = "file_name") -> Column:
    """The eight-digit start date after ``_4800_`` in a delivery file name ('' if absent)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"_4800_([0-9]{8})", 1)


def header_table(lines: DataFrame, columns: Sequence[str] = CANONICAL_LAYOUT) -> DataFrame:
    """One row per file: header field list, field count and the place of each of ``columns`` in the header (0: none)."""
    header = split_fields("line")
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        header.alias("header"),
        F.size(header).alias("n_fields"),
        F.transform(F.array(*map(F.lit, columns)), lambda c: F.array_position(header, c).cast("int")).alias("field_index"),
    )


def parse_extract_lines(lines: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """All data lines with ``layout_values`` and a ``fields_ok`` flag.

    ``fields_ok`` is false when a line's field count differs from its header's;
    such lines are quarantined by :func:`extract_rows`.
    """
    return parse_with_headers(lines.where(F.col("line_no") > 1), header_table(lines), null_tokens)


def parse_with_headers(data_lines: DataFrame, headers: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Align data lines through an already built header table (see :func:`header_table`).

    Lines whose file has no header in ``headers`` are not returned.
    """
    headers = broadcast_if_small(headers.select("file_name", "n_fields", "field_index"), MAX_BROADCAST_FILES)
    data = data_lines.select("line_id", "file_name", "line_no", split_fields("line").alias("fields"))
    joined = data.join(headers, "file_name")
    # The fields are gathered by header position, then tokens become nulls, once per field that is used.
    gathered = F.transform("field_index", lambda p: F.when(p > 0, F.try_element_at(F.col("fields"), p)))
    values = F.transform(gathered, lambda f: null_if_token(f, null_tokens))
    return joined.select(
        "line_id",
        "file_name",
        "line_no",
        values.alias("layout_values"),
        (F.size("fields") == F.col("n_fields")).alias("fields_ok"),
        F.size("fields").alias("n_fields"),
        F.col("n_fields").alias("header_fields"),
    )


def extract_rows(lines: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Data lines as (line_id, file_name, line_no, layout_values); bad field counts dropped."""
    parsed = parse_extract_lines(lines, null_tokens)
    return parsed.where("fields_ok").select("line_id", "file_name", "line_no", "layout_values")


def extract_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The data lines of ``extract_rows`` with only the named ``columns``, without building the other 264 values."""
    parsed = parse_with_headers(lines.where(F.col("line_no") > 1), header_table(lines, columns)).where("fields_ok")
    return parsed.select("line_id", "file_name", "line_no", *[F.col("layout_values")[i].alias(c) for i, c in enumerate(columns)])


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined data lines: field count differs from the header's.  Only separators are counted, nothing is parsed."""
    headers = header_table(lines).select("file_name", F.col("n_fields").alias("header_fields"))
    n_fields = (F.length("line") - F.length(F.replace("line", F.lit("|"))) + 1).cast("int")
    data = lines.where(F.col("line_no") > 1).select("line_id", "file_name", "line_no", n_fields.alias("n_fields"))
    return data.join(broadcast_if_small(headers, MAX_BROADCAST_FILES), "file_name").where(F.col("n_fields") != F.col("header_fields")).select(
        "line_id", "file_name", "line_no", "n_fields", "header_fields"
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Physical lines per file, header included, and data rows."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", "lines", (F.col("lines") - 1).alias("data_rows")
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the canonical layout.

    n_columns, layout columns missing (layout order), extra names (header
    order) and whether the present layout columns appear in layout order.
    """
    h = header_table(lines)
    layout = layout_array()
    present = F.filter(F.col("field_index"), lambda p: p > 0)
    return h.select(
        "file_name",
        F.col("n_fields").alias("n_columns"),
        F.filter(layout, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda x: ~F.array_contains(layout, x)).alias("extra"),
        (present == F.array_sort(present)).alias("in_order"),
    )
