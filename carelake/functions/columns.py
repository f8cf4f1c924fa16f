"""Scalar column builders for text, lookups, ratios and reporting periods.

Every builder returns a ``Column`` made of built-in Spark expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.layout import NULL_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the text is empty or one of the missing-value tokens; no trimming."""
    c = _col(c)
    return F.when(c.isin(["", *tokens]), F.lit(None).cast("string")).otherwise(c)


def plain_number(c: str | Column) -> Column:
    """Text as a double; null unless it is a plain decimal number (no type suffix, NaN or infinity)."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), c.try_cast("double"))


def recode_exact(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value recode; values not in ``mapping`` (and nulls) pass through."""
    c = _col(c)
    if not mapping:
        return c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def recode_substrings(c: str | Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Case-sensitive literal substring replacement, applied in the given order."""
    c = _col(c)
    for old, new in replacements:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def map_lookup(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Label lookup where a miss (or a null) gives null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, _col(c))


def string_prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters; null stays null."""
    return F.substring(_col(c), 1, n)


def concat_keys(*parts: str | Column) -> Column:
    """Concatenate without a separator; null when any part is null."""
    return F.concat(*[_col(p) for p in parts])


def per_case_average(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator``; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator), _col(denominator))


def guarded_ratio(observed: str | Column, expected: str | Column, floor: float = 1.0) -> Column:
    """Observed over expected when expected is at least ``floor``, else null."""
    e = _col(expected)
    return F.when(e >= F.lit(floor), _col(observed) / e)


def ratio_display(ratio: str | Column, suppressed: str = "Expected < 1") -> Column:
    """The ratio as text, or the suppression label when it is null."""
    r = _col(ratio)
    return F.when(r.isNull(), F.lit(suppressed)).otherwise(r.cast("string"))


def rolling_year(
    year: str | Column,
    quarter: str | Column,
    last_year: int = 2023,
    last_quarter: int = 2,
    years: int = 4,
) -> Column:
    """Label four-quarter blocks ending at (``last_year``, ``last_quarter``).

    The block that ends with the last quarter is ``Year {years}``, the one
    before it ``Year {years - 1}`` and so on; quarters outside the
    ``4 * years`` quarters, or not from 1 to 4, give null.  Blocks do not overlap.
    """
    idx = _col(year).cast("int") * 4 + _col(quarter).cast("int") - 1
    back = F.lit(last_year * 4 + last_quarter - 1) - idx
    block = F.lit(years) - F.floor(back / 4).cast("int")
    real = _col(quarter).cast("int").between(1, 4)
    return F.when(real & (back >= 0) & (back < 4 * years), F.concat(F.lit("Year "), block.cast("string")))


def fill_unmatched(matched: Column, value: Column | str | float | int, c: str | Column) -> Column:
    """Take ``value`` only where a left join found no partner; keep ``c`` otherwise."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.when(~matched, v).otherwise(_col(c))
