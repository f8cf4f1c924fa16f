"""Date handling for ``MMDDYYYY`` text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, strict: bool = False) -> Column:
    """Parse ``MMDDYYYY`` text into a date.

    Only eight digits forming a real calendar date parse; anything else is
    null (lenient) or fails the query (strict).  Null stays null.
    """
    c = _col(c)
    parsed = F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid MMDDYYYY date: "), c)).cast("date"),
    ).otherwise(parsed)


def is_bad_date_text(c: str | Column) -> Column:
    """True for non-null text that does not parse as an ``MMDDYYYY`` date."""
    c = _col(c)
    return c.isNotNull() & parse_date(c).isNull()


def length_of_stay(admit: str | Column, discharge: str | Column) -> Column:
    """Days from admission to discharge; a same-day stay counts 1, negatives stay."""
    days = F.datediff(_col(discharge), _col(admit))
    return F.when(days == 0, F.lit(1)).otherwise(days)


def age_in_days(dob: str | Column, admit: str | Column) -> Column:
    return F.datediff(_col(admit), _col(dob))


def age_in_years(days: str | Column, rounded: bool = True) -> Column:
    """Days / 365.25, rounded half-to-even to a whole number unless ``rounded`` is false."""
    years = _col(days).cast("double") / F.lit(365.25)
    return F.bround(years, 0) if rounded else years


def days_to_timestamp_ntz(days: str | Column) -> Column:
    """Fractional days since 1970-01-01 as a timestamp without time zone."""
    micros = F.round(_col(days) * F.lit(86_400_000_000.0)).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)
