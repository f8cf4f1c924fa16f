"""Places of rows in a total order, without putting all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE, _PART, _BEFORE = "__place", "__part", "__before"
# Spark numbers rows by partition: the partition's number stands above this many bits, the row's place in it below.
_PLACE_BITS = 33


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Rows sorted by ``order`` with their place from 1 on, without gaps, as ``name``.

    The rows are sorted by range over all tasks and written to the checkpoint folder, which fixes each row's partition;
    only the partitions' row counts are then added up.  The result keeps the sorted order, also when it is written.
    Rows that are equal in ``order`` come in any order.
    """
    placed = df.orderBy(*order).withColumn(_PLACE, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(_PLACE, _PLACE_BITS)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, however many rows there are.
    counts = placed.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_BEFORE))
    offsets = counts.select(_PART, F.coalesce(F.sum(_BEFORE).over(earlier), F.lit(0)).alias(_BEFORE))
    place = F.col(_BEFORE) + F.col(_PLACE).bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    return placed.join(F.broadcast(offsets), part == F.col(_PART)).select(*[F.col(f"`{c}`") for c in df.columns], place.alias(name))
