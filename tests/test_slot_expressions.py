"""Expressions over the numbered slots of the layout."""

from pyspark.sql import functions as F

from carelake.layout import CANONICAL_LAYOUT, DIAGNOSES, POS
from carelake.operators import unpivot_paired


def test_the_other_columns_are_evaluated_once_per_row(spark):
    values = [None] * len(CANONICAL_LAYOUT)
    for name, code in (("PRDIAG", "I10"), ("SECDX1", "E11"), ("SECDX40", "Z99"), ("SECDX40POA", "Y")):
        values[POS[name]] = code
    rows = spark.createDataFrame([(values,)], "layout_values array<string>")
    found = unpivot_paired(rows, [F.uuid().alias("id")], DIAGNOSES).collect()
    assert [(r.SEQ, r.code, r.companion) for r in found] == [(0, "I10", None), (1, "E11", None), (40, "Z99", "Y")]
    assert len({r.id for r in found}) == 1
