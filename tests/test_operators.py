"""Generic operators, reshaping properties and plan shape."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.layout import DIAGNOSES, POS
from carelake.operators import (
    cap_sequence,
    cast_columns,
    conform,
    count_distinct,
    distinct_values,
    drop_null,
    drop_values,
    fill_defaults,
    pivot_slots,
    project,
    recode_columns,
    unpivot_paired,
    unpivot_slots,
    with_constants,
)
from carelake.operators.ordering import numbered
from carelake.plans import quality_report as Q


def test_projection_conform_and_constants(spark):
    df = spark.createDataFrame([("1", "x", "extra")], "a string, b string, c string")
    assert project(df, {"a": "A", "b": "B"}).columns == ["A", "B"]
    out = conform(df, ["b", "a", "z"], {"z": "double"}, required=["a"])
    assert out.columns == ["b", "a", "z"] and out.schema["z"].dataType.simpleString() == "double"
    with pytest.raises(ValueError):
        conform(df, ["a"], required=["q"])
    assert with_constants(df, {"SPTTYPE": "1"}).first()["SPTTYPE"] == "1"


def test_filters_keep_nulls_where_the_reports_do(spark):
    df = spark.createDataFrame([("000000",), (None,), ("1",)], "p string")
    assert sorted(r[0] or "" for r in drop_values(df, "p", ["000000"]).collect()) == ["", "1"]
    assert drop_null(df, "p").count() == 2


def test_caps_recodes_defaults_and_casts(spark):
    df = spark.createDataFrame([("0", "E", None), ("1", "Y", None), ("41", "E", "x"), ("42", "N", None), ("a", "E", None)],
                               "s string, poa string, src string")
    assert sorted(r[0] for r in cap_sequence(df, "s", 41).collect()) == ["1", "41"]
    assert [r["poa"] for r in recode_columns(df, ["poa"], {"E": "1"}).collect()] == ["1", "Y", "1", "N", "1"]
    assert [r["src"] for r in fill_defaults(df, {"src": "9"}).collect()] == ["9", "9", "x", "9", "9"]
    assert [r["s"] for r in cast_columns(df, {"s": "int"}, strict=False).collect()] == [0, 1, 41, 42, None]
    with pytest.raises(Exception):
        cast_columns(df, {"s": "int"}).collect()
    assert count_distinct(df, "src").first()[0] == 1
    assert distinct_values(df, "src").count() == 2


slot_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(1, 41), st.sampled_from(["A1", "B2", "C3"]), st.sampled_from(["Y", "N", None])),
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(slot_rows)
def test_to_long_undoes_to_wide(spark, rows):
    details = spark.createDataFrame(
        [("p", str(a), str(s), c, poa) for a, s, c, poa in rows],
        "PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string",
    )
    wide = pivot_slots(details, ["PROVNUM", "PCN"], "DXSQN", "DX", "DXPOA", 41)
    long = wide.selectExpr("PCN", "inline(filter(transform(sequence(0, 40), i -> named_struct("
                           "'SEQ', i + 1, 'code', slots[i].code, 'companion', slots[i].companion)), x -> x.code IS NOT NULL))")
    got = sorted((r["PCN"], r["SEQ"], r["code"], r["companion"]) for r in long.collect())
    assert got == sorted((str(a), s, c, poa) for a, s, c, poa in rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from carelake.plans.common import table
    from carelake.plans.extracts import encounter_input
    from carelake.sources.extracts import extract_rows

    lines = table(spark, sf001, "extract_lines")
    one = Q.position_counts(Q.diagnosis_table(encounter_input(extract_rows(lines.repartition(1)))))
    many = Q.position_counts(Q.diagnosis_table(encounter_input(extract_rows(lines.repartition(7)))))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_unpivot_slots_keeps_nulls(spark):
    df = spark.createDataFrame([("1", "a", None)], "id string, c1 string, c2 string")
    assert [(r["SEQ"], r["value"]) for r in unpivot_slots(df, ["id"], ["c1", "c2"]).collect()] == [(0, "a"), (1, None)]


def test_numbered_rows_have_no_gaps_over_many_partitions(spark):
    rows = spark.range(0, 5000, numPartitions=13).selectExpr("id", "if(id % 10 = 0, null, (id * 7919) % 1000) as k", "'x' as position")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = numbered(rows, [F.asc_nulls_last("k"), F.desc("id")], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted((r.k is None, r.k or 0, -r.id) for r in rows.collect())
    in_order = got.collect()  # partition after partition
    assert [r.place for r in in_order] == list(range(1, 5001))
    assert [(r.k is None, r.k or 0, -r.id) for r in in_order] == want
    assert len({r.part for r in got.select(F.spark_partition_id().alias("part")).collect()}) > 1
    assert numbered(rows.limit(0), [F.col("id")]).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_tables_need_no_join_and_no_python(spark):
    rows = spark.createDataFrame([([None] * 264,)], "layout_values array<string>")
    plan = _plan(Q.diagnosis_table(rows))
    assert "Join" not in plan and "Exchange" not in plan and "Python" not in plan
    plan = _plan(Q.encounter_table(rows))
    assert "Python" not in plan and "Join" not in plan
    long = unpivot_paired(rows, ["layout_values"], DIAGNOSES)
    assert long.columns[-3:] == ["SEQ", "code", "companion"]
    assert POS["PRDIAG"] == 20
