"""Small hand-built cases for the semantics that a direct translation gets wrong.

All values are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions import (
    plain_number,
    age_in_years,
    length_of_stay,
    parse_date,
    per_case_average,
    rolling_year,
)
from carelake.layout import CANONICAL_LAYOUT, POS
from carelake.operators import duplicate_audit, natural_left_join, pivot_slots
from carelake.plans import dashboard as D
from carelake.plans import infections as H
from carelake.plans import quality_report as Q
from carelake.plans import split_files as S
from carelake.plans.extracts import merge_latest
from carelake.sources.extracts import extract_rejects, extract_rows

LINES = "line_id bigint, file_name string, line_no int, line string"


def layout(**values):
    row = [None] * len(CANONICAL_LAYOUT)
    for k, v in values.items():
        row[POS[k]] = v
    return row


def rows_df(spark, *rows):
    return spark.createDataFrame([(r,) for r in rows], "layout_values array<string>")


def test_null_tokens_and_field_count(spark):
    lines = spark.createDataFrame(
        [
            (0, "A_4800_20230101_20230131.txt", 1, "PROVNUM|PCN|MRN|EXTRA"),
            (1, "A_4800_20230101_20230131.txt", 2, "007||NA|x"),
            (2, "A_4800_20230101_20230131.txt", 3, "008|p|n/a"),
        ],
        LINES,
    )
    got = extract_rows(lines).collect()
    assert len(got) == 1
    vals = got[0]["layout_values"]
    assert len(vals) == 264
    assert vals[:3] == ["007", None, None]
    assert vals[3] is None
    rejected = extract_rejects(lines).collect()
    assert [r["line_id"] for r in rejected] == [2]


def test_duplicate_audit_counts_keys_and_whole_rows(spark):
    df = spark.createDataFrame([("k", "a"), ("k", "a"), ("k", "b")], "key string, v string")
    got = duplicate_audit(df, ["key"]).first().asDict()
    assert got == {"rows": 3, "key_duplicates": 2, "full_duplicates": 1, "rows_after": 2}
    assert df.dropDuplicates().count() == 2


def test_keep_last_takes_the_later_delivery_and_line(spark):
    f1, f2 = "C_4800_20230101_20230131.txt", "C_4800_20230201_20230228.txt"
    rows = spark.createDataFrame(
        [
            (1, f1, 2, layout(PCN="p1", TOTALCLM="1")),
            (2, f2, 2, layout(PCN="p1", TOTALCLM="2")),
            (3, f2, 3, layout(PCN="p1", TOTALCLM=None)),
            (4, f1, 3, layout(PCN=None, TOTALCLM="4")),
            (5, f2, 4, layout(PCN=None, TOTALCLM="5")),
        ],
        "line_id bigint, file_name string, line_no int, layout_values array<string>",
    )
    got = {r["PCN"]: r for r in merge_latest(rows).collect()}
    assert set(got) == {"p1", None}
    assert (got["p1"]["file_name"], got["p1"]["line_no"]) == (f2, 3)
    assert got["p1"]["layout_values"][POS["TOTALCLM"]] is None
    assert got[None]["layout_values"][POS["TOTALCLM"]] == "5"


def test_pivot_slots_caps_and_gaps(spark):
    dx = spark.createDataFrame(
        [("p", "1", "1", "A", "Y"), ("p", "1", "3", "C", "N"), ("p", "1", "41", "Z", "Y"), ("p", "1", "42", "X", "Y")],
        "PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string",
    )
    slots = pivot_slots(dx, ["PROVNUM", "PCN"], "DXSQN", "DX", "DXPOA", 41).first()["slots"]
    assert len(slots) == 41
    assert slots[0]["code"] == "A" and slots[1] is None and slots[2]["code"] == "C" and slots[40]["code"] == "Z"


def test_pivot_slots_conflict_is_an_error(spark):
    dx = spark.createDataFrame(
        [("p", "1", "2", "A", "Y"), ("p", "1", "2", "B", "Y")],
        "PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string",
    )
    with pytest.raises(Exception):
        pivot_slots(dx, ["PROVNUM", "PCN"], "DXSQN", "DX", "DXPOA", 41).collect()


def _split_files(spark):
    cols = ", ".join(f"{c} string" for c in ("PROVNUM", "PCN", "MRN", "SPTTYPE", "ADMDATE", "DISDATE", "TOTALCLM", "ZIP",
                                             "DOB", "SEX", "RACE", "ADMTYPE", "ADMSRC", "STATUS", "ATTMD", "OPERMD",
                                             "CONMD1", "CONMD2", "CONMD3", "PAYCODE1"))
    disch = spark.createDataFrame(
        [tuple(["p", "a"] + [None] * 18), tuple(["p", "b"] + [None] * 18)], cols
    )
    dx = spark.createDataFrame(
        [("p", "a", "1", "A", "Y"), ("p", "x", "1", "B", "Y"), ("p", "y", "1", "C", "Y")],
        "PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string",
    )
    px = spark.createDataFrame([], "PROVNUM string, PCN string, PRCSQN string, PROC string, PRCDATE string")
    return disch, dx, px


def test_assembly_keeps_discharges_and_reports_coverage(spark):
    disch, dx, px = _split_files(spark)
    rows = S.assemble(disch, dx, px).collect()
    assert len(rows) == 2
    by_pcn = {r["layout_values"][POS["PCN"]]: r["layout_values"] for r in rows}
    assert by_pcn["a"][POS["PRDIAG"]] == "A" and by_pcn["b"][POS["PRDIAG"]] is None
    assert by_pcn["b"][POS["ADMSRC"]] == "9" and by_pcn["b"][POS["PAYCODE1"]] == "90"
    cov = {r["detail"]: r for r in S.detail_coverage(disch, dx, px).collect()}
    assert cov["DX"]["coverage"] == pytest.approx(1.5) and cov["DX"]["matched_rate"] == pytest.approx(0.5)


def test_diagnosis_and_procedure_tables(spark):
    rows = rows_df(
        spark,
        layout(PROVNUM="p", PCN="1", ADMDATE="01022023", DISDATE="01052023", PRDIAG="A", PRDIAGPOA="E",
               SECDX1="B", SECDX2POA="Y", PRPROC="P1", SECPRC1="P2", SECDAT1="01032023"),
    )
    dx = sorted((r["SEQ"], r["DX"], r["POA"]) for r in Q.diagnosis_table(rows).collect())
    assert dx == [(0, "A", "1"), (1, "B", "")]
    px = {r["SEQ"]: r for r in Q.procedure_table(rows).collect()}
    assert px[0]["PX_DATE"] == dt.date(2023, 1, 2) and px[0]["PX_DATE_IMPUTED"] == 1
    assert px[1]["PX_DATE"] == dt.date(2023, 1, 3) and px[1]["PX_DATE_IMPUTED"] == 0


def test_dates_stays_and_ages(spark):
    df = spark.createDataFrame([("02302023",), ("12312022",), (None,), ("1012023",)], "d string")
    assert [r[0] for r in df.select(parse_date("d")).collect()] == [None, dt.date(2022, 12, 31), None, None]
    with pytest.raises(Exception):
        df.select(parse_date("d", strict=True)).collect()
    stays = spark.createDataFrame(
        [(dt.date(2023, 1, 1), dt.date(2023, 1, 1)), (dt.date(2023, 1, 1), dt.date(2023, 1, 4)),
         (dt.date(2023, 1, 3), dt.date(2023, 1, 1)), (None, dt.date(2023, 1, 1))], "a date, d date")
    assert [r[0] for r in stays.select(length_of_stay("a", "d")).collect()] == [1, 3, -2, None]
    ages = spark.createDataFrame([(182,), (183,)], "days int")
    assert [r[0] for r in ages.select(age_in_years("days")).collect()] == [0.0, 1.0]


def test_flags_never_null_and_null_provider_kept(spark):
    rows = rows_df(
        spark,
        layout(PROVNUM=None, PCN="1", ADMDATE="01022023", DISDATE="01052023", DOB=None),
        layout(PROVNUM="000000", PCN="2", ADMDATE="01022023", DISDATE="01052023", DOB="01011990"),
    )
    enc = Q.encounter_table(rows, exclude_providers=["000000"]).collect()
    assert len(enc) == 1
    assert enc[0]["DOB_Null"] == 1 and enc[0]["DOB_GT_ADMDT"] == 0 and enc[0]["Died"] == 0


def test_attribute_summary_ignores_undescribed_codes(spark):
    rows = rows_df(spark, *[layout(PCN=str(i), ADMSRC="1") for i in range(3)], layout(PCN="9", ADMSRC="7"))
    descs = spark.createDataFrame([("ADMSRC", "1", "Made up source")], "code_set string, code string, description string")
    got = [r for r in Q.attribute_summary(rows, descs).collect() if r["attribute"] == "Admit Source"]
    assert [(r["code"], r["cases"], r["percent_of_cases"]) for r in got] == [("1", 3, 100.0)]


def test_natural_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a int")
    right = spark.createDataFrame([(None, 2)], "k string, b int")
    got = natural_left_join(left, right).first()
    assert got["b"] == 2 and got["_matched"]


def test_gap_fill_only_fills_unmatched_cells(spark):
    cols = ("medicare_id string, facility_name string, facility_abbreviation string, benchmark string, "
            "metric_code string, metric_description string, year_quarter string, benchmark_class string, "
            "qualified double, observed_src double, expected_src double, oe_ratio_src double, observed double, "
            "expected double, oe_ratio double")
    facqtr = spark.createDataFrame(
        [("1", "F", "f", "Top Decile", "R30", "30 Day Readmit", "2023 Q1", "c", 5.0, None, 1.0, 1.0, None, 1.0, 1.0)], cols
    )
    refs = spark.createDataFrame(
        [("METRIC", "30D R", "30 Day Readmit"), ("METRIC", "R30-HF", "30 Day Readmit - HF")],
        "code_set string, code string, description string",
    )
    q = D.prepare_quarter_metrics(facqtr)
    trend = {r["metric_code"]: r for r in D.trend_table(D.trend_spine(q, refs), q).collect()}
    parent, cohort = trend["30D R"], trend["R30-HF"]
    assert parent["observed_src"] is None and parent["qualified"] == 5.0 and parent["bench"] == 1
    assert cohort["observed_src"] == 0.0 and cohort["qualified"] is None and cohort["bench"] == 1
    assert cohort["lu_key"] == "R30-HF2023 Q1"


def test_per_case_average_and_rolling_year(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0)], "o double, q double")
    assert [r[0] for r in df.select(per_case_average("o", "q")).collect()] == [None, 0.5]
    qs = spark.createDataFrame([(2019, 2), (2019, 3), (2020, 3), (2023, 2)], "y int, q int")
    assert [r[0] for r in qs.select(rolling_year("y", "q")).collect()] == [None, "Year 1", "Year 2", "Year 4"]
    odd = spark.createDataFrame([(2022, 0), (2022, 5), (2022, 4)], "y int, q int")
    assert [r[0] for r in odd.select(rolling_year("y", "q")).collect()] == [None, None, "Year 4"]


def test_only_plain_numbers_are_charges(spark):
    texts = ["100", " 1.5 ", "-2e3", ".5", "100D", "12f", "NAN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(plain_number("t")).collect()] == [100.0, 1.5, -2000.0, 0.5] + [None] * 6


def _hai(spark, rows):
    return spark.createDataFrame(rows, "facility_id string, measure string, year int, quarter_number int, "
                                       "observed_c double, expected_c double")


def test_guarded_ratio_and_composite(spark):
    hai = _hai(spark, [("1", "CAUTI", 2023, 1, 2.0, 1.0), ("1", "MRSA", 2023, 1, 1.0, 4.0),
                       ("1", "CDIF", 2023, 1, 5.0, 0.99)])
    ratios = {r["metric_code"]: r for r in H.rolling_year_sums(hai).collect()}
    assert ratios["I-CAUTI"]["sir"] == 2.0 and ratios["I-MRSA"]["sir"] == 0.25
    assert ratios["I-CDIFF"]["sir"] is None and ratios["I-CDIFF"]["sir_display"] == "Expected < 1"
    assert H.composite(H.rolling_year_sums(hai)).first()["sir"] == pytest.approx(1.125)


def test_all_low_expectations_give_no_composite(spark):
    measures = ["CAUTI", "CDIF", "CLABSI", "MRSA", "SSI Colon", "SSI Hyst"]
    hai = _hai(spark, [("1", m, 2023, 1, 1.0, 0.5) for m in measures])
    empty = spark.createDataFrame([], "fac_id bigint, medicare_id string, facility_name string, "
                                      "facility_abbreviation string")
    refs = spark.createDataFrame([], "code_set string, code string, description string")
    bench = spark.createDataFrame([], "metric_code string, benchmark_class string, expected_sir double")
    card = H.scorecard(H.rolling_year_sums(hai), empty, refs, bench)
    assert card.where("metric_code = 'I'").count() == 0
    assert [(r["rolling_year"], r["n_metrics"]) for r in H.incomplete_years(card).collect()] == [("Year 4", 6)]


def test_discharge_text_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([("12012022",), ("04302023",), (None,)], "DISDATE string")
    got = [r[0] for r in df.orderBy(F.asc_nulls_last("DISDATE")).collect()]
    assert got == ["04302023", "12012022", None]
