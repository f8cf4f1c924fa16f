"""Jobs without reference SQL, checked against brute force, round trips and bounds."""

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.layout import CANONICAL_LAYOUT, LEGACY_POSITIONS, NULL_TOKENS, POS
from carelake.plans import extracts as E
from carelake.plans import incremental as I
from carelake.plans import quality_report as Q
from carelake.plans import reports as R
from carelake.plans import split_files as S
from carelake.plans.common import finished_run
from carelake.sources.delimited import read_delimited, write_delimited
from carelake.streaming.extract_upsert import UpsertState


def _legacy_brute_force(data_dir):
    """Decode and convert legacy lines in plain Python."""
    lines = pq.read_table(os.path.join(data_dir, "legacy_lines.parquet")).to_pylist()
    fac = pq.read_table(os.path.join(data_dir, "facilities.parquet")).to_pylist()
    ids = {}
    for f in fac:
        if f["legacy_id"] is not None:
            ids[f["legacy_id"]] = min(ids.get(f["legacy_id"], f["medicare_id"]), f["medicare_id"])
    scanned, converted = {}, []
    for line in lines:
        fields = bytes(line["record"]).decode("cp1252", errors="replace").split("|")
        vals = []
        for p in LEGACY_POSITIONS:
            v = fields[p] if p < len(fields) else None
            vals.append(None if v is None or v == "" or v in NULL_TOKENS else v)
        scanned[line["line_id"]] = vals
        named = dict(zip(LEGACY_POSITIONS.values(), vals))
        row = [named.get(c) for c in CANONICAL_LAYOUT]
        prov = named["PROVNUM"]
        row[POS["PROVNUM"]] = ids.get(prov, prov)
        sex = named["SEX"]
        if sex is not None:
            for a, b in (("Female", "F"), ("Male", "M"), ("Unknown", "U")):
                sex = sex.replace(a, b)
        row[POS["SEX"]] = sex
        row[POS["ZIP"]] = named["ZIP"][:5] if named["ZIP"] is not None else None
        row[POS["RACE"]] = "9" if named["RACE"] in (None, "6") else named["RACE"]
        row[POS["SPTTYPE"]] = "1"
        converted.append(tuple(row))
    return scanned, converted


def test_approx_quartiles_are_close_in_rank(spark, sf001):
    rows = E.extract_rows_job(spark, sf001)
    exact = {}
    for r in rows.select("file_name", F.col("layout_values")[POS["DISDATE"]].alias("d")).collect():
        exact.setdefault(r["file_name"], [])
        if r["d"] and len(r["d"]) == 8 and r["d"].isdigit():
            try:
                import datetime as dt

                exact[r["file_name"]].append(dt.date(int(r["d"][4:]), int(r["d"][:2]), int(r["d"][2:4])))
            except ValueError:
                pass
    for r in E.approx_discharge_quartiles_job(spark, sf001).collect():
        dates = sorted(exact[r["file_name"]])
        assert r["dated"] == len(dates)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(1 for d in dates if d < q)
            hi = sum(1 for d in dates if d <= q)
            target = p * len(dates)
            assert lo - 0.01 * len(dates) <= target <= hi + 0.01 * len(dates)


def test_approx_distinct_patients_within_five_percent(spark, sf001):
    disch = spark.read.parquet(os.path.join(sf001, "discharge_file.parquet"))
    exact = {r["PROVNUM"]: r["n"] for r in disch.where("PROVNUM IS NOT NULL").groupBy("PROVNUM")
             .agg(F.count_distinct("MRN").alias("n")).collect()}
    for r in S.approx_distinct_patients_job(spark, sf001).collect():
        assert abs(r["patients"] - exact[r["PROVNUM"]]) <= 0.05 * exact[r["PROVNUM"]]


def test_report_bundle_counts_match_report_tables(spark, sf001):
    counts = {(r["facility_name"], r["report"]): r["rows"] for r in R.report_fanout_job(spark, sf001).collect()}
    tables = R.report_tables(spark, sf001, R.prepared_sheets(spark, sf001))
    roster = [r[0] for r in tables["roster"].collect()]
    assert len(counts) == 14 * len(roster)
    for name in R.TABLE_REPORTS:
        per = Counter(r[0] for r in tables[name].select("facility_name").collect())
        for fac in roster:
            assert counts[(fac, name)] == per[fac]
    manifest = {r["facility_name"]: r for r in R.report_manifest_job(spark, sf001).collect()}
    for fac in roster:
        assert manifest[fac]["reports"] == 14
        assert manifest[fac]["total_rows"] == sum(v for (f, _), v in counts.items() if f == fac)


def test_quality_report_load_is_rerunnable(spark, sf001):
    first = {r["table_name"]: r for r in Q.quality_report_job(spark, sf001).collect()}
    second = {r["table_name"]: r for r in Q.quality_report_job(spark, sf001).collect()}
    assert set(first) == {"encounter", "diagnosis", "procedure", "physician"}
    for name, r in second.items():
        assert r["passed"] and r["target_rows"] == first[name]["target_rows"]
    assert first["encounter"]["source_rows"] == Q.encounter_table_job(spark, sf001).count()


def test_incremental_merge_resumes_and_ignores_reruns(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    files = [r["file_name"] for r in E.delivery_steps(lines).orderBy("step").collect()]
    state = str(tmp_path / "merge")
    # A first run that stops after two deliveries, then a full run from the same state, then a rerun.
    I.incremental_merge(spark, lines.where(F.col("file_name").isin(files[:2])), state)
    I.incremental_merge(spark, lines, state)
    again = I.incremental_merge(spark, lines, state)
    want = E.merge_latest(E.extract_rows(lines))
    got_rows = Counter((r["PCN"], r["file_name"], r["line_no"]) for r in again.collect())
    want_rows = Counter((r["PCN"], r["file_name"], r["line_no"]) for r in want.collect())
    assert got_rows == want_rows
    assert I.MergeTarget(spark, state).state.read().count() == len(files)


def test_written_extract_has_one_header(spark, sf001):
    check = E.append_write_check_job(spark, sf001).first()
    base = finished_run(spark, "append_extracts", sf001, E.INPUTS, E.append_extracts_job)
    merged = spark.read.parquet(base + "/merged")
    assert check["passed"] and check["rows"] == merged.count()
    back = read_delimited(spark, base + "/extract")
    assert back.columns == list(CANONICAL_LAYOUT)
    assert back.count() == merged.count()
    assert back.select("PCN").distinct().count() == merged.count()


def _merged(rows):
    return sorted((r["PCN"], r["file_name"], r["line_no"], r["layout_values"][6]) for r in rows.collect())


def test_incremental_merge_follows_delivery_order_and_sees_changed_files(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    files = [r["file_name"] for r in E.delivery_steps(lines).orderBy("step").collect()]
    state = str(tmp_path / "late")
    # The last delivery comes first, and another arrives cut short before it comes whole.
    cut = (F.col("file_name") == files[0]) & (F.col("line_no") < 5)
    I.incremental_merge(spark, lines.where((F.col("file_name") == files[-1]) | cut), state)
    got = I.incremental_merge(spark, lines, state)
    assert _merged(got) == _merged(E.merge_latest(E.extract_rows(lines)))


def test_delimited_values_survive_a_round_trip(spark, tmp_path):
    # Made-up values that need quoting.
    rows = [("#1", 'a "b" | c'), ("x|y", " padded "), ('"', None)]
    write_delimited(spark.createDataFrame(rows, "first string, second string"), str(tmp_path / "out"))
    back = read_delimited(spark, str(tmp_path / "out"))
    assert back.columns == ["first", "second"]
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_results_stay_readable_after_a_second_run(spark, sf001):
    first = E.append_extracts_job(spark, sf001)
    before = _merged(first)
    assert _merged(E.append_extracts_job(spark, sf001)) == before
    spark.catalog.clearCache()
    assert _merged(first) == before


def test_ledger_that_differs_from_the_merged_table_fails(spark):
    ledger = spark.createDataFrame([(1, 3), (2, 5)], "step int, final_rows long")
    E.check_ledger(ledger, 5)
    with pytest.raises(ValueError):
        E.check_ledger(ledger, 4)


def test_facility_names_keep_their_exact_text_in_the_bundle(spark, tmp_path):
    # Made-up names that a folder name or a number would change.
    names = ["0012", "12", "", "North ", "North", "a/b=c"]
    rows = spark.createDataFrame([(n, "I-SSI-CS") for n in names for _ in range(2)], "facility_name string, metric_code string")
    tables = dict.fromkeys((*R.TABLE_REPORTS, "hai"), rows) | {"roster": rows.select("facility_name").distinct()}
    tables |= {name: rows.drop("metric_code") for name in R.TABLE_REPORTS}
    R.write_bundle(tables, str(tmp_path / "bundle"))
    got = {(r["facility_name"], r["report"]): r["rows"] for r in R.bundle_counts(spark, str(tmp_path / "bundle")).collect()}
    assert len(got) == 14 * len(names)
    for name in names:
        assert got[name, "facility"] == got[name, "hai_I-SSI-CS"] == 2 and got[name, "hai_I"] == 0


def test_encounter_checks_are_written(spark, sf001):
    rows = Q.encounter_table_job(spark, sf001).count()
    folder = finished_run(spark, "encounter_table", sf001, E.INPUTS, Q.encounter_table_job)
    checks = spark.read.parquet(folder + "/checks").first()
    counts = Q.encounter_condition_counts_job(spark, sf001).first()
    assert checks["rows"] == rows and checks["zero_los_before"] == counts["zero_los"] and checks["zero_los_after"] == 0
    assert 0 < checks["unparsed_date_rows"] <= counts["unparsed_dates"]


def test_streamed_merge_follows_delivery_order_whatever_the_batches(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "extract_lines.parquet"))
    state = UpsertState(spark, str(tmp_path / "state"), merge_every=2)
    assert state.result().count() == 0
    # Headers come last, so every data line has to wait for its own; one batch is replayed.
    parts = [lines.where(f"line_no > 1 AND line_id % 3 = {i}") for i in range(3)] + [lines.where("line_no = 1"), lines.limit(0)]
    for i in (0, 1, 1, 2, 3, 4):
        state.process(parts[i], i)
    assert _merged(state.result()) == _merged(E.merge_latest(E.extract_rows(lines)))
