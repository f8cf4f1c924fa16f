"""Loading, restating, exporting and merging deliveries, on lines made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from carelake.layout import CANONICAL_LAYOUT, POS
from carelake.plans import exports, extracts, incremental, observed_metrics, profiles, restatements, strict_load
from carelake.sources import delimited
from carelake.sources.extracts import extract_rows

LINES = "line_id long, file_name string, line_no int, line string"
HEADER = ["PCN", "PROVNUM", "DISDATE", "TOTALCLM", "REVCOD1", "CHARGE1", "REVCOD2", "CHARGE2"]


def delivery(name, rows, header=HEADER):
    return [(hash((name, i)), name, i + 1, "|".join(x or "" for x in row)) for i, row in enumerate([header, *rows])]


def named(month, serial=0):
    return f"XX{serial:03d}_4800_2023{month:02d}01_20230630.txt"


def row(pcn, date="01152023", charge="10.5", *revenue):
    return [pcn, "100001", date, charge, *revenue, *[None] * (4 - len(revenue))]


def test_replaying_restatements_gives_the_merged_rows(spark):
    rng = random.Random(1)
    lines = []
    for month in range(1, 7):
        header = HEADER[::-1] if month % 2 else HEADER[:-2]
        rows = [[rng.choice(["1", "01", "", "a", "A", "a "]) for _ in header] for _ in range(12)]
        for r in rows:
            r[header.index("PCN")] = rng.choice(["p1", "p2", "P1", ""])
        lines += delivery(named(month), rows, header)
    rows = extract_rows(spark.createDataFrame(lines, LINES))
    changes = restatements.restated_fields(rows).collect()
    versions = {}
    for r in restatements.account_versions(rows).orderBy("file_name").collect():
        versions.setdefault(r.PCN, []).append(r)
    merged = {r.PCN: r for r in extracts.merge_latest(rows).collect()}
    for pcn, (first, *later) in versions.items():
        values = list(first.layout_values)
        for version in later:
            for c in changes:
                if (c.PCN, c.file_name) == (pcn, version.file_name):
                    assert values[POS[c.column_name]] == c.old_value
                    values[POS[c.column_name]] = c.new_value
        assert values == merged[pcn].layout_values


def test_strict_load_takes_whole_deliveries_only(spark, tmp_path):
    good, bad = delivery(named(1), [row("a"), row("b"), row("b")]), delivery(named(2), [row("c"), row("d", "02302023")])
    charge, short, header = delivery(named(3), [row("e", charge="NaN5")]), delivery(named(4), [row("f"), ["g"]]), delivery(named(5), [])
    target = strict_load.StrictTarget(spark, str(tmp_path))
    lines = spark.createDataFrame(good + bad + charge + short + header, LINES)
    want = [(named(1), 3, 0, 0, 0, True, 2), (named(2), 2, 0, 1, 0, False, 0), (named(3), 1, 0, 0, 1, False, 0), (named(4), 2, 1, 0, 0, False, 0), (named(5), 0, 0, 0, 0, True, 0)]
    for _ in range(2):  # a rerun changes nothing
        target.load(lines)
        assert sorted(map(tuple, target.report().collect())) == want
        assert sorted(r.layout_values[POS["PCN"]] for r in target.rows().collect()) == ["a", "b"]
    target.load(spark.createDataFrame(delivery(named(1), [row("a", "xx")]) + delivery(named(2), [row("c")]), LINES))
    assert [r.layout_values[POS["PCN"]] for r in target.rows().collect()] == ["c"]


def test_strict_load_that_stops_leaves_the_target_as_it_was(spark, tmp_path, monkeypatch):
    target = strict_load.StrictTarget(spark, str(tmp_path))
    target.load(spark.createDataFrame(delivery(named(1), [row("a")]), LINES))

    def stop(_):
        raise OSError("stopped")

    monkeypatch.setattr(target.deliveries, "write", stop)
    with pytest.raises(OSError):
        target.load(spark.createDataFrame(delivery(named(1), [row("b")]) + delivery(named(2), [row("c")]), LINES))
    assert [r.layout_values[POS["PCN"]] for r in target.rows().collect()] == ["a"]


def test_chronological_file_follows_the_positions(spark, tmp_path):
    dates = ["12312022", "04012023", None, "02302023", "01012023", "04012023"]
    lines = spark.createDataFrame(delivery(named(1), [row(f"{c}{i}", d) for i, d in enumerate(dates) for c in "bA"] + [row(None, "04012023")]), LINES)
    placed = extracts.chronological(extracts.merge_latest(extract_rows(lines)))
    want = ["A0", "b0", "A4", "b4", "A1", "A5", "b1", "b5", None, "A2", "A3", "b2", "b3"]
    assert [(r.position, r.PCN) for r in placed.orderBy("position").collect()] == list(enumerate(want, 1))
    delimited.write_delimited(placed.select(*delimited.layout_columns()), str(tmp_path))
    parts = sorted(f for f in os.listdir(tmp_path / "rows") if f.startswith("part"))
    written = [line.split("|")[POS["PCN"]] or None for part in parts for line in (tmp_path / "rows" / part).read_text().splitlines()]
    assert written == want


@pytest.mark.parametrize("sep", [",", "|"])
def test_delimited_files_return_every_text(spark, tmp_path, sep):
    odd = ['a,b', 'say "hi"', "two\nlines", "a\r\nb", "  blanks  ", '"', ",", "|", "é’", "\\", "\\n", "a\tb", '"",""\n', "N/A", "x"]
    rows = [(name, str(i)) for i, name in enumerate(odd)] + [(None, "n"), ("x", None)]
    delimited.write_delimited(spark.createDataFrame(rows, "facility_name string, v string"), str(tmp_path / "x"), sep)
    back = delimited.read_delimited(spark, str(tmp_path / "x"), sep, null_tokens=())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert delimited.write_check(spark, str(tmp_path / "x"), len(rows), sep).first().passed
    assert not delimited.write_check(spark, str(tmp_path / "x"), len(rows) + 1, sep).first().passed


def test_check_files_count_rows_and_fields_by_exact_name(spark, tmp_path):
    names = ["A, B", "A\nB", " A", "A ", "", None, "A", "A"]
    df = spark.createDataFrame([(n, float("nan"), 1.0) for n in names], "facility_name string, a double, b double")
    got = exports.write_checks(spark, {"one": df, "two": df.limit(0)}, str(tmp_path)).collect()
    assert {(r.facility_name, r.rows, r.filled_fields) for r in got} == {
        ("A, B", 1, 2), ("A\nB", 1, 2), (" A", 1, 2), ("A ", 1, 2), (None, 2, 2), ("A", 2, 4)
    }


def test_merge_over_many_deliveries_reads_few_segments(spark, tmp_path):
    target, latest = incremental.MergeTarget(spark, str(tmp_path), segments_per_level=3), {}
    rng = random.Random(3)
    everything = []
    for i in range(14):
        rows = [row(f"p{rng.randint(0, 9)}", charge=str(i)) for _ in range(4)]
        everything += (lines := delivery(named(1 + i // 2, i), rows))
        latest |= {r[0]: str(i) for r in rows}
        target.apply(spark.createDataFrame(lines, LINES))
        assert {r.PCN: r.layout_values[POS["TOTALCLM"]] for r in target.current().collect()} == latest
        assert target.state.read().select("segment").distinct().count() <= 6
    target.apply(spark.createDataFrame(everything[:5], LINES))  # known already
    target.compact()
    state = sorted(map(tuple, target.state.read().collect()))
    target.compact()
    assert sorted(map(tuple, target.state.read().collect())) == state
    assert {r.PCN: r.layout_values[POS["TOTALCLM"]] for r in target.current().collect()} == latest
    counts = target.contributions().agg(F.sum("current_accounts"), F.min("superseded_accounts"), F.count("*")).first()
    assert (counts[0], counts[2]) == (len(latest), 14) and counts[1] >= 0

    # A changed delivery gives up its accounts, also to lines that compaction had dropped.
    last = named(7, 13)
    target.apply(spark.createDataFrame(delivery(last, []), LINES))
    rest = extracts.merge_latest(extract_rows(spark.createDataFrame([x for x in everything if x[1] != last], LINES)))
    assert sorted(map(tuple, target.current().collect())) == sorted(map(tuple, rest.collect()))


def test_compaction_that_stops_loses_nothing(spark, tmp_path, monkeypatch):
    target = incremental.MergeTarget(spark, str(tmp_path))
    for month in (1, 2):
        target.apply(spark.createDataFrame(delivery(named(month), [row("a", charge=str(month)), row(f"b{month}")]), LINES))
    before = sorted(map(tuple, target.current().collect()))
    write = target.state.write

    def stop(_):
        raise OSError("stopped")

    monkeypatch.setattr(target.state, "write", stop)
    with pytest.raises(OSError):
        target.compact()
    assert sorted(map(tuple, target.current().collect())) == before
    monkeypatch.setattr(target.state, "write", write)
    target.compact()
    assert sorted(map(tuple, target.current().collect())) == before and len(before) == 3
    assert target.state.read().select("segment").distinct().count() == 1


def test_readmissions_equal_a_search_through_all_stays(spark):
    rng = random.Random(6)
    day = lambda n: f"{1 + n // 28:02d}{1 + n % 28:02d}2023"
    stays = []
    for i in range(400):
        start = rng.randint(0, 200)
        stays.append((rng.choice("pq"), str(i if i % 3 else i // 9), rng.choice(["m1", "m2", "m3", "M1"]), start, start + rng.randint(-2, 12), rng.choice(["20", "01", None])))
    rows = [(p, c, m, day(a), day(max(d, 0)), s) for p, c, m, a, d, s in stays]
    table = spark.createDataFrame(rows + rows[:50], "PROVNUM string, PCN string, MRN string, ADMDATE string, DISDATE string, STATUS string")
    marked = observed_metrics.with_readmissions(observed_metrics.stays(table)).collect()
    assert len(marked) == len({r[:5] for r in rows})
    for r in marked:
        want = any(
            o.PROVNUM == r.PROVNUM and o.MRN == r.MRN and o.PCN != r.PCN and 0 <= (o.admitted - r.discharged).days <= 30 for o in marked
        )
        assert r.readmitted == want


def test_revenue_lines_count_a_code_once_per_encounter(spark):
    lines = delivery(named(1), [row("a", "01152023", "1", "0450", "10", "0450", "x"), row("b", "01152023", "1", "0450", "2.5", None, "7"), row("c", "01152023", "1", "450", None)])
    got = profiles.revenue_center_charges(extract_rows(spark.createDataFrame(lines, LINES))).collect()
    assert sorted(map(tuple, got)) == [("100001", "0450", 3, 2, 12.5), ("100001", "450", 1, 1, None)]


def test_empty_tables_count_as_nothing(spark, sf001):
    from carelake.plans import dashboard, split_files
    from carelake.plans.common import table

    empty = [table(spark, sf001, name).limit(0) for name in split_files.INPUTS]
    assert {(r.header_rows, r.detail_accounts, r.difference) for r in split_files.detail_coverage(*empty).collect()} == {(0, 0, 0)}
    sheet = dashboard.prepare_quarter_metrics(table(spark, sf001, "quarter_metrics").limit(0))
    checks = dashboard.cohort_reconciliation(sheet, table(spark, sf001, "reference_codes")).collect()
    assert all((r.expected, r.actual, r.passed) == (0, 0, True) for r in checks)
    lines = spark.createDataFrame([], LINES)
    assert restatements.month_completeness(lines, extract_rows(lines)).count() == 0
    assert len(CANONICAL_LAYOUT) == 264
