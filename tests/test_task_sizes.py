"""What one task reads must not grow with the input."""

from carelake import session
from carelake.plans import extracts


def test_shuffles_get_more_partitions_with_more_rows(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session.sized_shuffles(spark, 1_000, rows_per_task=10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    with session.sized_shuffles(spark, 5, rows_per_task=10):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_merge_and_its_sorted_file_are_sized_by_their_rows(spark, tmp_path, monkeypatch):
    lines = [(0, "a_4800_20240101.txt", 1, "PCN|DISDATE")] + [(i, "a_4800_20240101.txt", i + 1, f"P{i % 4}|0101202{i % 3}") for i in range(1, 9)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_path}/extract_lines.parquet")
    sized = []
    monkeypatch.setattr(extracts, "sized_shuffles", lambda spark, rows: sized.append(rows) or session.sized_shuffles(spark, rows))
    assert extracts.append_extracts_job(spark, str(tmp_path)).count() == 4
    assert sized == [9, 4]
