"""Running aggregates keep a small state of their own, whatever number of partitions the session's shuffles have."""

import os

import pytest

from carelake.plans.infections import DEFAULT
from carelake.streaming.aggregates import dx_position_stream, hai_sums_stream, read_result, start_complete_aggregate


@pytest.fixture
def wide_shuffles(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def state_partitions(checkpoint, operator):
    return len([name for name in os.listdir(f"{checkpoint}/state/{operator}") if name.isdigit()])


def run(spark, rows, schema, aggregate, folder):
    """Two runs of one stream, half of the rows each; returns the final result."""
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = aggregate(spark.readStream.schema(schema).parquet(f"{folder}/in"))
        start_complete_aggregate(stream, f"{folder}/out", f"{folder}/checkpoint", state_partitions=2).awaitTermination()
    return sorted(map(tuple, read_result(spark, f"{folder}/out").collect()))


def test_diagnosis_counts_keep_a_small_state(spark, tmp_path, wide_shuffles):
    rows = [("P1", "A", "1", "I10", "Y"), ("P1", "A", "1", "I10", "Y"), ("P1", "B", "1", "I11", "N"), ("P2", "C", "2", "I10", "1")]
    found = run(spark, rows, "PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string", dx_position_stream, str(tmp_path))
    assert found == [("P1", 1, 2, 1), ("P2", 2, 1, 1)]
    assert [state_partitions(tmp_path / "checkpoint", operator) for operator in (0, 1)] == [2, 2]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "100"


def test_infection_sums_keep_a_small_state(spark, tmp_path, wide_shuffles):
    rows = [("F1", "CLABSI", DEFAULT.last_year, DEFAULT.last_quarter, 1.0, 0.5), ("F1", "CLABSI", DEFAULT.last_year, DEFAULT.last_quarter, 2.0, 0.25)]
    schema = "facility_id string, measure string, year int, quarter_number int, observed_c double, expected_c double"
    found = run(spark, rows, schema, hai_sums_stream, str(tmp_path))
    assert [(facility, measure, observed, expected) for facility, measure, _, observed, expected in found] == [("F1", "CLABSI", 3.0, 0.75)]
    assert state_partitions(tmp_path / "checkpoint", 0) == 2
