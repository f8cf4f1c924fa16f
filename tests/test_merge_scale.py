"""Wide delivery rows are stored or read again, never cached."""

import pytest

from carelake.plans.extracts import append_extracts_job
from carelake.plans.quality_report import quality_report_job


@pytest.mark.parametrize("job", [append_extracts_job, quality_report_job])
def test_wide_rows_are_not_cached(spark, data_root, monkeypatch, job):
    def persist(*_):
        raise AssertionError("parsed rows take many times the room of their files")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert job(spark, f"{data_root}/sf0.001").count() > 0
