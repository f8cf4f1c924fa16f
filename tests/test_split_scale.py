"""Split files: how often rows are shuffled."""

from carelake.plans import split_files as S


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_coverage_shuffles_discharges_once_and_details_with_them(spark, sf001):
    assert _shuffles(S.detail_coverage(*S._split(spark, sf001))) == 2


def test_assembly_shuffles_each_file_once(spark, sf001):
    assert _shuffles(S.assemble(*S._split(spark, sf001))) == 3


def test_duplicate_audit_shuffles_each_detail_file_once(spark, sf001):
    _, *details = S._split(spark, sf001)
    discharge_audit = spark.createDataFrame([], "rows long, key_duplicates long, full_duplicates long, rows_after long")
    assert _shuffles(S.file_audits(discharge_audit, *details)) == 2


def test_checks_of_the_assembled_rows_never_compare_the_discharge_file_again(spark, tmp_path, monkeypatch):
    files = {
        "discharge_file": ("PROVNUM string, PCN string, MRN string, SPTTYPE string, ADMSRC string, ADMTYPE string, PAYCODE1 string",
                           [("P", "A", "1", "I", None, "1", "1"), ("P", "A", "1", "I", None, "1", "1"), ("P", "A", "1", "I", "9", "1", "1"), ("P", None, "2", "I", "1", "1", "1")]),
        "diagnosis_file": ("PROVNUM string, PCN string, DXSQN string, DX string, DXPOA string", [("P", "A", "1", "I10", "Y"), ("P", "Z", "1", "I10", "Y")]),
        "procedure_file": ("PROVNUM string, PCN string, PRCSQN string, PROC string, PRCDATE string", [("P", None, "1", "0DT", "01012024")]),
    }
    for name, (schema, rows) in files.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [sorted(map(tuple, check(*S._split(spark, str(tmp_path))).collect())) for check in (S.detail_coverage, S.split_duplicate_audit)]
    compared, keyed = [], S.keyed_discharges
    monkeypatch.setattr(S, "keyed_discharges", lambda df: compared.append(1) or keyed(df))
    assert S.assemble_split_files_job(spark, str(tmp_path)).count() == 3
    assert len(compared) == 1
    folder = S.finished_run(spark, "assemble_split_files", str(tmp_path), S.INPUTS, S.assemble_split_files_job)
    assert [sorted(map(tuple, spark.read.parquet(f"{folder}/{name}").collect())) for name in ("coverage", "duplicate_audit")] == expected
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/write_check").select("lines", "rows", "passed").collect()] == [(4, 3, True)]
