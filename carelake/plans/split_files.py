"""Split deliveries: discharge, long diagnosis and long procedure files to the canonical layout.

Exact copies are removed within each file, discharge codes get their
defaults, and each detail file is capped (41 diagnoses, 31 procedures) and
folded into one slot array per account.  The slot arrays are aggregated by
(PROVNUM, PCN), so the joins to the discharges reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.layout import DX_SLOTS, HEADER_COLUMNS, PX_SLOTS, REV_SLOTS
from carelake.operators.profiling import column_profile, duplicate_audit, duplicate_audit_of_counts, value_distribution
from carelake.operators.reshape import pivot_slots
from carelake.plans.common import JobRun, finished_run, materialize, table
from carelake.plans.quality_report import diagnosis_table, position_counts
from carelake.session import sized_shuffles
from carelake.sources.delimited import layout_columns, write_check, write_delimited

KEYS = ("PROVNUM", "PCN")
INPUTS = ("discharge_file", "diagnosis_file", "procedure_file")
# Defaults for missing discharge codes.
DISCHARGE_DEFAULTS = {"ADMSRC": "9", "ADMTYPE": "9", "PAYCODE1": "90"}
# (detail label, sequence column, code column, companion column, cap)
DETAILS = {
    "DX": ("DXSQN", "DX", "DXPOA", DX_SLOTS),
    "PX": ("PRCSQN", "PROC", "PRCDATE", PX_SLOTS),
}


def seq_int(c: str) -> Column:
    """Sequence text as an integer; text that is not an integer is null."""
    return F.col(c).try_cast("int")


def account_key() -> Column:
    """(PROVNUM, PCN) as one struct: equal structs match even when a part is null."""
    return F.struct(*[F.col(k) for k in KEYS])


def keyed_discharges(discharges: DataFrame) -> DataFrame:
    """Exact copies removed and counted as ``__copies``; missing admit source/type and payer defaulted; the account as ``__key``.

    The rows are dealt out by account before they are compared, so no task holds the whole rows of a large input block,
    and a join by account needs no further shuffle.
    """
    d = discharges.withColumn("__key", account_key()).repartition("__key")
    return d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("__copies")).fillna(DISCHARGE_DEFAULTS)


def clean_discharges(discharges: DataFrame) -> DataFrame:
    """``keyed_discharges`` without the key and the number of copies."""
    return keyed_discharges(discharges).drop("__key", "__copies")


def detail_slots(details: DataFrame, kind: str, on_conflict: str = "error") -> DataFrame:
    """One slot array per account, keyed by ``__key``; exact copies collapse in the aggregate."""
    seq, code, comp, cap = DETAILS[kind]
    keyed = details.withColumn("__key", account_key())
    return pivot_slots(keyed, ["__key"], seq, code, comp, cap, on_conflict).withColumnRenamed(
        "slots", f"{kind}_slots"
    )


def assemble(discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
             on_conflict: str = "error") -> DataFrame:
    """Canonical rows (``layout_values``) from the three split files; see :func:`assemble_accounts`."""
    return assemble_accounts(discharges, diagnoses, procedures, on_conflict).select("layout_values")


def assemble_accounts(discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame,
                      on_conflict: str = "error") -> DataFrame:
    """Canonical rows with their account (PROVNUM, PCN) and the number of ``copies`` that each discharge row had.

    Every discharge row, repeated keys included, gets its account's slots;
    details of accounts without a discharge are dropped; keys match null-safe.
    The joins use the struct key the slot aggregates are partitioned by, so
    the slot tables are not shuffled a second time.
    """
    d = keyed_discharges(discharges)
    dx = detail_slots(diagnoses, "DX", on_conflict)
    px = detail_slots(procedures, "PX", on_conflict)
    j = d.join(dx, "__key", "left").join(px, "__key", "left")
    header = [F.col(c) if c in d.columns else F.lit(None).cast("string") for c in HEADER_COLUMNS]

    def empty(slots: int) -> Column:
        return F.array_repeat(F.lit(None).cast("string"), 2 * slots)

    def values(kind: str) -> Column:
        paired = F.flatten(F.transform(f"{kind}_slots", lambda s: F.array(s["code"], s["companion"])))
        return F.coalesce(paired, empty(DETAILS[kind][3]))

    layout = F.concat(F.array(*header), values("DX"), values("PX"), empty(REV_SLOTS))
    return j.select(*KEYS, F.col("__copies").alias("copies"), layout.alias("layout_values"))


def detail_coverage(discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per detail: discharge rows, detail accounts, difference, coverage and true matched rate.

    Discharges and details within the cap meet in one aggregate by (PROVNUM,
    PCN) (nulls group together), so coverage (which orphans can push past 1)
    and the matched rate come out of a single shuffle for both details.  Only
    whether an account has details counts, so their copies need no removal of
    their own.
    """
    return account_coverage(keyed_discharges(discharges), diagnoses, procedures)


def account_coverage(accounts: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """``detail_coverage`` from the accounts of the distinct discharge rows, one row each."""
    parts = [accounts.select(*KEYS, F.lit(1).alias("h"), *[F.lit(0).alias(kind) for kind in DETAILS])]
    for kind, src in (("DX", diagnoses), ("PX", procedures)):
        seq, _, _, cap = DETAILS[kind]
        parts.append(src.where(seq_int(seq).between(1, cap)).select(*KEYS, F.lit(0).alias("h"), *[F.lit(int(k == kind)).alias(k) for k in DETAILS]))
    per_key = parts[0].union(parts[1]).union(parts[2]).groupBy(*KEYS).agg(F.sum("h").alias("h"), *[F.max(k).alias(k) for k in DETAILS])
    counts = per_key.agg(
        F.coalesce(F.sum("h"), F.lit(0)).alias("header_rows"),
        F.array(*[
            F.struct(F.lit(k).alias("detail"), F.count_if(F.col(k) == 1).alias("detail_accounts"), F.sum(F.col("h") * F.col(k)).alias("matched"))
            for k in DETAILS
        ]).alias("details"),
    )
    return counts.select("header_rows", F.inline("details")).select(
        "detail",
        "header_rows",
        "detail_accounts",
        (F.col("header_rows") - F.col("detail_accounts")).alias("difference"),
        F.try_divide(F.col("detail_accounts").cast("double"), F.col("header_rows")).alias("coverage"),
        F.try_divide(F.col("matched").cast("double"), F.col("header_rows")).alias("matched_rate"),
    )


def sequence_extent(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    out = []
    for kind, src in (("DX", diagnoses), ("PX", procedures)):
        seq, _, _, cap = DETAILS[kind]
        s = seq_int(seq)
        agg = src.dropDuplicates().agg(
            F.max(s).alias("max_sequence"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(s > cap).cast("long").alias("over_cap"),
        )
        out.append(agg.select(F.lit(kind).alias("detail"), "max_sequence", "rows", "over_cap",
                              (F.col("rows") - F.col("over_cap")).alias("kept")))
    return out[0].unionByName(out[1])


def split_duplicate_audit(discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    return file_audits(duplicate_audit(discharges, KEYS), diagnoses, procedures)


def file_audits(discharge_audit: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """The audits of all three split files, given that of the discharges.

    The detail files are dealt out by key once; whole lines and keys are both counted in the same tasks.
    """
    dx_keys, px_keys = [*KEYS, "DXSQN"], [*KEYS, "PRCSQN"]
    frames = [("discharge", discharge_audit), ("diagnosis", duplicate_audit(diagnoses.repartition(*dx_keys), dx_keys)),
              ("procedure", duplicate_audit(procedures.repartition(*px_keys), px_keys))]
    parts = [audit.select(F.lit(name).alias("file"), "*") for name, audit in frames]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def split_column_profile(discharges: DataFrame, diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    frames = [
        column_profile(df).select(F.lit(name).alias("file"), "column_name", "non_null", "nulls")
        for name, df in (("discharge", discharges), ("diagnosis", diagnoses), ("procedure", procedures))
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def sequence_conflicts(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    """(detail, PROVNUM, PCN, sequence, lines) where one sequence carries different lines."""
    out = []
    for kind, src in (("DX", diagnoses), ("PX", procedures)):
        seq = DETAILS[kind][0]
        g = src.dropDuplicates().groupBy(*KEYS, seq_int(seq).alias("sequence")).agg(F.count(F.lit(1)).alias("lines"))
        out.append(g.where(F.col("lines") > 1).select(F.lit(kind).alias("detail"), *KEYS, "sequence", "lines"))
    return out[0].unionByName(out[1])


def dx_code_distribution(diagnoses: DataFrame) -> DataFrame:
    pos = F.when(seq_int("DXSQN") == 1, F.lit("principal")).otherwise(F.lit("secondary"))
    counts = diagnoses.dropDuplicates().groupBy(pos.alias("position"), "DX").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("position")))


def approx_distinct_patients(discharges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact discharges and HyperLogLog++ distinct MRN per provider (relative error ``rsd``)."""
    return (
        discharges.where(F.col("PROVNUM").isNotNull())
        .groupBy("PROVNUM")
        .agg(F.count(F.lit(1)).alias("discharges"), F.approx_count_distinct("MRN", rsd).alias("patients"))
    )


# ----------------------------------------------------------------------------- jobs


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        table(spark, data_dir, "discharge_file"),
        table(spark, data_dir, "diagnosis_file"),
        table(spark, data_dir, "procedure_file"),
    )


def assemble_split_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble, write the '|' file (264 named columns, unsorted) and return the rows.

    The coverage and duplicate checks read the accounts and numbers of copies that are stored with the rows, so the wide
    discharge file is compared once.
    """
    run = JobRun(spark, "assemble_split_files", data_dir, INPUTS)
    discharges, *details = _split(spark, data_dir)
    with sized_shuffles(spark, discharges.count()):
        stored = materialize(assemble_accounts(discharges, *details), run.path("rows"))
    rows = stored.select("layout_values")
    write_delimited(rows.select(*layout_columns()), run.path("extract"))
    materialize(write_check(spark, run.path("extract"), rows.count()), run.path("write_check"))
    materialize(account_coverage(stored, *details), run.path("coverage"))
    materialize(file_audits(duplicate_audit_of_counts(stored, KEYS, "copies"), *details), run.path("duplicate_audit"))
    run.finish()
    return rows


def split_write_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written assembled extract: lines against rows + one header line."""
    folder = finished_run(spark, "assemble_split_files", data_dir, INPUTS, assemble_split_files_job)
    return spark.read.parquet(folder + "/write_check")


def split_detail_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_coverage(*_split(spark, data_dir))


def split_sequence_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dx, px = _split(spark, data_dir)
    return sequence_extent(dx, px)


def split_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_duplicate_audit(*_split(spark, data_dir))


def split_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_column_profile(*_split(spark, data_dir))


def discharge_value_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = clean_discharges(table(spark, data_dir, "discharge_file"))
    return value_distribution(d, ["ADMSRC", "ADMTYPE", "STATUS", "RACE", "PAYCODE1"])


def dx_poa_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dx = table(spark, data_dir, "diagnosis_file").dropDuplicates()
    return value_distribution(dx, ["DXPOA"]).select("value", "rows", "share")


def split_dx_position_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = assemble(*_split(spark, data_dir)).distinct()
    return position_counts(diagnosis_table(rows))


def split_sequence_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dx, px = _split(spark, data_dir)
    return sequence_conflicts(dx, px)


def dx_code_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx_code_distribution(table(spark, data_dir, "diagnosis_file"))


def approx_distinct_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_patients(table(spark, data_dir, "discharge_file"))
