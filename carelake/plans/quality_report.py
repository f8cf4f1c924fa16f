"""Data-quality report: canonical rows to encounter, diagnosis, procedure and physician tables.

The encounter input is the set of distinct canonical rows of all deliveries.
One scan feeds the three report tables; each is a projection of the layout
array (the long tables are an ``inline`` of the filled slots), so none of them
needs a shuffle beyond the exact-copy removal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import plain_number
from carelake.functions.dates import (
    age_in_days,
    age_in_years,
    is_bad_date_text,
    length_of_stay,
    parse_date,
)
from carelake.layout import CANONICAL_LAYOUT, DIAGNOSES, PROCEDURES
from carelake.operators.profiling import array_profile, duplicate_audit, duplicate_audit_of_counts, value_distribution
from carelake.operators.reshape import unpivot_paired
from carelake.plans.common import JobRun, job_dir, materialize, table, v
from carelake.plans.extracts import encounter_input, merge_latest
from carelake.session import broadcast_if_small
from carelake.sources.extracts import extract_rows

# Provider number of the test facility some reports leave out.
TEST_PROVIDER = "000000"
# Labels of the sex codes (not part of the code reference table).
SEX_LABELS = {"M": "Male", "F": "Female", "U": "Unknown"}
# (attribute label, layout column, reference code set) of the attribute summary.
SUMMARY_ATTRIBUTES = (
    ("Admit Source", "ADMSRC", "ADMSRC"),
    ("Admit Type", "ADMTYPE", "ADMTYPE"),
    ("Payer", "PAYCODE1", "PAYCODE1"),
    ("Discharge Status", "STATUS", "STATUS"),
    ("Race", "RACE", "RACE"),
    ("Sex", "SEX", "SEX"),
)
# (layout column, output description column) of the encounter descriptions.
DESCRIBED_CODES = (
    ("ADMSRC", "admit_src_description"),
    ("ADMTYPE", "admit_type_description"),
    ("PAYCODE1", "payer_description"),
    ("STATUS", "disch_status_description"),
    ("RACE", "race_description"),
)
DIED_STATUS = "20"


def encounter_table(
    rows: DataFrame,
    rounded_age: bool = True,
    null_charge_zero: bool = False,
    exclude_providers: Sequence[str] = (),
    observation: Observation | None = None,
) -> DataFrame:
    """The 32-column encounter fact from canonical rows (``layout_values``).

    Dates are parsed leniently (bad text is null).  ``observation``, when
    given, collects the rows with unparsed dates and the zero stays before and
    after they are set to one, without an extra pass.
    """
    if exclude_providers:
        rows = rows.where(~F.coalesce(v("PROVNUM").isin(list(exclude_providers)), F.lit(False)))
    adm, dis, dob = parse_date(v("ADMDATE")), parse_date(v("DISDATE")), parse_date(v("DOB"))
    charge = plain_number(v("TOTALCLM"))
    if null_charge_zero:
        charge = F.coalesce(charge, F.lit(0.0))
    typed = rows.select(
        "layout_values", adm.alias("__adm"), dis.alias("__dis"), dob.alias("__dob"), charge.alias("__charge")
    )
    if observation is not None:
        raw_days = F.datediff("__dis", "__adm")
        typed = typed.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_bad_date_text(v("ADMDATE")) | is_bad_date_text(v("DISDATE")) | is_bad_date_text(v("DOB"))).alias("unparsed_date_rows"),
            F.count_if(raw_days == 0).alias("zero_los_before"),
            F.count_if(length_of_stay("__adm", "__dis") == 0).alias("zero_los_after"),
        )
    adm, dis, dob = F.col("__adm"), F.col("__dis"), F.col("__dob")
    days = age_in_days(dob, adm)

    def flag(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))

    return typed.select(
        v("PROVNUM").alias("PROVNUM"),
        v("PCN").alias("PCN"),
        v("MRN").alias("MRN"),
        adm.alias("ADMDATE"),
        dis.alias("DISDATE"),
        F.col("__charge").alias("TOTALCLM"),
        v("PRDIAG").alias("PDX"),
        v("PRPROC").alias("PPX"),
        v("SEX").alias("SEX"),
        v("RACE").alias("RACE"),
        v("ADMTYPE").alias("ADMTYPE"),
        v("ADMSRC").alias("ADMSRC"),
        v("STATUS").alias("STATUS"),
        v("PAYCODE1").alias("PAYER"),
        dob.alias("DOB"),
        v("ATTMD").alias("ATTMD"),
        v("OPERMD").alias("OPERMD"),
        F.year(dis).alias("Disch_Year"),
        F.quarter(dis).alias("Disch_Qtr"),
        F.month(dis).alias("Disch_Month"),
        F.lit(1).alias("Discharges"),
        flag(v("PRDIAG").isNotNull()).alias("Cases_w_PDX"),
        flag(v("PRPROC").isNotNull()).alias("Cases_w_PPX"),
        length_of_stay(adm, dis).alias("LOS"),
        days.alias("AGE_IN_DAYS"),
        age_in_years(days, rounded=rounded_age).alias("AGE_IN_YEARS"),
        flag(dob > adm).alias("DOB_GT_ADMDT"),
        flag(adm > dis).alias("ADMDT_GT_DISCHDT"),
        flag(dob.isNull()).alias("DOB_Null"),
        flag(adm.isNull()).alias("Admit_Date_Null"),
        flag(dis.isNull()).alias("Disch_Date_Null"),
        flag(v("STATUS") == DIED_STATUS).alias("Died"),
    )


def diagnosis_table(rows: DataFrame) -> DataFrame:
    """One row per filled diagnosis slot: SEQ 0..40, code and POA ('E' as '1', missing as '')."""
    long = unpivot_paired(
        rows,
        [v("PROVNUM").alias("PROVNUM"), v("PCN").alias("PCN"), parse_date(v("DISDATE")).alias("DISDATE")],
        DIAGNOSES,
        code_name="DX",
        companion_name="POA",
    )
    poa = F.when(F.col("POA") == "E", F.lit("1")).otherwise(F.coalesce(F.col("POA"), F.lit("")))
    return long.select("PROVNUM", "PCN", "DISDATE", "SEQ", "DX", poa.alias("POA"))


def procedure_table(rows: DataFrame) -> DataFrame:
    """One row per filled procedure slot; a missing or bad date takes the admission date."""
    long = unpivot_paired(
        rows,
        [
            v("PROVNUM").alias("PROVNUM"),
            v("PCN").alias("PCN"),
            parse_date(v("DISDATE")).alias("DISCH_DATE"),
            parse_date(v("ADMDATE")).alias("ADMIT_DATE"),
        ],
        PROCEDURES,
        code_name="PX",
        companion_name="__date",
    )
    px_date = parse_date("__date")
    return long.select(
        "PROVNUM",
        "PCN",
        "DISCH_DATE",
        "ADMIT_DATE",
        "SEQ",
        "PX",
        F.coalesce(px_date, F.col("ADMIT_DATE")).alias("PX_DATE"),
        F.when(px_date.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("PX_DATE_IMPUTED"),
    )


def physician_table(physicians: DataFrame) -> DataFrame:
    """Physician reference with nulls blanked; repeated rows stay."""
    return physicians.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("md_id", "md_name", "specialty", "provnum")])


def code_descriptions(spark: SparkSession, reference_codes: DataFrame) -> DataFrame:
    """(code_set, code, description) of the reference table plus the sex labels."""
    sex = spark.createDataFrame([("SEX", k, d) for k, d in SEX_LABELS.items()], "code_set string, code string, description string")
    return reference_codes.select("code_set", "code", "description").unionByName(sex)


def attribute_summary(rows: DataFrame, descriptions: DataFrame, facility: str = "All Facilities") -> DataFrame:
    """Cases and percent of cases per (attribute, code, description) for six attributes.

    Codes are counted first (one aggregate over the stacked attributes), and
    only the small per-code counts meet the description table.  Codes that are
    null or have no description leave the count and the attribute total.
    """
    stacked = rows.select(
        F.inline(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.lit(cs).alias("code_set"), v(c).alias("code"))
                      for a, c, cs in SUMMARY_ATTRIBUTES])
        )
    ).where(F.col("code").isNotNull())
    counts = stacked.groupBy("attribute", "code_set", "code").agg(F.count(F.lit(1)).alias("cases"))
    described = (
        counts.join(broadcast_if_small(descriptions), ["code_set", "code"])
        .groupBy("attribute", "code", "description")
        .agg(F.sum("cases").alias("cases"))
    )
    total = F.sum("cases").over(Window.partitionBy("attribute"))
    return described.select(
        F.lit(facility).alias("facility"),
        "code",
        F.col("description").alias("code_description"),
        F.col("cases").cast("long").alias("cases"),
        (F.lit(100.0) * F.col("cases") / total).alias("percent_of_cases"),
        "attribute",
    )


def encounter_descriptions(rows: DataFrame, reference_codes: DataFrame) -> DataFrame:
    """Each encounter row with its five code descriptions (null when none; k matches give k rows)."""
    out = rows.select(
        v("PROVNUM").alias("PROVNUM"), v("PCN").alias("PCN"), *[v(c).alias(c) for c, _ in DESCRIBED_CODES]
    )
    for code, desc in DESCRIBED_CODES:
        dim = reference_codes.where(F.col("code_set") == code).select(
            F.col("code").alias(f"__k_{code}"), F.col("description").alias(desc)
        )
        out = out.join(broadcast_if_small(dim), F.col(code) == F.col(f"__k_{code}"), "left").drop(f"__k_{code}")
    cols = ["PROVNUM", "PCN"]
    for code, desc in DESCRIBED_CODES:
        cols += [code, desc]
    return out.select(*cols)


def encounter_conditions(rows: DataFrame) -> DataFrame:
    """One row of data-quality condition counts over encounter rows."""
    adm, dis, dob = parse_date(v("ADMDATE")), parse_date(v("DISDATE")), parse_date(v("DOB"))
    unparsed = sum(is_bad_date_text(v(c)).cast("int") for c in ("ADMDATE", "DISDATE", "DOB"))
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(dis == adm).cast("long").alias("zero_los"),
        F.count_if(dis < adm).cast("long").alias("negative_los"),
        F.count_if(dob > adm).cast("long").alias("dob_after_admit"),
        F.count_if(adm > dis).cast("long").alias("admit_after_discharge"),
        F.count_if(dob.isNull()).cast("long").alias("null_dob"),
        F.count_if(adm.isNull()).cast("long").alias("null_admit"),
        F.count_if(dis.isNull()).cast("long").alias("null_discharge"),
        F.coalesce(F.sum(unparsed), F.lit(0)).cast("long").alias("unparsed_dates"),
        F.count_if(v("STATUS") == DIED_STATUS).cast("long").alias("died"),
    )


def position_counts(diagnoses: DataFrame, seq: str = "SEQ", poa_values: Sequence[str] = ("Y", "1")) -> DataFrame:
    """Diagnoses and present-on-admission diagnoses per (PROVNUM, sequence), non-null PROVNUM."""
    return (
        diagnoses.where(F.col("PROVNUM").isNotNull())
        .groupBy("PROVNUM", seq)
        .agg(
            F.count(F.lit(1)).alias("diagnoses"),
            F.count_if(F.col("POA").isin(list(poa_values))).cast("long").alias("present_on_admission"),
        )
    )


def slot_fill_counts(diagnoses: DataFrame, procedures: DataFrame) -> DataFrame:
    dx = diagnoses.groupBy("SEQ").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("DX").alias("detail"), "SEQ", "rows", F.lit(None).cast("long").alias("imputed_dates")
    )
    px = procedures.groupBy("SEQ").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("PX_DATE_IMPUTED") == 1).cast("long").alias("imputed_dates")
    ).select(F.lit("PX").alias("detail"), "SEQ", "rows", "imputed_dates")
    return dx.unionByName(px)


def encounter_value_distribution(rows: DataFrame) -> DataFrame:
    fields = {c: v(c) for c in ("ADMSRC", "ADMTYPE", "STATUS", "RACE", "PAYCODE1", "SEX")}
    return value_distribution(rows, fields)


def monthly_discharges(encounters: DataFrame) -> DataFrame:
    """Discharges, distinct patients and total stay per (PROVNUM, year, month); nulls group."""
    return encounters.groupBy("PROVNUM", "Disch_Year", "Disch_Month").agg(
        F.count(F.lit(1)).alias("discharges"),
        F.count_distinct("MRN").alias("patients"),
        F.sum("LOS").cast("long").alias("total_los"),
    )


# ----------------------------------------------------------------------------- jobs


def _encounter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounter_input(extract_rows(table(spark, data_dir, "extract_lines")))


def encounter_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encounter table and, from the same pass, its check counts; return the table."""
    run = JobRun(spark, "encounter_table", data_dir, ("extract_lines",))
    checks = Observation("encounter_checks")
    out = materialize(encounter_table(_encounter_rows(spark, data_dir), observation=checks), run.path("encounters"))
    counts = spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in checks.get.items()])
    materialize(counts, run.path("checks"))
    run.finish()
    return out


def encounter_table_variant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounter_table(
        _encounter_rows(spark, data_dir), rounded_age=False, null_charge_zero=True, exclude_providers=[TEST_PROVIDER]
    )


def diagnosis_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis_table(_encounter_rows(spark, data_dir))


def procedure_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return procedure_table(_encounter_rows(spark, data_dir))


def physician_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return physician_table(table(spark, data_dir, "physicians"))


def attribute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    descriptions = code_descriptions(spark, table(spark, data_dir, "reference_codes"))
    return attribute_summary(_encounter_rows(spark, data_dir), descriptions)


def encounter_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounter_descriptions(_encounter_rows(spark, data_dir), table(spark, data_dir, "reference_codes"))


def encounter_duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = extract_rows(table(spark, data_dir, "extract_lines"))
    return duplicate_audit(rows, [v("PROVNUM"), v("PCN")], [F.col("layout_values")])


def provider_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _encounter_rows(spark, data_dir)
    return (
        rows.select(v("PROVNUM").alias("PROVNUM"), v("PCN").alias("PCN"))
        .where(F.col("PROVNUM").isNotNull())
        .groupBy("PROVNUM")
        .agg(F.count("PCN").alias("encounters"))
    )


def encounter_condition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounter_conditions(_encounter_rows(spark, data_dir))


def dx_position_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_counts(diagnosis_table(_encounter_rows(spark, data_dir)))


def slot_fill_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _encounter_rows(spark, data_dir)
    return slot_fill_counts(diagnosis_table(rows), procedure_table(rows))


def layout_fill_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = extract_rows(table(spark, data_dir, "extract_lines"))
    return array_profile(rows, "layout_values", CANONICAL_LAYOUT)


def encounter_value_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounter_value_distribution(_encounter_rows(spark, data_dir))


def merged_encounter_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = merge_latest(extract_rows(table(spark, data_dir, "extract_lines")))
    return encounter_table(merged)


def monthly_discharges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_discharges(merged_encounter_table_job(spark, data_dir))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four report tables in the shared folder and reconcile their counts."""
    from carelake.sources.catalog import ReportTables

    run = JobRun(spark, "quality_report_load", data_dir, ("extract_lines", "physicians", "reference_codes"))
    delivered = extract_rows(table(spark, data_dir, "extract_lines"))
    # Parsed once and written to the shared folder with the number of copies: the audit and the report tables read this.
    rows = materialize(delivered.groupBy("layout_values").agg(F.count("*").alias("copies")), run.path("input"))
    materialize(duplicate_audit_of_counts(rows, [v("PROVNUM"), v("PCN")], "copies"), run.path("duplicate_audit"))
    tables = ReportTables(spark, job_dir(spark, "quality_report_load", data_dir, "tables"))
    sources = {
        "encounter": encounter_table(rows),
        "diagnosis": diagnosis_table(rows),
        "procedure": procedure_table(rows),
        "physician": physician_table(table(spark, data_dir, "physicians")),
    }
    ledger = tables.reload(sources)
    descriptions = code_descriptions(spark, table(spark, data_dir, "reference_codes"))
    materialize(attribute_summary(rows, descriptions), run.path("attribute_summary"))
    run.finish()
    return ledger


def attribute_summary_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attribute summary as a report table, truncated first and reconciled like the others."""
    from carelake.sources.catalog import ReportTables

    descriptions = code_descriptions(spark, table(spark, data_dir, "reference_codes"))
    summary = attribute_summary(_encounter_rows(spark, data_dir), descriptions)
    tables = ReportTables(spark, job_dir(spark, "attribute_summary_load", data_dir))
    return tables.reload({"attribute_summary": summary})
