"""Facility dashboards from the four-quarter and quarterly metric sheets.

Metric sheets are small next to the encounter data, but every table here is
still computed once for all facilities (never per facility in a loop) and the
lookups against the fixed reference tables are size-checked broadcasts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import concat_keys, fill_unmatched, map_lookup, per_case_average, recode_exact
from carelake.operators.relational import drop_values, left_join_marked, match_audit, select_periods
from carelake.operators.reshape import expand_codes
from carelake.plans.common import table
from carelake.session import broadcast_if_small


@dataclass(frozen=True)
class DashboardConfig:
    """Report settings; the defaults are those of the quarterly facility reports."""

    benchmark: str = "Top Decile"
    # Infection metrics are reported from the infection counts, not the metric sheets.
    hai_codes: tuple[str, ...] = ("I", "I-CAUTI", "I-CDIFF", "I-CLABSI", "I-MRSA", "I-SSI-CS", "I-SSI-HY")
    # Metric code relabels (whole value).
    code_relabels: dict[str, str] = field(default_factory=lambda: {
        "M30": "30D M", "R30": "30D R", "RS30": "30D RS", "L": "A", "S": "H",
    })
    # Metric description relabels (whole value): shorter condition names.
    description_relabels: dict[str, str] = field(default_factory=lambda: {
        "30 Day Mortality - Heart Attack": "30 Day Mortality - AMI",
        "30 Day Mortality - Heart Failure": "30 Day Mortality - HF",
        "30 Day Mortality - Pneumonia": "30 Day Mortality - PN",
        "30 Day Readmit - Heart Attack": "30 Day Readmit - AMI",
        "30 Day Readmit - Heart Failure": "30 Day Readmit - HF",
        "30 Day Readmit - Pneumonia": "30 Day Readmit - PN",
        "30 Day Readmit - Total Joint": "30 Day Readmit - Joint",
        "SAF 30 Day Readmit - Heart Failure": "SAF 30 Day Readmit - HF",
        "SAF 30 Day Readmit - Pneumonia": "SAF 30 Day Readmit - PN",
        "SAF 30 Day Readmit - Total Joint": "SAF 30 Day Readmit - Joint",
    })
    # Headline metrics of the recent-versus-improvement chart and their short labels.
    two_by_two: dict[str, str] = field(default_factory=lambda: {
        "M": "RAMI", "C": "ECRI", "A": "LOS", "$": "Costs", "R": "HW Read", "30D M": "30D Mort",
        "30D R": "30D Read", "H": "HCAHPS", "OM": "Op Marg", "MSPB": "MSPB", "O": "Overall",
    })
    # Metrics with a quarterly trend chart.
    trend_majors: tuple[str, ...] = ("M", "C", "A", "$", "R", "30D M", "30D R", "30D RS", "H", "OM", "O", "MSPB")
    # Cohort metrics charted on their parent metric's quarters.
    cohorts: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "30D R": ("R30-CA", "R30-CO", "R30-HA", "R30-HF", "R30-PN", "R30-ST", "R30-TJ"),
        "30D M": ("M30-CA", "M30-CO", "M30-HA", "M30-HF", "M30-PN", "M30-ST"),
        "30D RS": ("RS30-CA", "RS30-CO", "RS30-HA", "RS30-HF", "RS30-PN", "RS30-TJ"),
    })
    # Reporting period of each metric family in the current-quarter table.
    current_periods: tuple[tuple[tuple[str, ...], str], ...] = (
        (("M", "C", "A", "$", "R", "30D R", "H", "OM"), "2023 Q2"),
        (("30D M", "30D RS"), "2022 Q2"),
        (("MSPB",), "2020"),
    )
    overall_code: str = "O"
    length_of_stay_code: str = "A"


DEFAULT = DashboardConfig()
FACILITY = ("medicare_id", "facility_name", "facility_abbreviation")
TREND_KEYS = ("medicare_id", "facility_name", "facility_abbreviation", "year_quarter", "metric_code", "benchmark",
              "metric_description")
GAP_ZERO = ("observed_src", "expected_src", "oe_ratio_src", "observed", "expected", "oe_ratio")


def without_infections(sheet: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return drop_values(sheet, "metric_code", cfg.hai_codes)


def relabel(sheet: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return sheet.withColumns({
        "metric_code": recode_exact("metric_code", cfg.code_relabels),
        "metric_description": recode_exact("metric_description", cfg.description_relabels),
    })


def prepare_metrics(fac: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Four-quarter sheet: no infection codes, one benchmark, relabelled, with per-case averages."""
    kept = relabel(without_infections(fac, cfg).where(F.col("benchmark") == cfg.benchmark), cfg)
    return kept.select(
        F.col("metric_code").alias("lu_key"), *FACILITY, "benchmark", "metric_code", "metric_description",
        "qualified", "observed_src", "expected_src", "improvement_src", "recent_src",
        "observed", "expected", "improvement", "recent",
        per_case_average("observed_src", "qualified").alias("average_observed"),
        per_case_average("expected_src", "qualified").alias("average_expected"),
    )


def prepare_quarter_metrics(facqtr: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Quarterly sheet prepared the same way, plus the constant comparison line ``bench``."""
    kept = relabel(without_infections(facqtr, cfg).where(F.col("benchmark") == cfg.benchmark), cfg)
    return kept.select(
        F.col("metric_code").alias("lu_key"), *FACILITY, "benchmark", "metric_code", "metric_description",
        "year_quarter", "benchmark_class",
        "qualified", "observed_src", "expected_src", "oe_ratio_src", "observed", "expected", "oe_ratio",
        per_case_average("observed_src", "qualified").alias("average_observed"),
        per_case_average("expected_src", "qualified").alias("average_expected"),
        F.lit(1).alias("bench"),
    )


def dashboard_2x2(prepared: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return prepared.where(F.col("metric_code").isin(list(cfg.two_by_two))).select(
        "lu_key", *FACILITY, "benchmark", "metric_code", "recent", "improvement",
        map_lookup("metric_code", cfg.two_by_two).alias("metric_abbrv"),
    )


def metric_descriptions(reference_codes: DataFrame) -> DataFrame:
    """(metric_code, metric_description) reference rows."""
    return reference_codes.where(F.col("code_set") == "METRIC").select(
        F.col("code").alias("metric_code"), F.col("description").alias("metric_description")
    )


def spine_cells(prepared_q: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Major-metric cells plus one copy per cohort of each parent cell (before descriptions)."""
    majors = prepared_q.where(F.col("metric_code").isin(list(cfg.trend_majors))).select(
        *FACILITY, "year_quarter", "metric_code", "benchmark"
    )
    return majors.unionByName(expand_codes(majors, "metric_code", cfg.cohorts))


def trend_spine_marked(prepared_q: DataFrame, reference_codes: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    descs = broadcast_if_small(metric_descriptions(reference_codes))
    return left_join_marked(spine_cells(prepared_q, cfg), descs, ["metric_code"], null_safe=False, marker="_matched")


def trend_spine(prepared_q: DataFrame, reference_codes: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return trend_spine_marked(prepared_q, reference_codes, cfg).select(
        *FACILITY, "year_quarter", "metric_code", "benchmark", "metric_description"
    )


def trend_marked(spine: DataFrame, prepared_q: DataFrame) -> DataFrame:
    facts = prepared_q.drop("lu_key", "benchmark_class")
    return left_join_marked(spine, facts, list(TREND_KEYS), null_safe=True, marker="_matched")


def trend_table(spine: DataFrame, prepared_q: DataFrame) -> DataFrame:
    """Gap-filled trend: unmatched spine cells get zeros, bench 1 and null qualified/averages."""
    j = trend_marked(spine, prepared_q)
    m = F.col("_matched")
    fills = {c: fill_unmatched(m, F.lit(0.0), c).alias(c) for c in GAP_ZERO}
    return j.select(
        concat_keys("metric_code", "year_quarter").alias("lu_key"),
        *FACILITY, "benchmark", "metric_code", "metric_description", "year_quarter",
        F.when(m, F.col("qualified")).alias("qualified"),
        *[fills[c] for c in GAP_ZERO],
        fill_unmatched(m, F.lit(1), "bench").alias("bench"),
        F.when(m, F.col("average_observed")).alias("average_observed"),
        F.when(m, F.col("average_expected")).alias("average_expected"),
    )


def trend_match_audit(prepared_q: DataFrame, reference_codes: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    marked_spine = trend_spine_marked(prepared_q, reference_codes, cfg)
    spine = marked_spine.drop("_matched")
    return match_audit(marked_spine, "spine_description").unionByName(
        match_audit(trend_marked(spine, prepared_q), "spine_facts")
    )


def current_four_quarters(prepared: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return drop_values(prepared, "metric_code", [cfg.overall_code]).select(
        "lu_key", *FACILITY, "benchmark", "metric_code", "metric_description", "qualified",
        "observed_src", "expected_src", "recent_src", "average_observed", "average_expected",
    )


def current_quarter(prepared_q: DataFrame, benchmarks: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """Each metric family at its configured period, with peer-group winners and non-winners."""
    cur = select_periods(prepared_q, "metric_code", "year_quarter", cfg.current_periods)
    bench = broadcast_if_small(
        benchmarks.select(
            F.col("metric_code").alias("__code"), F.col("benchmark_class").alias("__class"), "winners", "non_winners"
        )
    )
    j = cur.join(bench, (F.col("metric_code") == F.col("__code")) & (F.col("benchmark_class") == F.col("__class")), "left")
    return j.select(
        F.col("metric_code").alias("lu_key"), *FACILITY, "benchmark_class", "year_quarter", "benchmark",
        "metric_code", "metric_description", "qualified", "observed_src", "expected_src", "oe_ratio_src",
        "average_observed", "winners", "non_winners",
    )


def facility_quarters(prepared_q: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    return prepared_q.where(F.col("metric_code") == cfg.length_of_stay_code).select(
        "facility_name", "facility_abbreviation", "year_quarter"
    )


def benchmark_population(fac: DataFrame, facqtr: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    parts = []
    for name, sheet in (("facility_metrics", fac), ("quarter_metrics", facqtr)):
        parts.append(
            without_infections(sheet, cfg).where(F.col("benchmark").isNotNull())
            .groupBy("benchmark").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("sheet"), "benchmark", "rows")
        )
    return parts[0].unionByName(parts[1])


def cohort_reconciliation(prepared_q: DataFrame, reference_codes: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    """cohort copies against parents, trend rows against spine rows, descriptions found."""
    spine = trend_spine(prepared_q, reference_codes, cfg)
    children = [c for cs in cfg.cohorts.values() for c in cs]
    weights = {p: str(len(cs)) for p, cs in cfg.cohorts.items()}
    parent_weight = F.coalesce(map_lookup("metric_code", weights).cast("long"), F.lit(0))
    # Spine and trend rows are stacked and counted in one aggregate.
    stacked = spine.select(F.lit(True).alias("__spine"), "metric_code", "metric_description").unionByName(
        trend_table(spine, prepared_q).select(F.lit(False).alias("__spine"), "metric_code", "metric_description")
    )
    is_spine = F.col("__spine")
    s = stacked.agg(
        F.coalesce(F.sum(F.when(is_spine, parent_weight)), F.lit(0)).alias("expected_cohorts"),
        F.count_if(is_spine & F.col("metric_code").isin(children)).alias("actual_cohorts"),
        F.count_if(is_spine).alias("spine_rows"),
        F.count_if(is_spine & F.col("metric_description").isNotNull()).alias("described"),
        F.count_if(~is_spine).alias("trend_rows"),
    )
    checks = [
        ("cohort_rows", F.col("expected_cohorts"), F.col("actual_cohorts")),
        ("trend_rows", F.col("spine_rows"), F.col("trend_rows")),
        ("descriptions", F.col("spine_rows"), F.col("described")),
    ]
    structs = [F.struct(F.lit(n).alias("check_name"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
               for n, e, a in checks]
    return s.select(F.inline(F.array(*structs))).withColumn("passed", F.col("expected") == F.col("actual"))


def metric_code_counts(fac: DataFrame, facqtr: DataFrame, cfg: DashboardConfig = DEFAULT) -> DataFrame:
    parts = []
    for name, sheet in (("facility_metrics", fac), ("quarter_metrics", facqtr)):
        kept = without_infections(sheet, cfg).where(F.col("benchmark") == cfg.benchmark)
        parts.append(
            kept.select(
                F.lit(name).alias("sheet"),
                F.col("metric_code").alias("raw_code"),
                F.col("metric_description").alias("raw_description"),
                recode_exact("metric_code", cfg.code_relabels).alias("metric_code"),
                recode_exact("metric_description", cfg.description_relabels).alias("metric_description"),
            ).groupBy("sheet", "raw_code", "raw_description", "metric_code", "metric_description")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return parts[0].unionByName(parts[1])


# ----------------------------------------------------------------------------- jobs


def _fac(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_metrics(table(spark, data_dir, "facility_metrics"))


def _facqtr(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_quarter_metrics(table(spark, data_dir, "quarter_metrics"))


def prepare_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fac(spark, data_dir)


def prepare_quarter_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facqtr(spark, data_dir)


def dashboard_2x2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_2x2(_fac(spark, data_dir))


def trend_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_spine(_facqtr(spark, data_dir), table(spark, data_dir, "reference_codes"))


def trend_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _facqtr(spark, data_dir)
    return trend_table(trend_spine(q, table(spark, data_dir, "reference_codes")), q)


def trend_match_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_match_audit(_facqtr(spark, data_dir), table(spark, data_dir, "reference_codes"))


def current_four_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_four_quarters(_fac(spark, data_dir))


def current_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_quarter(_facqtr(spark, data_dir), table(spark, data_dir, "metric_benchmarks"))


def facility_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return facility_quarters(_facqtr(spark, data_dir))


def benchmark_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_population(table(spark, data_dir, "facility_metrics"), table(spark, data_dir, "quarter_metrics"))


def cohort_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_reconciliation(_facqtr(spark, data_dir), table(spark, data_dir, "reference_codes"))


def metric_code_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_code_counts(table(spark, data_dir, "facility_metrics"), table(spark, data_dir, "quarter_metrics"))
