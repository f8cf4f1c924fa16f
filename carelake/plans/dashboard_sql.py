"""Reference SQL (DuckDB dialect) for the dashboard and infection queries; see ``extracts_sql``."""

from __future__ import annotations

from carelake.plans.dashboard import DEFAULT as CFG
from carelake.plans.infections import DEFAULT as HAI


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _case(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {col} = {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {col} END)"


_FAC = "medicare_id, facility_name, facility_abbreviation"
_KEEP = f"(metric_code IS NULL OR metric_code NOT IN {_in(CFG.hai_codes)}) AND benchmark = {_q(CFG.benchmark)}"

PREPARE_METRICS_SQL = f"""
SELECT {_case('metric_code', CFG.code_relabels)} AS lu_key, {_FAC}, benchmark,
  {_case('metric_code', CFG.code_relabels)} AS metric_code,
  {_case('metric_description', CFG.description_relabels)} AS metric_description,
  qualified, observed_src, expected_src, improvement_src, recent_src, observed, expected, improvement, recent,
  CASE WHEN qualified <> 0 THEN observed_src / qualified END AS average_observed,
  CASE WHEN qualified <> 0 THEN expected_src / qualified END AS average_expected
FROM facility_metrics WHERE {_KEEP}
"""

PREPARE_QUARTER_METRICS_SQL = f"""
SELECT {_case('metric_code', CFG.code_relabels)} AS lu_key, {_FAC}, benchmark,
  {_case('metric_code', CFG.code_relabels)} AS metric_code,
  {_case('metric_description', CFG.description_relabels)} AS metric_description,
  year_quarter, benchmark_class,
  qualified, observed_src, expected_src, oe_ratio_src, observed, expected, oe_ratio,
  CASE WHEN qualified <> 0 THEN observed_src / qualified END AS average_observed,
  CASE WHEN qualified <> 0 THEN expected_src / qualified END AS average_expected,
  1 AS bench
FROM quarter_metrics WHERE {_KEEP}
"""

DASHBOARD_2X2_SQL = f"""
WITH p AS ({PREPARE_METRICS_SQL})
SELECT lu_key, {_FAC}, benchmark, metric_code, recent, improvement,
  {_case('metric_code', CFG.two_by_two).replace('ELSE metric_code', 'ELSE NULL')} AS metric_abbrv
FROM p WHERE metric_code IN {_in(CFG.two_by_two)}
"""

_COHORT_ROWS = " UNION ALL ".join(f"SELECT {_q(p)} AS parent, {_q(c)} AS child" for p, cs in CFG.cohorts.items() for c in cs)

SPINE_CTE = f"""
q AS ({PREPARE_QUARTER_METRICS_SQL}),
majors AS (SELECT {_FAC}, year_quarter, metric_code, benchmark FROM q WHERE metric_code IN {_in(CFG.trend_majors)}),
cohorts AS ({_COHORT_ROWS}),
cells AS (
  SELECT * FROM majors
  UNION ALL
  SELECT m.medicare_id, m.facility_name, m.facility_abbreviation, m.year_quarter, c.child AS metric_code, m.benchmark
  FROM majors m JOIN cohorts c ON m.metric_code = c.parent
),
descs AS (SELECT code, description FROM reference_codes WHERE code_set = 'METRIC'),
spine AS (
  SELECT c.medicare_id, c.facility_name, c.facility_abbreviation, c.year_quarter, c.metric_code, c.benchmark,
    d.description AS metric_description, d.code IS NOT NULL AS matched
  FROM cells c LEFT JOIN descs d ON c.metric_code = d.code
),
joined AS (
  SELECT s.*, f.qualified, f.observed_src, f.expected_src, f.oe_ratio_src, f.observed, f.expected, f.oe_ratio,
    f.bench, f.average_observed, f.average_expected, f.metric_code IS NOT NULL OR f.bench IS NOT NULL AS fact_matched
  FROM spine s LEFT JOIN q f
    ON s.medicare_id IS NOT DISTINCT FROM f.medicare_id AND s.facility_name IS NOT DISTINCT FROM f.facility_name
   AND s.facility_abbreviation IS NOT DISTINCT FROM f.facility_abbreviation
   AND s.year_quarter IS NOT DISTINCT FROM f.year_quarter AND s.metric_code IS NOT DISTINCT FROM f.metric_code
   AND s.benchmark IS NOT DISTINCT FROM f.benchmark AND s.metric_description IS NOT DISTINCT FROM f.metric_description
)"""

TREND_SPINE_SQL = f"WITH {SPINE_CTE} SELECT {_FAC}, year_quarter, metric_code, benchmark, metric_description FROM spine"

TREND_TABLE_SQL = f"""
WITH {SPINE_CTE}
SELECT metric_code || year_quarter AS lu_key, {_FAC}, benchmark, metric_code, metric_description, year_quarter,
  CASE WHEN fact_matched THEN qualified END AS qualified,
  {', '.join(f'CASE WHEN fact_matched THEN {c} ELSE 0.0 END AS {c}' for c in ('observed_src', 'expected_src', 'oe_ratio_src', 'observed', 'expected', 'oe_ratio'))},
  CASE WHEN fact_matched THEN bench ELSE 1 END AS bench,
  CASE WHEN fact_matched THEN average_observed END AS average_observed,
  CASE WHEN fact_matched THEN average_expected END AS average_expected
FROM joined
"""

TREND_MATCH_AUDIT_SQL = f"""
WITH {SPINE_CTE}
SELECT 'spine_description' AS join_name, count(*) FILTER (WHERE matched) AS both,
  count(*) FILTER (WHERE NOT matched) AS left_only, 0 AS right_only FROM spine
UNION ALL
SELECT 'spine_facts', count(*) FILTER (WHERE fact_matched), count(*) FILTER (WHERE NOT fact_matched), 0 FROM joined
"""

CURRENT_FOUR_QUARTERS_SQL = f"""
WITH p AS ({PREPARE_METRICS_SQL})
SELECT lu_key, {_FAC}, benchmark, metric_code, metric_description, qualified, observed_src, expected_src, recent_src,
  average_observed, average_expected
FROM p WHERE metric_code IS NULL OR metric_code <> {_q(CFG.overall_code)}
"""

_PERIODS = " OR ".join(f"(q.metric_code IN {_in(codes)} AND q.year_quarter = {_q(p)})" for codes, p in CFG.current_periods)

CURRENT_QUARTER_SQL = f"""
WITH q AS ({PREPARE_QUARTER_METRICS_SQL})
SELECT q.metric_code AS lu_key, q.medicare_id, q.facility_name, q.facility_abbreviation, q.benchmark_class,
  q.year_quarter, q.benchmark, q.metric_code, q.metric_description, q.qualified, q.observed_src, q.expected_src,
  q.oe_ratio_src, q.average_observed, b.winners, b.non_winners
FROM q LEFT JOIN metric_benchmarks b ON q.metric_code = b.metric_code AND q.benchmark_class = b.benchmark_class
WHERE {_PERIODS}
"""

FACILITY_QUARTERS_SQL = f"""
WITH q AS ({PREPARE_QUARTER_METRICS_SQL})
SELECT facility_name, facility_abbreviation, year_quarter FROM q WHERE metric_code = {_q(CFG.length_of_stay_code)}
"""

_NO_HAI = f"(metric_code IS NULL OR metric_code NOT IN {_in(CFG.hai_codes)})"

BENCHMARK_POPULATION_SQL = f"""
SELECT 'facility_metrics' AS sheet, benchmark, count(*) AS rows FROM facility_metrics
WHERE {_NO_HAI} AND benchmark IS NOT NULL GROUP BY benchmark
UNION ALL
SELECT 'quarter_metrics' AS sheet, benchmark, count(*) AS rows FROM quarter_metrics
WHERE {_NO_HAI} AND benchmark IS NOT NULL GROUP BY benchmark
"""

_WEIGHT = "CASE " + " ".join(f"WHEN metric_code = {_q(p)} THEN {len(cs)}" for p, cs in CFG.cohorts.items()) + " ELSE 0 END"
_CHILDREN = _in([c for cs in CFG.cohorts.values() for c in cs])

COHORT_RECONCILIATION_SQL = f"""
WITH {SPINE_CTE},
s AS (SELECT sum({_WEIGHT}) AS e, count(*) FILTER (WHERE metric_code IN {_CHILDREN}) AS a,
        count(*) AS n, count(metric_description) AS d FROM spine),
t AS (SELECT count(*) AS n FROM joined)
SELECT 'cohort_rows' AS check_name, s.e AS expected, s.a AS actual, s.e = s.a AS passed FROM s
UNION ALL SELECT 'trend_rows', s.n, t.n, s.n = t.n FROM s, t
UNION ALL SELECT 'descriptions', s.n, s.d, s.n = s.d FROM s
"""

METRIC_CODE_COUNTS_SQL = f"""
SELECT 'facility_metrics' AS sheet, metric_code AS raw_code, metric_description AS raw_description,
  {_case('metric_code', CFG.code_relabels)} AS metric_code,
  {_case('metric_description', CFG.description_relabels)} AS metric_description, count(*) AS rows
FROM facility_metrics WHERE {_KEEP} GROUP BY ALL
UNION ALL
SELECT 'quarter_metrics', metric_code, metric_description,
  {_case('metric_code', CFG.code_relabels)}, {_case('metric_description', CFG.description_relabels)}, count(*)
FROM quarter_metrics WHERE {_KEEP} GROUP BY ALL
"""

_LAST = HAI.last_year * 4 + HAI.last_quarter - 1
_BACK = f"({_LAST} - (year * 4 + quarter_number - 1))"

HAI_CTE = f"""
h AS (
  SELECT facility_id, measure, observed_c, expected_c,
    CASE WHEN quarter_number BETWEEN 1 AND 4 AND {_BACK} >= 0 AND {_BACK} < {4 * HAI.years}
         THEN 'Year ' || CAST({HAI.years} - floor({_BACK} / 4) AS INTEGER) END AS rolling_year
  FROM hai_counts WHERE facility_id IS NOT NULL AND measure IS NOT NULL
),
sums AS (
  SELECT facility_id, measure, rolling_year,
    coalesce(CAST(sum(CAST(observed_c AS DECIMAL(38, 12))) AS DOUBLE), 0.0) AS observed_c,
    coalesce(CAST(sum(CAST(expected_c AS DECIMAL(38, 12))) AS DOUBLE), 0.0) AS expected_c
  FROM h WHERE rolling_year IS NOT NULL GROUP BY ALL
),
ry AS (
  SELECT facility_id AS medicare_id, {_q(HAI.code_prefix)} || {_case('measure', HAI.measure_relabels)} AS metric_code,
    rolling_year, observed_c, expected_c,
    CASE WHEN expected_c >= {HAI.expected_floor} THEN observed_c / expected_c END AS sir
  FROM sums
),
comp AS (
  SELECT medicare_id, rolling_year, {_q(HAI.composite_code)} AS metric_code,
    list_reduce(list_sort(list(sir)), lambda a, b: a + b) / count(sir) AS sir
  FROM ry WHERE sir IS NOT NULL GROUP BY ALL
),
card_rows AS (
  SELECT medicare_id, metric_code, rolling_year, sir, observed_c, expected_c FROM ry
  UNION ALL
  SELECT medicare_id, metric_code, rolling_year, sir, NULL, NULL FROM comp
),
card AS (
  SELECT c.medicare_id, f.facility_name, f.facility_abbreviation, c.metric_code, d.description AS metric_description,
    c.rolling_year, c.sir, b.expected_sir, c.observed_c, c.expected_c
  FROM card_rows c
  LEFT JOIN facilities f ON c.medicare_id = f.medicare_id
  LEFT JOIN (SELECT code, description FROM reference_codes WHERE code_set = 'METRIC') d ON c.metric_code = d.code
  LEFT JOIN (SELECT metric_code, expected_sir FROM metric_benchmarks WHERE benchmark_class IS NULL) b
    ON c.metric_code = b.metric_code
)"""

_DISPLAY_EXPR = "CASE WHEN sir IS NULL THEN 'Expected < 1' ELSE CAST(sir AS VARCHAR) END"
_DISPLAY = f"{_DISPLAY_EXPR} AS sir_display"

HAI_ROLLING_YEAR_SQL = f"""WITH {HAI_CTE}
SELECT medicare_id, metric_code, rolling_year, observed_c, expected_c, sir, {_DISPLAY} FROM ry"""
STREAM_HAI_ROLLING_YEAR_SQL = HAI_ROLLING_YEAR_SQL
HAI_COMPOSITE_SQL = f"WITH {HAI_CTE} SELECT medicare_id, rolling_year, metric_code, sir FROM comp"
INFECTION_SCORECARD_SQL = f"""WITH {HAI_CTE}
SELECT medicare_id, facility_name, facility_abbreviation, metric_code, metric_description, rolling_year, sir,
  CASE WHEN metric_code = 'I' THEN CAST(sir AS VARCHAR) ELSE {_DISPLAY_EXPR} END AS sir_display,
  expected_sir, observed_c, expected_c FROM card"""
HAI_INCOMPLETE_YEARS_SQL = f"""WITH {HAI_CTE}
SELECT medicare_id, rolling_year, count(*) AS n_metrics FROM card GROUP BY ALL HAVING count(*) < {HAI.complete_rows}"""
HAI_SLICES_SQL = f"""WITH {HAI_CTE}
SELECT facility_name, metric_code, rolling_year, sir,
  CASE WHEN metric_code = 'I' THEN CAST(sir AS VARCHAR) ELSE {_DISPLAY_EXPR} END AS sir_display,
  expected_sir, observed_c, expected_c FROM card
WHERE metric_code IN {_in(HAI.codes)}"""

_REPORTS = ("dashboard_2x2", "trend_table", "current_four_quarters", "current_quarter", "facility_quarters",
            "infection_scorecard", "facility") + tuple(f"hai_{c}" for c in HAI.codes)
_REPORT_LIST = "[" + ", ".join(_q(r) for r in _REPORTS) + "]"

REPORT_FANOUT_SQL = f"""
WITH roster AS (SELECT DISTINCT facility_name FROM facilities WHERE facility_name IS NOT NULL),
counts AS (
  SELECT 'dashboard_2x2' AS report, facility_name, count(*) AS n FROM ({DASHBOARD_2X2_SQL}) GROUP BY ALL
  UNION ALL SELECT 'trend_table', facility_name, count(*) FROM ({TREND_TABLE_SQL}) GROUP BY ALL
  UNION ALL SELECT 'current_four_quarters', facility_name, count(*) FROM ({CURRENT_FOUR_QUARTERS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'current_quarter', facility_name, count(*) FROM ({CURRENT_QUARTER_SQL}) GROUP BY ALL
  UNION ALL SELECT 'facility_quarters', facility_name, count(*) FROM ({FACILITY_QUARTERS_SQL}) GROUP BY ALL
  UNION ALL SELECT 'infection_scorecard', facility_name, count(*) FROM ({INFECTION_SCORECARD_SQL}) GROUP BY ALL
  UNION ALL SELECT 'facility', facility_name, count(*) FROM facilities GROUP BY ALL
  UNION ALL SELECT 'hai_' || metric_code, facility_name, count(*) FROM ({HAI_SLICES_SQL}) GROUP BY ALL
),
grid AS (SELECT r.facility_name, unnest({_REPORT_LIST}) AS report FROM roster r)
SELECT g.facility_name, g.report, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c ON g.facility_name = c.facility_name AND g.report = c.report
"""

REPORT_MANIFEST_SQL = f"""
WITH f AS ({REPORT_FANOUT_SQL})
SELECT facility_name, count(*) AS reports, count(*) FILTER (WHERE rows = 0) AS empty_reports,
  CAST(sum(rows) AS BIGINT) AS total_rows
FROM f GROUP BY facility_name
"""


def _export_counts_sql(name: str, sql: str, columns: list[str], filled: str = "0") -> str:
    """Rows and filled fields per facility of an export; ``filled`` counts fields that are shown although they are null."""
    fields = " + ".join(f"CAST(nullif(CAST({c} AS VARCHAR), '') IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan' AS INT)" for c in columns)
    return f"""SELECT '{name}' AS export, nullif(facility_name, '') AS facility_name, count(*) AS rows,
  CAST(sum({fields} + {filled}) AS BIGINT) AS filled_fields FROM ({sql}) GROUP BY ALL"""


_SPINE = ["facility_name", "facility_abbreviation", "medicare_id", "year_quarter", "metric_code", "benchmark", "metric_description"]
_MEASURES = ["qualified", "observed_src", "expected_src", "oe_ratio_src", "observed", "expected", "oe_ratio", "bench", "average_observed", "average_expected"]
_SCORECARD = ["medicare_id", "facility_name", "facility_abbreviation", "metric_code", "metric_description", "rolling_year",
              "sir", "sir_display", "expected_sir", "observed_c", "expected_c"]
CHECK_EXPORTS_SQL = "\nUNION ALL\n".join([
    _export_counts_sql("trend_table", TREND_TABLE_SQL, ["lu_key", *_SPINE, *_MEASURES]),
    _export_counts_sql("trend_spine", TREND_SPINE_SQL, _SPINE),
    _export_counts_sql("trend_facts", PREPARE_QUARTER_METRICS_SQL, [*_SPINE, *_MEASURES]),
    _export_counts_sql("infection_scorecard", INFECTION_SCORECARD_SQL, _SCORECARD, "CASE WHEN metric_code = 'I' THEN 2 ELSE 0 END"),
])
