"""Reference SQL (DuckDB dialect) for the legacy-delivery queries; see ``extracts_sql``.

DuckDB decodes only UTF-8, so records are split on the '|' byte in their hex
form (each byte followed by a comma keeps the split byte-aligned) and only the
used positions, which carry plain ASCII, are decoded.
"""

from __future__ import annotations

from carelake.layout import CANONICAL_LAYOUT, LEGACY_MIN_FIELDS, LEGACY_POSITIONS
from carelake.plans.extracts_sql import _encounter_select, col_sql, date_sql, days_to_ts_sql, null_if_token_sql

_INDEX = {name: i + 1 for i, name in enumerate(LEGACY_POSITIONS.values())}
_POSITIONS = "[" + ", ".join(str(p) for p in LEGACY_POSITIONS) + "]"


def _p(name: str) -> str:
    return f"position_values[{_INDEX[name]}]"


_FIELD = "decode(unhex(replace(hexfields[p + 1], ',', '')))"

SCAN_CTE = f"""
legacy_split AS (
  SELECT line_id, file_name, line_no,
    string_split(regexp_replace(hex(record), '(..)', '\\1,', 'g'), '7C,') AS hexfields
  FROM legacy_lines
),
scanned AS (
  SELECT line_id, file_name, line_no, len(hexfields) AS n_fields,
    [{null_if_token_sql(_FIELD)} FOR p IN {_POSITIONS}] AS position_values
  FROM legacy_split
),
providers AS (
  SELECT legacy_id, min(medicare_id) AS medicare_id FROM facilities WHERE legacy_id IS NOT NULL GROUP BY legacy_id
),
recoded AS (
  SELECT s.*,
    coalesce(pr.medicare_id, {_p('PROVNUM')}) AS new_provnum,
    replace(replace(replace({_p('SEX')}, 'Female', 'F'), 'Male', 'M'), 'Unknown', 'U') AS new_sex,
    CASE WHEN {_p('RACE')} IS NULL OR {_p('RACE')} = '6' THEN '9' ELSE {_p('RACE')} END AS new_race,
    substr({_p('ZIP')}, 1, 5) AS new_zip
  FROM scanned s LEFT JOIN providers pr ON {_p('PROVNUM')} = pr.legacy_id
)"""


def _layout_value(name: str) -> str:
    overrides = {"PROVNUM": "new_provnum", "SEX": "new_sex", "RACE": "new_race", "ZIP": "new_zip", "SPTTYPE": "'1'"}
    if name in overrides:
        return overrides[name]
    if name in _INDEX:
        return _p(name)
    return "CAST(NULL AS VARCHAR)"


CONVERTED_CTE = f"""{SCAN_CTE},
converted AS (SELECT [{', '.join(_layout_value(c) for c in CANONICAL_LAYOUT)}] AS layout_values FROM recoded),
conv AS (SELECT DISTINCT layout_values FROM converted)"""

SCAN_POSITIONAL_SQL = f"WITH {SCAN_CTE} SELECT line_id, file_name, line_no, position_values FROM scanned"

LEGACY_LAYOUT_CHECK_SQL = f"""
WITH {SCAN_CTE}
SELECT file_name, count(*) AS lines, CAST(min(n_fields) AS INTEGER) AS min_fields,
  CAST(max(n_fields) AS INTEGER) AS max_fields, count(*) FILTER (WHERE n_fields < {LEGACY_MIN_FIELDS}) AS short_lines
FROM scanned GROUP BY file_name
"""

LEGACY_SHORT_LINES_SQL = f"""
WITH {SCAN_CTE}
SELECT line_id, file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields FROM scanned
WHERE n_fields < {LEGACY_MIN_FIELDS}
"""

CONVERT_LEGACY_LAYOUT_SQL = f"WITH {CONVERTED_CTE} SELECT layout_values FROM conv"

LEGACY_PREFIX_COUNTS_SQL = f"""
WITH {CONVERTED_CTE}
SELECT 'PCN' AS dimension, substr({col_sql('PCN')}, 1, 2) AS prefix, count({col_sql('PROVNUM')}) AS rows
FROM conv WHERE {col_sql('PCN')} IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'DISDATE', substr({col_sql('DISDATE')}, 1, 2), count({col_sql('PCN')})
FROM conv WHERE {col_sql('DISDATE')} IS NOT NULL GROUP BY 2
"""

LEGACY_RECODE_AUDIT_SQL = f"""
WITH {SCAN_CTE},
pairs AS (
  SELECT unnest([
    {{'field': 'PROVNUM', 'before': {_p('PROVNUM')}, 'after': new_provnum}},
    {{'field': 'SEX', 'before': {_p('SEX')}, 'after': new_sex}},
    {{'field': 'RACE', 'before': {_p('RACE')}, 'after': new_race}},
    {{'field': 'ZIP', 'before': {_p('ZIP')}, 'after': new_zip}}
  ]) AS x FROM recoded
)
SELECT x.field AS field, x.before AS before, x.after AS after, count(*) AS rows FROM pairs GROUP BY 1, 2, 3
"""

LEGACY_DUPLICATE_AUDIT_SQL = f"""
WITH {CONVERTED_CTE}
SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {col_sql('PROVNUM')}, {col_sql('PCN')} FROM converted)) AS account_duplicates,
  count(*) - (SELECT count(*) FROM conv) AS full_duplicates,
  (SELECT count(*) FROM conv) AS rows_after
FROM converted
"""

_DIS = date_sql(col_sql("DISDATE"))

LEGACY_DATE_SUMMARY_SQL = f"""
WITH {CONVERTED_CTE},
d AS (SELECT CAST({_DIS} - DATE '1970-01-01' AS DOUBLE) AS x FROM conv)
SELECT count(*) AS rows, count(x) AS dated,
  {days_to_ts_sql('avg(x)')} AS mean,
  {days_to_ts_sql('min(x)')} AS min,
  {days_to_ts_sql('quantile_cont(x, 0.25)')} AS q25,
  {days_to_ts_sql('quantile_cont(x, 0.5)')} AS q50,
  {days_to_ts_sql('quantile_cont(x, 0.75)')} AS q75,
  {days_to_ts_sql('max(x)')} AS max
FROM d
"""

LEGACY_ENCOUNTER_TABLE_SQL = f"WITH {CONVERTED_CTE}, {_encounter_select('conv')}"
