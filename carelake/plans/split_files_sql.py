"""Reference SQL (DuckDB dialect) for the split-file queries; see ``extracts_sql``."""

from __future__ import annotations

from carelake.layout import DX_SLOTS, HEADER_COLUMNS, PX_SLOTS, REV_SLOTS
from carelake.plans.extracts_sql import DX_LONG_CTE

_DEFAULTS = {"ADMSRC": "'9'", "ADMTYPE": "'9'", "PAYCODE1": "'90'"}
_DISCHARGE_COLS = ", ".join(f"coalesce({c}, {_DEFAULTS[c]}) AS {c}" if c in _DEFAULTS else c for c in HEADER_COLUMNS)


def _pivot(kind: str, seq: str, code: str, comp: str, slots: int) -> str:
    aggs = ", ".join(
        f"max({code}) FILTER (WHERE s = {k}) AS c{k}, max({comp}) FILTER (WHERE s = {k}) AS p{k}"
        for k in range(1, slots + 1)
    )
    return f"""
{kind}k AS (
  SELECT PROVNUM, PCN, TRY_CAST({seq} AS INTEGER) AS s, {code}, {comp}
  FROM (SELECT DISTINCT * FROM {'diagnosis_file' if kind == 'dx' else 'procedure_file'})
  WHERE TRY_CAST({seq} AS INTEGER) BETWEEN 1 AND {slots}
),
{kind}w AS (SELECT PROVNUM, PCN, {aggs} FROM {kind}k GROUP BY PROVNUM, PCN)"""


_DX_VALUES = ", ".join(f"x.c{k}, x.p{k}" for k in range(1, DX_SLOTS + 1))
_PX_VALUES = ", ".join(f"y.c{k}, y.p{k}" for k in range(1, PX_SLOTS + 1))
_REV = ", ".join(["CAST(NULL AS VARCHAR)"] * (2 * REV_SLOTS))

ASSEMBLE_CTE = f"""
d AS (SELECT {_DISCHARGE_COLS} FROM (SELECT DISTINCT * FROM discharge_file)),
{_pivot('dx', 'DXSQN', 'DX', 'DXPOA', DX_SLOTS)},
{_pivot('px', 'PRCSQN', 'PROC', 'PRCDATE', PX_SLOTS)},
assembled AS (
  SELECT [{', '.join('d.' + c for c in HEADER_COLUMNS)}, {_DX_VALUES}, {_PX_VALUES}, {_REV}] AS layout_values
  FROM d
  LEFT JOIN dxw x ON d.PROVNUM IS NOT DISTINCT FROM x.PROVNUM AND d.PCN IS NOT DISTINCT FROM x.PCN
  LEFT JOIN pxw y ON d.PROVNUM IS NOT DISTINCT FROM y.PROVNUM AND d.PCN IS NOT DISTINCT FROM y.PCN
)"""

ASSEMBLE_SPLIT_FILES_SQL = f"WITH {ASSEMBLE_CTE} SELECT layout_values FROM assembled"

SPLIT_DX_POSITION_COUNTS_SQL = f"""
WITH {ASSEMBLE_CTE}, enc AS (SELECT DISTINCT layout_values FROM assembled), {DX_LONG_CTE}
SELECT PROVNUM, SEQ, count(*) AS diagnoses, count(*) FILTER (WHERE POA IN ('Y', '1')) AS present_on_admission
FROM dx WHERE PROVNUM IS NOT NULL GROUP BY PROVNUM, SEQ
"""


def _coverage(kind: str, table: str, seq: str, cap: int) -> str:
    return f"""
SELECT '{kind}' AS detail, h.n AS header_rows, k.n AS detail_accounts, h.n - k.n AS difference,
  k.n / h.n AS coverage, m.n / h.n AS matched_rate
FROM (SELECT count(*) AS n FROM d) h,
  (SELECT count(*) AS n FROM (SELECT DISTINCT PROVNUM, PCN FROM (SELECT DISTINCT * FROM {table})
     WHERE TRY_CAST({seq} AS INTEGER) BETWEEN 1 AND {cap})) k,
  (SELECT count(*) AS n FROM d WHERE EXISTS (
     SELECT 1 FROM (SELECT DISTINCT * FROM {table}) t
     WHERE TRY_CAST(t.{seq} AS INTEGER) BETWEEN 1 AND {cap}
       AND t.PROVNUM IS NOT DISTINCT FROM d.PROVNUM AND t.PCN IS NOT DISTINCT FROM d.PCN)) m"""


SPLIT_DETAIL_COVERAGE_SQL = f"""
WITH d AS (SELECT {_DISCHARGE_COLS} FROM (SELECT DISTINCT * FROM discharge_file))
{_coverage('DX', 'diagnosis_file', 'DXSQN', DX_SLOTS)}
UNION ALL
{_coverage('PX', 'procedure_file', 'PRCSQN', PX_SLOTS)}
"""


def _extent(kind: str, table: str, seq: str, cap: int) -> str:
    return f"""
SELECT '{kind}' AS detail, max(TRY_CAST({seq} AS INTEGER)) AS max_sequence, count(*) AS rows,
  count(*) FILTER (WHERE TRY_CAST({seq} AS INTEGER) > {cap}) AS over_cap,
  count(*) - count(*) FILTER (WHERE TRY_CAST({seq} AS INTEGER) > {cap}) AS kept
FROM (SELECT DISTINCT * FROM {table})"""


SPLIT_SEQUENCE_EXTENT_SQL = (
    _extent("DX", "diagnosis_file", "DXSQN", DX_SLOTS) + "\nUNION ALL\n" + _extent("PX", "procedure_file", "PRCSQN", PX_SLOTS)
)


def _dups(name: str, table: str, keys: str) -> str:
    return f"""
SELECT '{name}' AS file, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) AS key_duplicates,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS full_duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_after
FROM {table}"""


SPLIT_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join([
    _dups("discharge", "discharge_file", "PROVNUM, PCN"),
    _dups("diagnosis", "diagnosis_file", "PROVNUM, PCN, DXSQN"),
    _dups("procedure", "procedure_file", "PROVNUM, PCN, PRCSQN"),
])

_SPLIT_COLUMNS = {
    "discharge": ("discharge_file", HEADER_COLUMNS),
    "diagnosis": ("diagnosis_file", ("PROVNUM", "PCN", "DXSQN", "DX", "DXPOA")),
    "procedure": ("procedure_file", ("PROVNUM", "PCN", "PRCSQN", "PROC", "PRCDATE")),
}

SPLIT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS file, '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM {table}"
    for name, (table, cols) in _SPLIT_COLUMNS.items()
    for c in cols
)

DISCHARGE_VALUE_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT {_DISCHARGE_COLS} FROM (SELECT DISTINCT * FROM discharge_file)),
s AS (SELECT unnest([{', '.join(f"{{'field': '{c}', 'value': {c}}}" for c in ('ADMSRC', 'ADMTYPE', 'STATUS', 'RACE', 'PAYCODE1'))}]) AS f FROM d),
c AS (SELECT f.field AS field, f.value AS value, count(*) AS rows FROM s GROUP BY 1, 2)
SELECT field, value, rows, rows / sum(rows) OVER (PARTITION BY field) AS share FROM c
"""

DX_POA_DISTRIBUTION_SQL = """
WITH c AS (SELECT DXPOA AS value, count(*) AS rows FROM (SELECT DISTINCT * FROM diagnosis_file) GROUP BY 1)
SELECT value, rows, rows / sum(rows) OVER () AS share FROM c
"""

SPLIT_SEQUENCE_CONFLICTS_SQL = """
SELECT 'DX' AS detail, PROVNUM, PCN, TRY_CAST(DXSQN AS INTEGER) AS sequence, count(*) AS lines
FROM (SELECT DISTINCT * FROM diagnosis_file) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
UNION ALL
SELECT 'PX' AS detail, PROVNUM, PCN, TRY_CAST(PRCSQN AS INTEGER) AS sequence, count(*) AS lines
FROM (SELECT DISTINCT * FROM procedure_file) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

DX_CODE_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT CASE WHEN TRY_CAST(DXSQN AS INTEGER) = 1 THEN 'principal' ELSE 'secondary' END AS position, DX, count(*) AS rows
  FROM (SELECT DISTINCT * FROM diagnosis_file) GROUP BY 1, 2
)
SELECT position, DX, rows, rows / sum(rows) OVER (PARTITION BY position) AS share FROM c
"""

STREAM_DX_POSITION_COUNTS_SQL = """
SELECT PROVNUM, TRY_CAST(DXSQN AS INTEGER) AS sequence, count(*) AS diagnoses,
  count(*) FILTER (WHERE DXPOA IN ('Y', '1', 'E')) AS present_on_admission
FROM (SELECT DISTINCT PROVNUM, PCN, DXSQN, DX, DXPOA FROM diagnosis_file)
GROUP BY 1, 2
"""
