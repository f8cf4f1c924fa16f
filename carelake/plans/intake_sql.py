"""DuckDB SQL that states what the reports over the whole intake return."""

from __future__ import annotations

from carelake.plans.deliveries_sql import number_sql
from carelake.plans.extracts_sql import APPEND_EXTRACTS_SQL, MERGED_ENCOUNTER_TABLE_SQL, col_sql, date_sql
from carelake.plans.legacy_sql import CONVERT_LEGACY_LAYOUT_SQL
from carelake.plans.split_files_sql import ASSEMBLE_SPLIT_FILES_SQL

_SLOT_NAMES = ("PRDIAG", *(f"SECDX{n}" for n in range(1, 41)))
_POAS = ("PRDIAGPOA", *(f"SECDX{n}POA" for n in range(1, 41)))
_PROCEDURES = ("PRPROC", *(f"SECPRC{n}" for n in range(1, 31)))


def _filled(names: tuple[str, ...]) -> str:
    return " + ".join(f"CAST({col_sql(n)} IS NOT NULL AS INT)" for n in names)


_PRESENT = " + ".join(
    f"CAST({col_sql(dx)} IS NOT NULL AND coalesce({col_sql(poa)} IN ('Y', '1', 'E'), false) AS INT)" for dx, poa in zip(_SLOT_NAMES, _POAS)
)
_DOB, _ADM, _DIS = (date_sql(col_sql(c)) for c in ("DOB", "ADMDATE", "DISDATE"))
_FACTS = f"""
intake AS (
  SELECT layout_values FROM ({APPEND_EXTRACTS_SQL}) UNION SELECT layout_values FROM ({CONVERT_LEGACY_LAYOUT_SQL})
  UNION SELECT layout_values FROM ({ASSEMBLE_SPLIT_FILES_SQL})),
facts AS (
  SELECT {col_sql('PROVNUM')} AS PROVNUM, CAST(year({_DIS}) AS INT) AS Disch_Year, CAST(quarter({_DIS}) AS INT) AS Disch_Qtr,
    {_filled(_SLOT_NAMES)} AS dx, {_filled(_PROCEDURES)} AS px, {_PRESENT} AS present,
    coalesce({_DOB} <= {_ADM} AND {_ADM} <= {_DIS}, false) AS sound, coalesce({col_sql('STATUS')} = '20', false) AS died,
    {number_sql(col_sql('TOTALCLM'))} AS charge
  FROM intake)"""

SYSTEM_REPORT_LOAD_SQL = f"""
WITH {_FACTS}
SELECT PROVNUM, Disch_Year, Disch_Qtr, count(*) AS encounters, CAST(sum(dx) AS BIGINT) AS diagnoses, CAST(sum(px) AS BIGINT) AS procedures,
  count(*) FILTER (died) AS deaths, sum(charge) AS total_charge
FROM facts GROUP BY ALL
"""

QUALITY_SCORECARD_SQL = f"""
WITH {_FACTS}, rates AS (
  SELECT PROVNUM, Disch_Year, Disch_Qtr, count(*) AS encounters, count(*) FILTER (dx > 0) / count(*) AS dx_rate,
    count(*) FILTER (px > 0) / count(*) AS px_rate, CASE WHEN sum(dx) > 0 THEN sum(present) / sum(dx) END AS poa_rate,
    count(*) FILTER (sound) / count(*) AS date_rate
  FROM facts GROUP BY ALL)
SELECT *, dx_rate >= 0.99 AS dx_passed, coalesce(poa_rate >= 0.9, false) AS poa_passed FROM rates
"""

# What the latest release must hold of encounters.
LATEST_ENCOUNTERS_SQL = MERGED_ENCOUNTER_TABLE_SQL
