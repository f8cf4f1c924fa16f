"""DuckDB SQL that states what the jobs over repeated deliveries return."""

from __future__ import annotations

from carelake.layout import CANONICAL_LAYOUT, DATE_COLUMNS
from carelake.plans.extracts_sql import APPEND_EXTRACTS_SQL, MERGED_ENCOUNTER_TABLE_SQL, ROWS_CTE, col_sql, date_sql

_START = "regexp_extract(file_name, '_4800_([0-9]{8})', 1)"
_PLAIN_NUMBER = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def number_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {_PLAIN_NUMBER}) THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


RESTATEMENT_LOG_SQL = f"""
WITH {ROWS_CTE},
versions AS (
  SELECT {col_sql('PCN')} AS PCN, file_name, layout_values FROM rows
  QUALIFY row_number() OVER (PARTITION BY {col_sql('PCN')}, file_name ORDER BY line_no DESC) = 1),
fields AS (
  SELECT PCN, file_name, unnest({list(CANONICAL_LAYOUT)}) AS column_name, unnest(layout_values) AS new_value FROM versions),
pairs AS (
  SELECT *, lag(file_name) OVER account AS previous_file_name, lag(new_value) OVER account AS old_value
  FROM fields WINDOW account AS (PARTITION BY PCN, column_name ORDER BY {_START}, file_name))
SELECT PCN, file_name, previous_file_name, column_name, old_value, new_value FROM pairs
WHERE previous_file_name IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

MONTH_COMPLETENESS_SQL = f"""
WITH {ROWS_CTE},
refreshes AS (SELECT DISTINCT {_START} AS refresh FROM extract_lines),
states AS (
  SELECT refresh, layout_values, {date_sql(col_sql('DISDATE'))} AS discharged FROM rows JOIN refreshes ON {_START} <= refresh
  QUALIFY row_number() OVER (PARTITION BY refresh, {col_sql('PCN')} ORDER BY {_START} DESC, file_name DESC, line_no DESC) = 1),
totals AS (
  SELECT {col_sql('PROVNUM')} AS PROVNUM, CAST(year(discharged) AS INT) AS Disch_Year, CAST(month(discharged) AS INT) AS Disch_Month,
    refresh, count(*) AS accounts, sum({number_sql(col_sql('TOTALCLM'))}) AS total_charge
  FROM states GROUP BY ALL)
SELECT *, accounts / max(accounts) FILTER (refresh = (SELECT max(refresh) FROM refreshes))
  OVER (PARTITION BY PROVNUM, Disch_Year, Disch_Month) AS completeness
FROM totals
"""

_BAD_DATES = " + ".join(f"CAST({col_sql(c)} IS NOT NULL AND {date_sql(col_sql(c))} IS NULL AS INT)" for c in DATE_COLUMNS)
STRICT_DELIVERY_LOAD_SQL = f"""
WITH {ROWS_CTE},
files AS (SELECT file_name, count(*) FILTER (line_no > 1) AS data_rows FROM extract_lines GROUP BY file_name),
malformed AS (SELECT file_name, count(*) AS n FROM split_lines WHERE len(fields) <> len(header) GROUP BY file_name),
faults AS (
  SELECT file_name, sum({_BAD_DATES}) AS bad_dates, count(DISTINCT layout_values) AS different,
    count(*) FILTER ({col_sql('TOTALCLM')} IS NOT NULL AND {number_sql(col_sql('TOTALCLM'))} IS NULL) AS bad_charges
  FROM rows GROUP BY file_name),
checked AS (
  SELECT file_name, data_rows, coalesce(m.n, 0) AS malformed_lines, CAST(coalesce(bad_dates, 0) AS BIGINT) AS bad_dates,
    coalesce(bad_charges, 0) AS bad_charges, coalesce(different, 0) AS different
  FROM files LEFT JOIN malformed m USING (file_name) LEFT JOIN faults USING (file_name))
SELECT * EXCLUDE (different), malformed_lines + bad_dates + bad_charges = 0 AS accepted,
  CASE WHEN malformed_lines + bad_dates + bad_charges = 0 THEN different ELSE 0 END AS loaded_rows
FROM checked
"""

CHRONOLOGICAL_EXTRACT_SQL = f"""
WITH merged AS ({APPEND_EXTRACTS_SQL})
SELECT row_number() OVER (ORDER BY discharge_date NULLS LAST, PCN NULLS LAST) AS position, PCN, discharge_date
FROM (SELECT PCN, {date_sql(col_sql('DISDATE'))} AS discharge_date FROM merged)
"""

PHYSICIAN_PROFILE_SQL = f"""
WITH encounters AS ({MERGED_ENCOUNTER_TABLE_SQL})
SELECT e.PROVNUM, e.ATTMD, any_value(p.md_name) AS md_name, any_value(p.specialty) AS specialty, count(*) AS cases,
  CAST(sum(Died) AS BIGINT) AS deaths, avg(LOS) AS average_los, avg(TOTALCLM) AS average_charge
FROM encounters e LEFT JOIN physicians p ON md_id = ATTMD GROUP BY e.PROVNUM, e.ATTMD
"""

_REVENUE_SLOTS = ", ".join(f"{{'code': {col_sql(f'REVCOD{n}')}, 'charge': {number_sql(col_sql(f'CHARGE{n}'))}}}" for n in range(1, 51))
REVENUE_CENTER_CHARGES_SQL = f"""
WITH merged AS ({APPEND_EXTRACTS_SQL}),
slots AS (SELECT PCN, {col_sql('PROVNUM')} AS PROVNUM, unnest([{_REVENUE_SLOTS}]) AS slot FROM merged)
SELECT PROVNUM, slot.code AS revenue_code, count(*) AS lines, count(DISTINCT coalesce(PCN, '')) AS encounters, sum(slot.charge) AS total_charge
FROM slots WHERE slot.code IS NOT NULL GROUP BY ALL
"""

COMPACT_MERGED_TABLE_SQL = f"""
WITH {ROWS_CTE}, merged AS ({APPEND_EXTRACTS_SQL}),
delivered AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, {col_sql('PCN')} FROM rows) GROUP BY file_name),
current AS (SELECT file_name, count(*) AS n FROM merged GROUP BY file_name)
SELECT file_name, coalesce(d.n, 0) AS delivered_accounts, coalesce(c.n, 0) AS current_accounts,
  coalesce(d.n, 0) - coalesce(c.n, 0) AS superseded_accounts
FROM (SELECT DISTINCT file_name FROM extract_lines) LEFT JOIN delivered d USING (file_name) LEFT JOIN current c USING (file_name)
"""
