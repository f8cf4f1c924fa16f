"""Reference SQL (DuckDB dialect) for the extract and quality-report queries.

Each constant states, over the raw tables registered as views under their
own names, what the Spark job of the same name returns.  The tests run them
in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from carelake.layout import CANONICAL_LAYOUT, DATE_COLUMNS, DIAGNOSES, NULL_TOKENS, POS, PROCEDURES

_LAYOUT_LIST = "[" + ", ".join(f"'{c}'" for c in CANONICAL_LAYOUT) + "]"
_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def null_if_token_sql(x: str) -> str:
    return f"(CASE WHEN {x} = '' OR {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def date_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%m%d%Y') AS DATE) END)"


def col_sql(name: str, values: str = "layout_values") -> str:
    return f"{values}[{POS[name] + 1}]"


def days_to_ts_sql(x: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_microseconds(CAST(round(({x}) * 86400000000.0) AS BIGINT)))"


# Data lines aligned by their own file's header (field-count mismatches dropped).
ROWS_CTE = f"""
hdr AS (
  SELECT file_name, string_split(line, '|') AS header FROM extract_lines WHERE line_no = 1
),
split_lines AS (
  SELECT e.line_id, e.file_name, e.line_no, string_split(e.line, '|') AS fields, h.header
  FROM extract_lines e JOIN hdr h ON e.file_name = h.file_name
  WHERE e.line_no > 1
),
rows AS (
  SELECT line_id, file_name, line_no,
    [CASE WHEN list_position(header, c) IS NULL THEN NULL
          ELSE {null_if_token_sql('fields[list_position(header, c)]')} END
     FOR c IN {_LAYOUT_LIST}] AS layout_values
  FROM split_lines
  WHERE len(fields) = len(header)
),
enc AS (SELECT DISTINCT layout_values FROM rows)"""

EXTRACT_ROWS_SQL = f"WITH {ROWS_CTE} SELECT line_id, file_name, line_no, layout_values FROM rows"

EXTRACT_LINE_COUNTS_SQL = """
SELECT file_name, count(*) AS lines, count(*) - 1 AS data_rows FROM extract_lines GROUP BY file_name
"""

EXTRACT_HEADER_CHECK_SQL = f"""
WITH h AS (SELECT file_name, string_split(line, '|') AS header FROM extract_lines WHERE line_no = 1),
p AS (
  SELECT file_name, header,
    [list_position(header, c) FOR c IN {_LAYOUT_LIST} IF list_position(header, c) IS NOT NULL] AS present
  FROM h
)
SELECT file_name,
  CAST(len(header) AS INTEGER) AS n_columns,
  [c FOR c IN {_LAYOUT_LIST} IF NOT list_contains(header, c)] AS missing,
  [x FOR x IN header IF NOT list_contains({_LAYOUT_LIST}, x)] AS extra,
  present = list_sort(present) AS in_order
FROM p
"""

_DIS = date_sql(col_sql("DISDATE"))

EXTRACT_DATE_SUMMARY_SQL = f"""
WITH {ROWS_CTE},
d AS (SELECT file_name, CAST({_DIS} - DATE '1970-01-01' AS DOUBLE) AS x FROM rows)
SELECT file_name,
  count(*) AS rows,
  count(x) AS dated,
  {days_to_ts_sql('avg(x)')} AS mean,
  {days_to_ts_sql('min(x)')} AS min,
  {days_to_ts_sql('quantile_cont(x, 0.25)')} AS q25,
  {days_to_ts_sql('quantile_cont(x, 0.5)')} AS q50,
  {days_to_ts_sql('quantile_cont(x, 0.75)')} AS q75,
  {days_to_ts_sql('max(x)')} AS max
FROM d GROUP BY file_name
"""

_ORDERED = f"""
ordered AS (
  SELECT {col_sql('PCN')} AS PCN, file_name, line_no, layout_values,
    row_number() OVER (PARTITION BY {col_sql('PCN')}
      ORDER BY regexp_extract(file_name, '_4800_([0-9]{{8}})', 1) DESC, file_name DESC, line_no DESC) AS rn
  FROM rows
)"""

APPEND_EXTRACTS_SQL = f"""
WITH {ROWS_CTE}, {_ORDERED}
SELECT PCN, file_name, line_no, layout_values FROM ordered WHERE rn = 1
"""

APPEND_LEDGER_SQL = f"""
WITH {ROWS_CTE},
files AS (
  SELECT file_name, CAST(row_number() OVER (ORDER BY regexp_extract(file_name, '_4800_([0-9]{{8}})', 1), file_name) AS INTEGER) AS step
  FROM (SELECT DISTINCT file_name FROM extract_lines)
),
keyed AS (SELECT f.step, {col_sql('PCN')} AS PCN FROM rows r JOIN files f USING (file_name)),
first_seen AS (SELECT step, count(*) AS n FROM (SELECT PCN, min(step) AS step FROM keyed GROUP BY PCN) GROUP BY step),
new_rows AS (SELECT step, count(*) AS n FROM keyed GROUP BY step),
per AS (
  SELECT f.step, f.file_name, coalesce(nr.n, 0) AS new_rows,
    sum(coalesce(fs.n, 0)) OVER (ORDER BY f.step) AS final_rows
  FROM files f LEFT JOIN new_rows nr USING (step) LEFT JOIN first_seen fs USING (step)
),
led AS (SELECT *, coalesce(lag(final_rows) OVER (ORDER BY step), 0) AS previous_rows FROM per)
SELECT step, file_name, CAST(previous_rows AS BIGINT) AS previous_rows, CAST(new_rows AS BIGINT) AS new_rows,
  CAST(previous_rows + new_rows - final_rows AS BIGINT) AS duplicate_rows, CAST(final_rows AS BIGINT) AS final_rows,
  true AS passed
FROM led
"""

INCREMENTAL_EXTRACT_MERGE_SQL = APPEND_EXTRACTS_SQL
STREAM_EXTRACT_UPSERT_SQL = APPEND_EXTRACTS_SQL

_DATE_STRUCTS = ", ".join(f"{{'column_name': '{c}', 'value': {col_sql(c)}}}" for c in DATE_COLUMNS)

EXTRACT_BAD_DATE_ROWS_SQL = f"""
WITH {ROWS_CTE},
s AS (SELECT line_id, file_name, line_no, unnest([{_DATE_STRUCTS}]) AS f FROM rows)
SELECT line_id, file_name, line_no, f.column_name AS column_name, f.value AS value
FROM s WHERE f.value IS NOT NULL AND {date_sql('f.value')} IS NULL
"""


def _encounter_select(source: str, rounded: bool = True, zero_charge: bool = False, where: str = "") -> str:
    adm, dis, dob = (date_sql(col_sql(c)) for c in ("ADMDATE", "DISDATE", "DOB"))
    charge = f"TRY_CAST({col_sql('TOTALCLM')} AS DOUBLE)"
    if zero_charge:
        charge = f"coalesce({charge}, 0.0)"
    years = "CAST(date_diff('day', dob, adm) AS DOUBLE) / 365.25"
    age = f"CAST(round_even({years}, 0) AS DOUBLE)" if rounded else years
    return f"""
t AS (
  SELECT layout_values, {adm} AS adm, {dis} AS dis, {dob} AS dob, {charge} AS charge FROM {source} {where}
)
SELECT {col_sql('PROVNUM')} AS PROVNUM, {col_sql('PCN')} AS PCN, {col_sql('MRN')} AS MRN,
  adm AS ADMDATE, dis AS DISDATE, charge AS TOTALCLM, {col_sql('PRDIAG')} AS PDX, {col_sql('PRPROC')} AS PPX,
  {col_sql('SEX')} AS SEX, {col_sql('RACE')} AS RACE, {col_sql('ADMTYPE')} AS ADMTYPE, {col_sql('ADMSRC')} AS ADMSRC,
  {col_sql('STATUS')} AS STATUS, {col_sql('PAYCODE1')} AS PAYER, dob AS DOB, {col_sql('ATTMD')} AS ATTMD,
  {col_sql('OPERMD')} AS OPERMD,
  CAST(year(dis) AS INTEGER) AS Disch_Year, CAST(quarter(dis) AS INTEGER) AS Disch_Qtr, CAST(month(dis) AS INTEGER) AS Disch_Month,
  1 AS Discharges,
  CASE WHEN {col_sql('PRDIAG')} IS NOT NULL THEN 1 ELSE 0 END AS Cases_w_PDX,
  CASE WHEN {col_sql('PRPROC')} IS NOT NULL THEN 1 ELSE 0 END AS Cases_w_PPX,
  CAST(CASE WHEN date_diff('day', adm, dis) = 0 THEN 1 ELSE date_diff('day', adm, dis) END AS INTEGER) AS LOS,
  CAST(date_diff('day', dob, adm) AS INTEGER) AS AGE_IN_DAYS,
  {age} AS AGE_IN_YEARS,
  CASE WHEN dob > adm THEN 1 ELSE 0 END AS DOB_GT_ADMDT,
  CASE WHEN adm > dis THEN 1 ELSE 0 END AS ADMDT_GT_DISCHDT,
  CASE WHEN dob IS NULL THEN 1 ELSE 0 END AS DOB_Null,
  CASE WHEN adm IS NULL THEN 1 ELSE 0 END AS Admit_Date_Null,
  CASE WHEN dis IS NULL THEN 1 ELSE 0 END AS Disch_Date_Null,
  CASE WHEN {col_sql('STATUS')} = '20' THEN 1 ELSE 0 END AS Died
FROM t"""


ENCOUNTER_TABLE_SQL = f"WITH {ROWS_CTE}, {_encounter_select('enc')}"
ENCOUNTER_TABLE_VARIANT_SQL = f"""WITH {ROWS_CTE}, {_encounter_select(
    'enc', rounded=False, zero_charge=True, where="WHERE " + col_sql('PROVNUM') + " IS DISTINCT FROM '000000'")}"""
MERGED_ENCOUNTER_TABLE_SQL = f"WITH {ROWS_CTE}, {_ORDERED}, merged AS (SELECT layout_values FROM ordered WHERE rn = 1), {_encounter_select('merged')}"

MONTHLY_DISCHARGES_SQL = f"""
WITH m AS ({MERGED_ENCOUNTER_TABLE_SQL})
SELECT PROVNUM, Disch_Year, Disch_Month, count(*) AS discharges, count(DISTINCT MRN) AS patients,
  CAST(sum(LOS) AS BIGINT) AS total_los
FROM m GROUP BY PROVNUM, Disch_Year, Disch_Month
"""


def _slots(group, code_alias: str, comp_alias: str) -> str:
    return ", ".join(
        f"{{'SEQ': {n}, '{code_alias}': {col_sql(group.code_name(n))}, '{comp_alias}': {col_sql(group.companion_name(n))}}}"
        for n in range(group.slots)
    )


DX_LONG_CTE = f"""
dx_slots AS (
  SELECT {col_sql('PROVNUM')} AS PROVNUM, {col_sql('PCN')} AS PCN, {_DIS} AS DISDATE,
    unnest([{_slots(DIAGNOSES, 'DX', 'POA')}]) AS s
  FROM enc
),
dx AS (
  SELECT PROVNUM, PCN, DISDATE, CAST(s.SEQ AS INTEGER) AS SEQ, s.DX AS DX,
    CASE WHEN s.POA = 'E' THEN '1' ELSE coalesce(s.POA, '') END AS POA
  FROM dx_slots WHERE s.DX IS NOT NULL
)"""

PX_LONG_CTE = f"""
px_slots AS (
  SELECT {col_sql('PROVNUM')} AS PROVNUM, {col_sql('PCN')} AS PCN, {_DIS} AS DISCH_DATE,
    {date_sql(col_sql('ADMDATE'))} AS ADMIT_DATE,
    unnest([{_slots(PROCEDURES, 'PX', 'D')}]) AS s
  FROM enc
),
px AS (
  SELECT PROVNUM, PCN, DISCH_DATE, ADMIT_DATE, CAST(s.SEQ AS INTEGER) AS SEQ, s.PX AS PX,
    coalesce({date_sql('s.D')}, ADMIT_DATE) AS PX_DATE,
    CASE WHEN {date_sql('s.D')} IS NULL THEN 1 ELSE 0 END AS PX_DATE_IMPUTED
  FROM px_slots WHERE s.PX IS NOT NULL
)"""

DIAGNOSIS_TABLE_SQL = f"WITH {ROWS_CTE}, {DX_LONG_CTE} SELECT * FROM dx"
PROCEDURE_TABLE_SQL = f"WITH {ROWS_CTE}, {PX_LONG_CTE} SELECT * FROM px"

DX_POSITION_COUNTS_SQL = f"""
WITH {ROWS_CTE}, {DX_LONG_CTE}
SELECT PROVNUM, SEQ, count(*) AS diagnoses, count(*) FILTER (WHERE POA IN ('Y', '1')) AS present_on_admission
FROM dx WHERE PROVNUM IS NOT NULL GROUP BY PROVNUM, SEQ
"""

SLOT_FILL_COUNTS_SQL = f"""
WITH {ROWS_CTE}, {DX_LONG_CTE}, {PX_LONG_CTE}
SELECT 'DX' AS detail, SEQ, count(*) AS rows, CAST(NULL AS BIGINT) AS imputed_dates FROM dx GROUP BY SEQ
UNION ALL
SELECT 'PX' AS detail, SEQ, count(*) AS rows, count(*) FILTER (WHERE PX_DATE_IMPUTED = 1) AS imputed_dates FROM px GROUP BY SEQ
"""

PHYSICIAN_TABLE_SQL = """
SELECT coalesce(md_id, '') AS md_id, coalesce(md_name, '') AS md_name,
  coalesce(specialty, '') AS specialty, coalesce(provnum, '') AS provnum
FROM physicians
"""

ATTRIBUTE_SUMMARY_SQL = f"""
WITH {ROWS_CTE},
descs AS (
  SELECT code_set, code, description FROM reference_codes
  UNION ALL SELECT 'SEX', 'M', 'Male' UNION ALL SELECT 'SEX', 'F', 'Female' UNION ALL SELECT 'SEX', 'U', 'Unknown'
),
stacked AS (
  SELECT unnest([
    {{'attribute': 'Admit Source', 'code_set': 'ADMSRC', 'code': {col_sql('ADMSRC')}}},
    {{'attribute': 'Admit Type', 'code_set': 'ADMTYPE', 'code': {col_sql('ADMTYPE')}}},
    {{'attribute': 'Payer', 'code_set': 'PAYCODE1', 'code': {col_sql('PAYCODE1')}}},
    {{'attribute': 'Discharge Status', 'code_set': 'STATUS', 'code': {col_sql('STATUS')}}},
    {{'attribute': 'Race', 'code_set': 'RACE', 'code': {col_sql('RACE')}}},
    {{'attribute': 'Sex', 'code_set': 'SEX', 'code': {col_sql('SEX')}}}
  ]) AS a FROM enc
),
counted AS (
  SELECT a.attribute AS attribute, d.code AS code, d.description AS code_description, count(*) AS cases
  FROM stacked s JOIN descs d ON s.a.code_set = d.code_set AND s.a.code = d.code
  GROUP BY a.attribute, d.code, d.description
)
SELECT 'All Facilities' AS facility, code, code_description, cases,
  100.0 * cases / sum(cases) OVER (PARTITION BY attribute) AS percent_of_cases, attribute
FROM counted
"""

_DESCRIBED = (("ADMSRC", "admit_src_description"), ("ADMTYPE", "admit_type_description"),
              ("PAYCODE1", "payer_description"), ("STATUS", "disch_status_description"),
              ("RACE", "race_description"))

ENCOUNTER_DESCRIPTIONS_SQL = f"""
WITH {ROWS_CTE},
e AS (SELECT {col_sql('PROVNUM')} AS PROVNUM, {col_sql('PCN')} AS PCN,
  {', '.join(f"{col_sql(c)} AS {c}" for c, _ in _DESCRIBED)} FROM enc)
SELECT e.PROVNUM, e.PCN, {', '.join(f"e.{c}, r_{c}.description AS {d}" for c, d in _DESCRIBED)}
FROM e
{' '.join(f"LEFT JOIN (SELECT code, description FROM reference_codes WHERE code_set = '{c}') r_{c} ON e.{c} = r_{c}.code" for c, _ in _DESCRIBED)}
"""

ENCOUNTER_DUPLICATE_AUDIT_SQL = f"""
WITH {ROWS_CTE}
SELECT count(*) AS rows,
  count(*) - count(DISTINCT ({col_sql('PROVNUM')}, {col_sql('PCN')})) AS key_duplicates,
  count(*) - count(DISTINCT layout_values) AS full_duplicates,
  count(DISTINCT layout_values) AS rows_after
FROM rows
"""

PROVIDER_COUNTS_SQL = f"""
WITH {ROWS_CTE}
SELECT {col_sql('PROVNUM')} AS PROVNUM, count({col_sql('PCN')}) AS encounters
FROM enc WHERE {col_sql('PROVNUM')} IS NOT NULL GROUP BY 1
"""

_ADM, _DOB = date_sql(col_sql("ADMDATE")), date_sql(col_sql("DOB"))

ENCOUNTER_CONDITION_COUNTS_SQL = f"""
WITH {ROWS_CTE},
t AS (SELECT layout_values, {_ADM} AS adm, {_DIS} AS dis, {_DOB} AS dob FROM enc)
SELECT count(*) AS rows,
  count(*) FILTER (WHERE dis = adm) AS zero_los,
  count(*) FILTER (WHERE dis < adm) AS negative_los,
  count(*) FILTER (WHERE dob > adm) AS dob_after_admit,
  count(*) FILTER (WHERE adm > dis) AS admit_after_discharge,
  count(*) FILTER (WHERE dob IS NULL) AS null_dob,
  count(*) FILTER (WHERE adm IS NULL) AS null_admit,
  count(*) FILTER (WHERE dis IS NULL) AS null_discharge,
  CAST(coalesce(sum(
    (CASE WHEN {col_sql('ADMDATE')} IS NOT NULL AND adm IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN {col_sql('DISDATE')} IS NOT NULL AND dis IS NULL THEN 1 ELSE 0 END)
    + (CASE WHEN {col_sql('DOB')} IS NOT NULL AND dob IS NULL THEN 1 ELSE 0 END)), 0) AS BIGINT) AS unparsed_dates,
  count(*) FILTER (WHERE {col_sql('STATUS')} = '20') AS died
FROM t
"""

LAYOUT_FILL_PROFILE_SQL = f"""
WITH {ROWS_CTE},
n AS (SELECT count(*) AS total FROM rows),
filled AS (
  SELECT CAST(g.i AS INTEGER) AS position, count(r.layout_values[g.i]) AS non_null
  FROM rows r, range(1, 265) g(i) GROUP BY g.i
)
SELECT {_LAYOUT_LIST}[position] AS column_name, position, non_null, n.total - non_null AS nulls
FROM filled, n
"""

ENCOUNTER_VALUE_DISTRIBUTION_SQL = f"""
WITH {ROWS_CTE},
s AS (SELECT unnest([{', '.join(f"{{'field': '{c}', 'value': {col_sql(c)}}}" for c in ('ADMSRC', 'ADMTYPE', 'STATUS', 'RACE', 'PAYCODE1', 'SEX'))}]) AS f FROM enc),
c AS (SELECT f.field AS field, f.value AS value, count(*) AS rows FROM s GROUP BY 1, 2)
SELECT field, value, rows, rows / sum(rows) OVER (PARTITION BY field) AS share FROM c
"""

EXTRACT_FIELD_COUNT_REJECTS_SQL = """
WITH hdr AS (SELECT file_name, len(string_split(line, '|')) AS header_fields FROM extract_lines WHERE line_no = 1)
SELECT e.line_id, e.file_name, e.line_no, CAST(len(string_split(e.line, '|')) AS INTEGER) AS n_fields,
  CAST(h.header_fields AS INTEGER) AS header_fields
FROM extract_lines e JOIN hdr h ON e.file_name = h.file_name
WHERE e.line_no > 1 AND len(string_split(e.line, '|')) <> h.header_fields
"""

QUALITY_REPORT_LOAD_SQL = f"""
WITH {ROWS_CTE}, {DX_LONG_CTE}, {PX_LONG_CTE},
counts AS (
  SELECT 'encounter' AS table_name, (SELECT count(*) FROM enc) AS n
  UNION ALL SELECT 'diagnosis', (SELECT count(*) FROM dx)
  UNION ALL SELECT 'procedure', (SELECT count(*) FROM px)
  UNION ALL SELECT 'physician', (SELECT count(*) FROM physicians)
)
SELECT table_name, n AS source_rows, n AS target_rows, true AS passed FROM counts
"""

ATTRIBUTE_SUMMARY_LOAD_SQL = f"""
WITH s AS ({ATTRIBUTE_SUMMARY_SQL})
SELECT 'attribute_summary' AS table_name, count(*) AS source_rows, count(*) AS target_rows, true AS passed FROM s
"""
