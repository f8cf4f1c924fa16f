"""DuckDB SQL that states the observed and the risk-adjusted quarterly metrics, with plain joins of stays with stays."""

_STAYS = """
dated AS (
  SELECT PROVNUM, PCN, MRN, STATUS,
    CASE WHEN regexp_full_match(ADMDATE, '[0-9]{8}') THEN CAST(try_strptime(ADMDATE, '%m%d%Y') AS DATE) END AS admitted,
    CASE WHEN regexp_full_match(DISDATE, '[0-9]{8}') THEN CAST(try_strptime(DISDATE, '%m%d%Y') AS DATE) END AS discharged
  FROM discharge_file),
stays AS (
  SELECT PROVNUM, PCN, MRN, admitted, discharged, bool_or(coalesce(STATUS = '20', false)) AS fatal
  FROM dated GROUP BY ALL),
marked AS (
  SELECT s.*, year(discharged) || ' Q' || quarter(discharged) AS year_quarter, EXISTS (
    SELECT 1 FROM stays n WHERE n.PROVNUM = s.PROVNUM AND n.MRN = s.MRN AND n.PCN <> s.PCN
      AND n.admitted - s.discharged BETWEEN 0 AND 30) AS readmitted
  FROM stays s WHERE discharged IS NOT NULL),
facts AS (
  SELECT PROVNUM, PCN, year_quarter, 'M' AS metric_code, CAST(fatal AS INT) AS observed FROM marked
  UNION ALL
  SELECT PROVNUM, PCN, year_quarter, 'L', CASE WHEN discharged = admitted THEN 1 ELSE discharged - admitted END
  FROM marked WHERE admitted IS NOT NULL
  UNION ALL
  SELECT PROVNUM, PCN, year_quarter, 'R', CAST(readmitted AS INT) FROM marked WHERE NOT fatal)
"""

OBSERVED_QUARTER_METRICS_SQL = f"""
WITH {_STAYS}
SELECT PROVNUM AS medicare_id, year_quarter, metric_code, CAST(count(*) AS DOUBLE) AS qualified,
  CAST(sum(observed) AS DOUBLE) AS observed_src, sum(observed) / count(*) AS average_observed
FROM facts GROUP BY ALL
"""

RISK_ADJUSTED_METRICS_SQL = f"""
WITH {_STAYS},
principal AS (SELECT DISTINCT PROVNUM, PCN, left(DX, 3) AS case_type FROM diagnosis_file WHERE TRY_CAST(DXSQN AS INT) = 1),
cases AS (SELECT f.*, coalesce(case_type, '') AS case_type FROM facts f LEFT JOIN principal USING (PROVNUM, PCN)),
rates AS (SELECT metric_code, case_type, sum(observed) / count(*) AS rate FROM cases GROUP BY ALL)
SELECT PROVNUM AS medicare_id, year_quarter, metric_code, CAST(count(*) AS DOUBLE) AS qualified,
  CAST(sum(observed) AS DOUBLE) AS observed_src, sum(rate) AS expected_src,
  CASE WHEN sum(rate) <> 0 THEN sum(observed) / sum(rate) END AS oe_ratio_src
FROM cases JOIN rates USING (metric_code, case_type) GROUP BY PROVNUM, year_quarter, metric_code
"""
