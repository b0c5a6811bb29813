-- Revenue of the quarters and the full year side by side, from the view financial.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cik, fiscal_year, fiscal_period
                               ORDER BY end_date DESC, filed_date DESC, src_pos DESC) AS rn
  FROM financial
  WHERE metric = 'revenue' AND fiscal_year IS NOT NULL AND fiscal_period IN ('Q1', 'Q2', 'Q3', 'FY')
),
picked AS (SELECT * FROM ranked WHERE rn = 1),
panel AS (
  SELECT cik, fiscal_year, max(unit) AS unit,
         max(value) FILTER (fiscal_period = 'Q1') AS q1,
         max(value) FILTER (fiscal_period = 'Q2') AS q2,
         max(value) FILTER (fiscal_period = 'Q3') AS q3,
         max(value) FILTER (fiscal_period = 'FY') AS fy,
         max(end_date) FILTER (fiscal_period = 'FY') AS fy_end_date
  FROM picked GROUP BY cik, fiscal_year
)
SELECT *, CAST(q1 + q2 + q3 AS DECIMAL(38, 6)) AS quarters_sum,
       CAST(fy - (q1 + q2 + q3) AS DECIMAL(38, 6)) AS remainder
FROM panel
