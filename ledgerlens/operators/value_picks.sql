-- Per company, fiscal year and metric of the annual facts in a view named
-- financial: the first-listed fact (pick = 'first') and the latest-filed one,
-- ties to the lowest list position (pick = 'latest_filed').
WITH annual AS (
  SELECT * FROM financial WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY cik, fiscal_year, metric ORDER BY src_pos) AS first_rank,
         row_number() OVER (PARTITION BY cik, fiscal_year, metric ORDER BY filed_date DESC, src_pos) AS latest_rank
  FROM annual
)
SELECT 'first' AS pick, cik, fiscal_year, metric, value, unit, end_date, filed_date, src_pos
FROM ranked WHERE first_rank = 1
UNION ALL
SELECT 'latest_filed', cik, fiscal_year, metric, value, unit, end_date, filed_date, src_pos
FROM ranked WHERE latest_rank = 1
