-- Newest annual figures known at each month end up to 2026-06-30, from the view
-- financial: every month of a company is compared with all of its facts.
WITH fy AS (SELECT * FROM financial WHERE fiscal_period = 'FY'),
months AS (
  SELECT cik, last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT cik, date_trunc('month', min(filed_date)) AS first_month FROM fy GROUP BY cik),
       range(first_month::TIMESTAMP, TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) AS r(m)
),
known AS (
  SELECT month_end, fy.*, max(end_date) OVER (PARTITION BY fy.cik, month_end) AS period_end
  FROM months JOIN fy ON fy.cik = months.cik AND fy.filed_date <= months.month_end
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY cik, month_end, metric ORDER BY filed_date DESC, src_pos) AS rn
  FROM known WHERE end_date = period_end
)
SELECT cik, month_end, period_end,
       max(value) FILTER (metric = 'revenue') AS revenue,
       max(value) FILTER (metric = 'operating_income') AS operating_income,
       max(value) FILTER (metric = 'net_income') AS net_income,
       max(value) FILTER (metric = 'eps') AS eps,
       max(value) FILTER (metric = 'assets') AS assets,
       max(value) FILTER (metric = 'liabilities') AS liabilities,
       max(value) FILTER (metric = 'equity') AS equity,
       max(value) FILTER (metric = 'ocf') AS ocf,
       max(value) FILTER (metric = 'icf') AS icf,
       max(value) FILTER (metric = 'fcf') AS fcf,
       max(value) FILTER (metric = 'capex') AS capex,
       max(value) FILTER (metric = 'cash') AS cash
FROM picked WHERE rn = 1
GROUP BY cik, month_end, period_end
