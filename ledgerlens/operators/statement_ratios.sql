-- Statement ratios per fiscal year end, from the view financial.
WITH picked AS (
  SELECT cik, end_date, metric, value, unit,
         row_number() OVER (PARTITION BY cik, end_date, metric ORDER BY filed_date DESC, src_pos) AS rn
  FROM financial WHERE fiscal_period = 'FY'
),
m AS (SELECT * FROM picked WHERE rn = 1),
ends AS (SELECT DISTINCT cik, end_date FROM m),
earlier AS (
  SELECT e.cik, e.end_date, max(b.end_date) AS before
  FROM ends e JOIN ends b ON b.cik = e.cik AND date_diff('day', b.end_date, e.end_date) BETWEEN 350 AND 380
  GROUP BY e.cik, e.end_date
)
SELECT e.cik, e.end_date, r.value AS revenue,
       CASE WHEN o.unit = c.unit THEN CAST(o.value - abs(c.value) AS DECIMAL(28, 6)) END AS free_cash_flow,
       CASE WHEN r.value > 0 AND oi.unit = r.unit THEN oi.value::DOUBLE / r.value::DOUBLE END AS operating_margin,
       CASE WHEN r.value > 0 AND ni.unit = r.unit THEN ni.value::DOUBLE / r.value::DOUBLE END AS net_margin,
       CASE WHEN a.value > 0 AND ni.unit = a.unit THEN ni.value::DOUBLE / a.value::DOUBLE END AS return_on_assets,
       CASE WHEN a.value > 0 AND l.unit = a.unit THEN l.value::DOUBLE / a.value::DOUBLE END AS liabilities_to_assets,
       CASE WHEN p.value > 0 AND r.unit = p.unit THEN r.value::DOUBLE / p.value::DOUBLE - 1 END AS revenue_growth
FROM ends e
LEFT JOIN earlier y ON y.cik = e.cik AND y.end_date = e.end_date
LEFT JOIN m r ON r.cik = e.cik AND r.end_date = e.end_date AND r.metric = 'revenue'
LEFT JOIN m oi ON oi.cik = e.cik AND oi.end_date = e.end_date AND oi.metric = 'operating_income'
LEFT JOIN m ni ON ni.cik = e.cik AND ni.end_date = e.end_date AND ni.metric = 'net_income'
LEFT JOIN m a ON a.cik = e.cik AND a.end_date = e.end_date AND a.metric = 'assets'
LEFT JOIN m l ON l.cik = e.cik AND l.end_date = e.end_date AND l.metric = 'liabilities'
LEFT JOIN m o ON o.cik = e.cik AND o.end_date = e.end_date AND o.metric = 'ocf'
LEFT JOIN m c ON c.cik = e.cik AND c.end_date = e.end_date AND c.metric = 'capex'
LEFT JOIN m p ON p.cik = e.cik AND p.end_date = y.before AND p.metric = 'revenue'
