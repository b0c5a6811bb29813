-- Balance-sheet check per company year on the first-listed annual facts of a
-- view named financial (the tidy financial table).
WITH annual AS (
  SELECT * FROM financial WHERE fiscal_period = 'FY' AND fiscal_year IS NOT NULL
),
pick AS (
  SELECT cik, fiscal_year, metric, arg_min(value, src_pos) AS value
  FROM annual WHERE metric IN ('assets', 'liabilities', 'equity')
  GROUP BY cik, fiscal_year, metric
),
p AS (
  SELECT cik, fiscal_year,
         max(value) FILTER (WHERE metric = 'assets') AS assets,
         max(value) FILTER (WHERE metric = 'liabilities') AS liabilities,
         max(value) FILTER (WHERE metric = 'equity') AS equity
  FROM pick GROUP BY cik, fiscal_year
),
c AS (
  SELECT *, CAST(assets - (liabilities + equity) AS DECIMAL(28, 6)) AS diff
  FROM p WHERE assets IS NOT NULL AND liabilities IS NOT NULL AND equity IS NOT NULL
),
d AS (
  SELECT *, CASE WHEN assets = 0 THEN 0.0
                 ELSE abs(CAST(diff AS DOUBLE) / CAST(assets AS DOUBLE) * 100) END AS diff_pct
  FROM c
)
SELECT cik, fiscal_year, assets, liabilities, equity, diff, diff_pct,
       CASE WHEN diff_pct > 1 THEN 'failed' ELSE 'passed' END AS status,
       CASE WHEN diff_pct > 1
            THEN 'FY' || fiscal_year || ': Assets balance check failed. Difference: $'
                 || format('{:,.0f}', CAST(diff AS DOUBLE)) || ' (' || format('{:.2f}', diff_pct) || '%)'
            ELSE 'FY' || fiscal_year || ': Assets balance check passed' END AS message
FROM d
