-- Tidy financial table: the 12 tracked us-gaap tags of each company's current
-- company-facts landing, unit USD if listed else the first unit, records filed
-- within five years before 2026-06-30; failing companies give no rows.
WITH cur AS (
  SELECT substr(file_name, 4, 10) AS cik, body
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn
        FROM fact_docs WHERE regexp_full_match(file_name, 'CIK[0-9]{10}\.json'))
  WHERE rn = 1
),
valid AS (SELECT cik, body FROM cur WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
tags(metric, tag, metric_pos) AS (VALUES
  ('revenue', 'Revenues', 0), ('operating_income', 'OperatingIncomeLoss', 1),
  ('net_income', 'NetIncomeLoss', 2), ('eps', 'EarningsPerShareBasic', 3), ('assets', 'Assets', 4),
  ('liabilities', 'Liabilities', 5), ('equity', 'Equity', 6),
  ('ocf', 'NetCashProvidedByUsedInOperatingActivities', 7),
  ('icf', 'NetCashProvidedByUsedInInvestingActivities', 8),
  ('fcf', 'NetCashProvidedByUsedInFinancingActivities', 9), ('capex', 'CapitalExpenditures', 10),
  ('cash', 'CashAndCashEquivalentsAtCarryingValue', 11)),
t AS (
  SELECT v.cik, g.metric, g.tag, g.metric_pos,
         json_extract(v.body, '$.facts."us-gaap"."' || g.tag || '".units') AS units
  FROM valid v, tags g
),
u AS (
  SELECT *, CASE WHEN list_contains(json_keys(units), 'USD') THEN 'USD' ELSE json_keys(units)[1] END AS unit
  FROM t WHERE units IS NOT NULL AND json_type(units) = 'OBJECT'
),
arr AS (
  SELECT cik, metric, tag, metric_pos, unit,
         CAST(json_extract(units, '$."' || unit || '"') AS JSON[]) AS recs
  FROM u WHERE unit IS NOT NULL
),
r AS (
  SELECT cik, metric, tag, metric_pos, unit, i - 1 AS src_pos, recs[i] AS rec
  FROM arr, range(1, coalesce(len(recs), 0) + 1) AS x(i)
),
f AS (
  SELECT *,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.filed'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(try_strptime(json_extract_string(rec, '$.filed'), '%Y-%m-%d') AS DATE) END AS filed_date,
         CASE WHEN regexp_full_match(json_extract_string(rec, '$.end'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(try_strptime(json_extract_string(rec, '$.end'), '%Y-%m-%d') AS DATE) END AS end_date,
         json_extract(rec, '$.val') AS val
  FROM r
),
bad AS (
  SELECT DISTINCT cik FROM f
  WHERE filed_date IS NULL OR end_date IS NULL
     OR (filed_date > DATE '2026-06-30' - INTERVAL 1825 DAY AND (val IS NULL OR json_type(val) = 'NULL'))
)
SELECT cik, metric, tag AS metric_name,
       CAST(CAST(val AS VARCHAR) AS DECIMAL(28, 6)) AS value,
       unit,
       CAST(json_extract(rec, '$.fy') AS INTEGER) AS fiscal_year,
       json_extract_string(rec, '$.fp') AS fiscal_period,
       json_extract_string(rec, '$.form') AS form,
       filed_date, end_date,
       json_extract_string(rec, '$.frame') AS frame,
       json_extract_string(rec, '$.accn') AS accession_number,
       CAST(metric_pos AS INTEGER) AS metric_pos,
       CAST(src_pos AS INTEGER) AS src_pos
FROM f
WHERE cik NOT IN (SELECT cik FROM bad) AND filed_date > DATE '2026-06-30' - INTERVAL 1825 DAY
