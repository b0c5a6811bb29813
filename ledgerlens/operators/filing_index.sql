-- 10-K / 10-Q filing index within five years before 2026-06-30, from the
-- current landing of each submissions file; failing companies give no rows.
WITH cur AS (
  SELECT substr(file_name, 4, 10) AS cik, body
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS rn
        FROM submission_docs WHERE regexp_full_match(file_name, 'CIK[0-9]{10}\.json'))
  WHERE rn = 1
),
arr AS (
  SELECT cik,
         coalesce(CAST(json_extract(body, '$.filings.recent.form') AS VARCHAR[]), []) AS form,
         coalesce(CAST(json_extract(body, '$.filings.recent.filingDate') AS VARCHAR[]), []) AS fdate,
         coalesce(CAST(json_extract(body, '$.filings.recent.accessionNumber') AS VARCHAR[]), []) AS acc,
         coalesce(CAST(json_extract(body, '$.filings.recent.primaryDocument') AS VARCHAR[]), []) AS doc
  FROM cur WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
pos AS (
  SELECT cik, i - 1 AS src_pos, form[i] AS form,
         CASE WHEN i <= len(fdate) THEN fdate[i] END AS fdate_text,
         CASE WHEN i <= len(acc) THEN acc[i] END AS acc,
         CASE WHEN i <= len(doc) THEN doc[i] END AS doc
  FROM arr, range(1, len(form) + 1) AS r(i)
),
kept AS (
  SELECT *,
         CASE WHEN regexp_full_match(fdate_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN try_cast(try_strptime(fdate_text, '%Y-%m-%d') AS DATE) END AS filing_date
  FROM pos WHERE form IN ('10-K', '10-K/A', '10-Q', '10-Q/A')
),
bad AS (
  SELECT DISTINCT cik FROM kept
  WHERE filing_date IS NULL
     OR (filing_date > DATE '2026-06-30' - INTERVAL 1825 DAY AND (acc IS NULL OR doc IS NULL))
)
SELECT cik, form, filing_date, acc AS accession_number, doc AS primary_document,
       'https://www.sec.gov/Archives/edgar/data/' || CAST(CAST(cik AS BIGINT) AS VARCHAR) || '/'
         || replace(acc, '-', '') || '/' || doc AS filing_url,
       CAST(NULL AS INTEGER) AS fiscal_year,
       CAST(src_pos AS INTEGER) AS src_pos
FROM kept
WHERE cik NOT IN (SELECT cik FROM bad) AND filing_date > DATE '2026-06-30' - INTERVAL 1825 DAY
