-- Current landing time and landing counts per landed file or document.
WITH t AS (
  SELECT 'submission_docs' AS source, file_name AS file_key, landed_at, length(body) AS n FROM submission_docs
  UNION ALL
  SELECT 'fact_docs', file_name, landed_at, length(body) FROM fact_docs
  UNION ALL
  SELECT 'filing_docs', doc_path, landed_at, length(html) FROM filing_docs
)
SELECT source, file_key, max(landed_at) AS landed_at,
       CAST(count(DISTINCT landed_at) AS INTEGER) AS landings,
       CAST(count(*) AS INTEGER) AS copies,
       CAST(arg_max(n, landed_at) AS BIGINT) AS n_chars
FROM t GROUP BY source, file_key
