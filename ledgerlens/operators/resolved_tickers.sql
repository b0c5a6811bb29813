-- Requested tickers resolved to the lowest-numbered directory entry.
WITH req AS (SELECT DISTINCT ticker FROM ticker_requests WHERE ticker IS NOT NULL),
cand AS (
  SELECT d.ticker, d.entry_no, d.cik_str, d.title,
         row_number() OVER (PARTITION BY d.ticker ORDER BY d.entry_no) AS rn,
         count(*) OVER (PARTITION BY d.ticker) AS n
  FROM ticker_directory d JOIN req r ON d.ticker = r.ticker
)
SELECT ticker, entry_no,
       CASE WHEN cik_str IS NULL THEN NULL
            ELSE lpad(CAST(cik_str AS VARCHAR), CAST(greatest(length(CAST(cik_str AS VARCHAR)), 10) AS INTEGER), '0') END AS cik,
       title AS company_name,
       CAST(n AS INTEGER) AS n_entries
FROM cand WHERE rn = 1
