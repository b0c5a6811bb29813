-- Source files to land per directory entry with a CIK, and their landing state.
WITH d AS (
  SELECT entry_no, ticker,
         lpad(CAST(cik_str AS VARCHAR), CAST(greatest(length(CAST(cik_str AS VARCHAR)), 10) AS INTEGER), '0') AS cik
  FROM ticker_directory WHERE cik_str IS NOT NULL
)
SELECT entry_no, ticker, cik,
       'https://data.sec.gov/submissions/CIK' || cik || '.json' AS submissions_url,
       'https://data.sec.gov/api/xbrl/companyfacts/CIK' || cik || '.json' AS facts_url,
       ticker || '_' || cik AS prefix,
       EXISTS (SELECT 1 FROM submission_docs s WHERE s.file_name = 'CIK' || d.cik || '.json') AS submissions_landed,
       EXISTS (SELECT 1 FROM fact_docs f WHERE f.file_name = 'CIK' || d.cik || '.json') AS facts_landed
FROM d
