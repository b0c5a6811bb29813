-- Companies table: one row per directory entry, CIK padded to 10 digits.
SELECT entry_no AS src_pos,
       title AS company_name,
       ticker,
       CASE WHEN cik_str IS NULL THEN NULL
            ELSE lpad(CAST(cik_str AS VARCHAR), CAST(greatest(length(CAST(cik_str AS VARCHAR)), 10) AS INTEGER), '0') END AS cik
FROM ticker_directory
