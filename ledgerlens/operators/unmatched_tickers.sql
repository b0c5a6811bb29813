-- Requested tickers that match no directory entry exactly.
SELECT ticker, count(*) AS requests, min(requested_at) AS first_requested_at
FROM ticker_requests
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ticker_directory WHERE ticker IS NOT NULL)
GROUP BY ticker
