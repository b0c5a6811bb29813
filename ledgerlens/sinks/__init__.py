"""Writers of CSV and Parquet outputs on shared storage."""
