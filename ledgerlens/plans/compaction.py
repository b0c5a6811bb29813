"""Rewrites landed tables so that reading one company is cheap.

Files land in any order and over and over. Compacted tables hold only the current
landing of each file, sorted by name over the whole table, in small row groups with
the range of their names and a Bloom filter each. A run for a few companies
then skips all row groups but theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import shared_dir
from ledgerlens.sources.landed import TABLES, Landed, latest_per_key, opened

KEYS = {"submission_docs": "file_name", "fact_docs": "file_name", "filing_docs": "doc_path"}
ROW_GROUP_BYTES = 16 << 20
FILTER_BYTES = 16 << 10  # enough for thousands of names, more than a row group has


def compacted(spark: SparkSession, data: str | Landed, out_dir: str | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> str:
    """Write compacted copies of the landed tables to a new folder and return it.

    The folder serves every job in place of the old one. The small directory and
    request tables are copied as they are.
    """
    landed = opened(spark, data)
    out_dir = out_dir or shared_dir(spark, "compacted")
    for name in TABLES:
        table, path = landed.table(name), f"{out_dir}/{name}.parquet"
        if name not in KEYS:
            table.write.mode("errorifexists").parquet(path)
            continue
        key = KEYS[name]
        rows = latest_per_key(table, key).repartitionByRange(key).sortWithinPartitions(key)
        options = {
            f"parquet.bloom.filter.enabled#{key}": "true",
            "parquet.bloom.filter.max.bytes": FILTER_BYTES,
            "parquet.block.size": row_group_bytes,
            "parquet.block.size.row.check.min": 1,  # rows hold whole files, so their sizes differ widely
        }
        rows.write.mode("errorifexists").options(**{k: str(v) for k, v in options.items()}).parquet(path)
    return out_dir


def company_run_from_compacted(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The run for each requested ticker, on tables that are compacted first."""
    from ledgerlens.plans.runs import company_run

    return company_run(spark, compacted(spark, data_dir), as_of)
