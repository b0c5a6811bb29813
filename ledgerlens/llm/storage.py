"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import shared_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NESTED_COLUMNS = "spark.sql.parquet.enableNestedColumnVectorizedReader"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def staged(df: DataFrame, purpose: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: a lost executor costs only the tasks it ran since, and
    what ``df`` computes runs once however often the result is used. Shuffles that
    only served the writing are removed after it, not when the session ends.
    Python functions in ``df`` get batches of about ``batch_bytes`` if it is given;
    Spark and they hold a few of these at a time, however many rows a task has. Tables
    with arrays are then read row by row, not thousands of rows at once.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    settings = {REMOVE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes), NESTED_COLUMNS: "false"} if batch_bytes else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
