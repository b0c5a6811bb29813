"""Streaming maintenance of the filing index, the financial table with its
quality report, and the breakdown tables.

Each job reads the landed table as a file stream and applies every
micro-batch with ``foreachBatch`` to versioned stored tables (see
``plans.incremental``). The stream checkpoint records which input files were
consumed; the versioned state makes a replayed micro-batch harmless, because
landings no newer than the applied ones change nothing. So a restart neither
loses nor repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.plans import incremental as inc
from ledgerlens.session import as_of_column, shared_dir
from ledgerlens.sinks import files


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one landed table (a Parquet file or folder)."""
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _run(stream: DataFrame, state_dir: str, apply) -> None:
    q = (
        stream.writeStream.foreachBatch(lambda batch, epoch: apply(batch))
        .option("checkpointLocation", f"{state_dir}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def filing_index_stream(spark: SparkSession, data_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Keep the filing index current from the submissions landing stream;
    returns the stored index once the available landings are consumed."""
    state_dir = state_dir or shared_dir(spark, "filing_index_stream")
    as_of_col = as_of_column(spark, as_of)

    def apply(batch: DataFrame) -> None:
        inc.refresh_filing_index(spark, batch, state_dir, as_of_col, config.DEFAULT_YEARS_BACK)

    _run(_stream(spark, data_dir, "submission_docs"), state_dir, apply)
    return inc.read_stored(spark, state_dir, "index").drop("landed_at")


def financial_quality_stream(spark: SparkSession, data_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Keep the financial table and its quality report current from the
    company-facts landing stream; returns the stored quality report."""
    state_dir = state_dir or shared_dir(spark, "financial_quality_stream")
    as_of_col = as_of_column(spark, as_of)

    def apply(batch: DataFrame) -> None:
        inc.refresh_financial_facts(spark, batch, state_dir, as_of_col, config.DEFAULT_YEARS_BACK)

    _run(_stream(spark, data_dir, "fact_docs"), state_dir, apply)
    return inc.read_stored(spark, state_dir, "report")


def breakdown_stream(spark: SparkSession, data_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Extract breakdowns as filing documents and submissions land, in any
    order; returns the stored breakdown rows."""
    state_dir = state_dir or shared_dir(spark, "breakdown_stream")
    as_of_col = as_of_column(spark, as_of)
    subs = _stream(spark, data_dir, "submission_docs").select(
        F.lit("submission").alias("src"),
        F.col("file_name").alias("key"),
        "landed_at",
        F.col("body").alias("text"),
        F.lit(None).cast("string").alias("content_type"),
    )
    docs = _stream(spark, data_dir, "filing_docs").select(
        F.lit("document").alias("src"),
        F.col("doc_path").alias("key"),
        "landed_at",
        F.col("html").alias("text"),
        "content_type",
    )

    def apply(batch: DataFrame) -> None:
        s = batch.filter("src = 'submission'").select(
            F.col("key").alias("file_name"), "landed_at", F.col("text").alias("body")
        )
        d = batch.filter("src = 'document'").select(
            F.col("key").alias("doc_path"), "landed_at", "content_type", F.col("text").alias("html")
        )
        inc.refresh_breakdowns(spark, s, d, state_dir, as_of_col, config.DEFAULT_YEARS_BACK)

    _run(subs.unionByName(docs), state_dir, apply)
    return inc.read_stored(spark, state_dir, "breakdowns")
