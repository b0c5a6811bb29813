"""Access to the landed input tables and their current landings.

Files are landed repeatedly: a refetch arrives with a later ``landed_at`` and
an exact repeat with the same one. Every job reads only the *current* landing
of each file, the row with the greatest ``landed_at``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import cik_from_file_name

TABLES = [
    "ticker_directory",
    "ticker_requests",
    "submission_docs",
    "fact_docs",
    "filing_docs",
]

NAMED = 1000  # companies that a run may name one by one

# doc_path of a filing document: <CIK digits>/<18-digit accession>/<document>
DOC_PATH_PATTERN = r"^[0-9]+/[0-9]{18}/.+$"


@dataclass
class Landed:
    """The landed tables of one storage folder, read lazily as Parquet."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir.rstrip('/')}/{name}.parquet")

    @property
    def ticker_directory(self) -> DataFrame:
        return self.table("ticker_directory")

    @property
    def ticker_requests(self) -> DataFrame:
        return self.table("ticker_requests")

    @property
    def submission_docs(self) -> DataFrame:
        return self.table("submission_docs")

    @property
    def fact_docs(self) -> DataFrame:
        return self.table("fact_docs")

    @property
    def filing_docs(self) -> DataFrame:
        return self.table("filing_docs")


@dataclass
class LandedOf(Landed):
    """The landed tables with the company files of some companies only.

    Up to ``NAMED`` companies are looked for by file name, so that row groups without
    them are skipped; more are joined.
    """

    whole: Landed
    companies: DataFrame

    @cached_property
    def _few(self) -> list[str] | None:
        found = self.companies.where("cik is not null").distinct().limit(NAMED + 1).collect()
        return [f"CIK{cik}.json" for (cik,) in found] if len(found) <= NAMED else None

    def table(self, name: str) -> DataFrame:
        docs = self.whole.table(name)
        if name not in ("submission_docs", "fact_docs"):
            return docs
        if self._few is not None:
            return docs.where(F.col("file_name").isin(self._few))
        own = self.companies.where("cik is not null").distinct()
        return docs.withColumn("cik", cik_from_file_name("file_name")).join(own, "cik", "left_semi").select(*docs.columns)


def opened(spark: SparkSession, data: str | Landed) -> Landed:
    """The landed tables of a folder, or ``data`` itself if it already gives access to some."""
    return data if isinstance(data, Landed) else Landed(spark, data)


def latest_per_key(df: DataFrame, key: str, ts: str = "landed_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``ts``.

    Rows equal in (key, ts) are copies, so any of them will do. The rank
    filter lets Spark keep only the top row per key on the map side
    (WindowGroupLimit) before the shuffle, so repeats are not shipped.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_company_files(docs: DataFrame) -> DataFrame:
    """Current landing of each company file (submissions or facts).

    Adds ``cik`` (the 10 digits of the name) and drops names that belong to no
    company.
    """
    named = docs.withColumn("cik", cik_from_file_name("file_name")).filter("cik is not null")
    return latest_per_key(named, "file_name")


def current_filing_docs(docs: DataFrame) -> DataFrame:
    """Current landing of each filing document whose path can address a filing."""
    return latest_per_key(docs.filter(F.col("doc_path").rlike(DOC_PATH_PATTERN)), "doc_path")


def current_landings(submission_docs: DataFrame, fact_docs: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Per landed file or document: its current landing time and landing counts.

    ``landings`` counts distinct landing times, ``copies`` the rows, and
    ``n_chars`` is the length of the current body or html. Only the key, the
    time and the length travel through the shuffle, never the document text.
    """

    def summarize(df: DataFrame, source: str, key: str, text: str) -> DataFrame:
        slim = df.select(
            F.col(key).alias("file_key"),
            "landed_at",
            F.length(text).cast("bigint").alias("n_chars"),
        )
        return slim.groupBy("file_key").agg(
            F.lit(source).alias("source"),
            F.max("landed_at").alias("landed_at"),
            F.count_distinct("landed_at").cast("int").alias("landings"),
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.max_by("n_chars", "landed_at").alias("n_chars"),
        )

    parts = [
        summarize(submission_docs, "submission_docs", "file_name", "body"),
        summarize(fact_docs, "fact_docs", "file_name", "body"),
        summarize(filing_docs, "filing_docs", "doc_path", "html"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source", "file_key", "landed_at", "landings", "copies", "n_chars")
