"""Company directory, ticker resolution and the landing manifest.

Tickers are matched exactly: case and surrounding blanks matter, and the
first directory entry (lowest ``entry_no``) holding a ticker wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import pad_cik


def companies(directory: DataFrame) -> DataFrame:
    """One row per directory entry in document order, CIK padded to 10."""
    return directory.select(
        F.col("entry_no").alias("src_pos"),
        F.col("title").alias("company_name"),
        "ticker",
        pad_cik("cik_str").alias("cik"),
    )


def directory_from_json(spark: SparkSession, path: str) -> DataFrame:
    """The companies table from the directory's JSON file as it is published.

    The file is one object with a member for each company, in an order that
    matters; the members' names do not. It lists companies only, so one task
    can hold it.
    """
    member = "map<string, struct<cik_str: string, ticker: string, title: string>>"
    whole = spark.read.text(path, wholetext=True).select(F.map_values(F.from_json("value", member)).alias("entries"))
    entries = whole.select(F.posexplode("entries").alias("src_pos", "e"))
    return entries.select(
        F.col("src_pos").cast("bigint"), F.col("e.title").alias("company_name"), "e.ticker", pad_cik("e.cik_str").alias("cik")
    )


def ticker_winners(directory: DataFrame) -> DataFrame:
    """Per directory ticker: the winning entry and the number of candidates.

    A partial aggregate, so a ticker listed many times costs one row per
    map task before the shuffle.
    """
    win = F.min_by(F.struct("entry_no", "cik_str", "title"), "entry_no")
    g = directory.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        win.alias("w"), F.count(F.lit(1)).cast("int").alias("n_entries")
    )
    return g.select(
        "ticker",
        F.col("w.entry_no").alias("entry_no"),
        pad_cik("w.cik_str").alias("cik"),
        F.col("w.title").alias("company_name"),
        "n_entries",
    )


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct non-null requested tickers with their request counts."""
    return (
        requests.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at"))
    )


def resolve_tickers(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requested tickers that match a directory entry, with the winner."""
    req = requested_tickers(requests).select("ticker")
    return req.join(ticker_winners(directory), "ticker", "inner").select(
        "ticker", "entry_no", "cik", "company_name", "n_entries"
    )


def unknown_tickers(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requested tickers that match no directory entry."""
    known = directory.select("ticker").filter(F.col("ticker").isNotNull())
    return requested_tickers(requests).join(known, "ticker", "left_anti").select(
        "ticker", "requests", "first_requested_at"
    )


def ticker_collisions(directory: DataFrame) -> DataFrame:
    """Tickers held by several entries, and CIKs listed under several tickers."""
    t = directory.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set(pad_cik("cik_str"))).alias("ciks"),
        F.min_by(pad_cik("cik_str"), "entry_no").alias("winner_cik"),
    )
    t = t.filter(F.col("entries") > 1).select(
        F.lit("ticker").alias("kind"),
        F.col("ticker").alias("value"),
        "entries",
        "ciks",
        F.lit(None).cast("array<string>").alias("tickers"),
        "winner_cik",
    )
    c = directory.filter(F.col("cik_str").isNotNull()).groupBy("cik_str").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("ticker")).alias("tickers"),
    )
    c = c.filter(F.size("tickers") > 1).select(
        F.lit("cik").alias("kind"),
        pad_cik("cik_str").alias("value"),
        "entries",
        F.lit(None).cast("array<string>").alias("ciks"),
        "tickers",
        F.lit(None).cast("string").alias("winner_cik"),
    )
    return t.unionByName(c)


def landing_manifest(directory: DataFrame, submission_docs: DataFrame, fact_docs: DataFrame) -> DataFrame:
    """Per directory entry with a CIK: the source files to land, the output
    prefix, and whether each file has landed."""
    subs = submission_docs.select("file_name").distinct().withColumn("submissions_landed", F.lit(True))
    facts = fact_docs.select("file_name").distinct().withColumn("facts_landed", F.lit(True))
    d = directory.filter(F.col("cik_str").isNotNull()).select(
        "entry_no", "ticker", pad_cik("cik_str").alias("cik")
    ).withColumn("file_name", F.concat(F.lit("CIK"), F.col("cik"), F.lit(".json")))
    d = d.join(subs, "file_name", "left").join(facts, "file_name", "left")
    return d.select(
        "entry_no",
        "ticker",
        "cik",
        F.concat(F.lit(config.SUBMISSIONS_PREFIX), "cik", F.lit(".json")).alias("submissions_url"),
        F.concat(F.lit(config.FACTS_PREFIX), "cik", F.lit(".json")).alias("facts_url"),
        F.concat("ticker", F.lit("_"), "cik").alias("prefix"),
        F.coalesce("submissions_landed", F.lit(False)).alias("submissions_landed"),
        F.coalesce("facts_landed", F.lit(False)).alias("facts_landed"),
    )
