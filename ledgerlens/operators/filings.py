"""Filing history and the 10-K / 10-Q filing index.

The submissions file lists recent filings as parallel arrays. Rows are made by
exploding the ``form`` array with its positions and reading the other arrays
at the same position, so ragged arrays neither add nor shift rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import filing_url, parse_iso_date
from ledgerlens.sources.documents import parse_submissions, submissions_status

INDEX_COLUMNS = [
    "cik",
    "form",
    "filing_date",
    "accession_number",
    "primary_document",
    "filing_url",
    "fiscal_year",
    "src_pos",
]


RECENT = ["form", "filingDate", "accessionNumber", "primaryDocument", "reportDate"]


def explode_recent(df: DataFrame, *keep: str, when: Column | None = None) -> DataFrame:
    """One row per position of ``recent.form``, with the element of every
    parallel array at that position (null where an array is absent or too
    short). The arrays are zipped first, so each output row carries only its
    own elements, never the whole arrays."""
    empty = F.array().cast("array<string>")
    zipped = F.arrays_zip(*[F.coalesce(F.col(f"recent.{a}"), empty).alias(a) for a in RECENT])
    if when is not None:
        # A conditional array, not a filter: see ``facts.fact_rows``.
        zipped = F.when(when, zipped)
    rows = df.select(*keep, F.size("recent.form").alias("_n"), F.posexplode(zipped).alias("src_pos", "e"))
    return rows.filter(F.col("src_pos") < F.col("_n")).select(*keep, "src_pos", "e.*").drop("_n")


def _at(name: str) -> Column:
    return F.col(name)


def filing_history(submission_docs: DataFrame) -> DataFrame:
    """One row per listed filing of every readable submissions file, of any
    form and date, with ``ragged`` set when a parallel array is shorter than
    ``form``."""
    p = parse_submissions(submission_docs)
    n = F.size(F.col("recent.form"))
    ragged = (
        (F.coalesce(F.size("recent.filingDate"), F.lit(0)) < n)
        | (F.coalesce(F.size("recent.accessionNumber"), F.lit(0)) < n)
        | (F.coalesce(F.size("recent.primaryDocument"), F.lit(0)) < n)
    )
    rows = explode_recent(p.withColumn("ragged", ragged), "cik", "ragged", when=F.col("valid"))
    return rows.select(
        "cik",
        F.col("src_pos").cast("int").alias("src_pos"),
        "form",
        _at("filingDate").alias("filing_date_text"),
        parse_iso_date(_at("filingDate")).alias("filing_date"),
        _at("accessionNumber").alias("accession_number"),
        _at("primaryDocument").alias("primary_document"),
        _at("reportDate").alias("report_date"),
        "ragged",
    )


def index_rows(status: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """Filing index rows of the companies whose status has no failure."""
    cutoff = F.date_sub(as_of, 365 * years_back)
    rows = explode_recent(status, "cik", when=F.col("reason").isNull())
    rows = rows.filter(F.col("form").isin(config.INDEX_FORMS)).withColumn(
        "filing_date", parse_iso_date(_at("filingDate"))
    )
    rows = rows.filter(F.col("filing_date") > cutoff)
    acc = _at("accessionNumber")
    doc = _at("primaryDocument")
    return rows.select(
        "cik",
        "form",
        "filing_date",
        acc.alias("accession_number"),
        doc.alias("primary_document"),
        filing_url(F.col("cik"), acc, doc).alias("filing_url"),
        F.lit(None).cast("int").alias("fiscal_year"),
        F.col("src_pos").cast("int").alias("src_pos"),
    )


def filing_index_with_status(submission_docs: DataFrame, as_of: Column, years_back: int, stage=lambda df: df):
    """(index rows, per-company status) from the current submissions landings.

    Both come from one table of parsed documents, which ``stage`` may store.
    """
    status = stage(submissions_status(parse_submissions(submission_docs), as_of, years_back))
    return index_rows(status, as_of, years_back), status


def filing_index(submission_docs: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """10-K, 10-K/A, 10-Q and 10-Q/A filings within the look-back window."""
    return filing_index_with_status(submission_docs, as_of, years_back)[0]


def annual_filings(index: DataFrame) -> DataFrame:
    """Annual-report rows of the index, with the document path they point to."""
    return index.filter(F.col("form").isin(config.ANNUAL_FORMS)).withColumn(
        "doc_path", F.substring(F.col("filing_url"), len(config.ARCHIVES_PREFIX) + 1, 1 << 30)
    )


def latest_filings(index: DataFrame, n: int = 10) -> DataFrame:
    """Each company's ``n`` most recent filings, newest first."""
    w = Window.partitionBy("cik").orderBy(F.col("filing_date").desc(), F.col("src_pos"))
    ranked = index.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("cik", "rank", *[c for c in INDEX_COLUMNS if c != "cik"])


def filing_fiscal_year(index: DataFrame, facts: DataFrame) -> DataFrame:
    """Fill each filing's fiscal year with the largest fiscal year among the
    company's facts citing its accession number."""
    years = (
        facts.filter(F.col("accession_number").isNotNull() & F.col("fiscal_year").isNotNull())
        .groupBy("cik", "accession_number")
        .agg(F.max("fiscal_year").alias("fy"))
    )
    out = index.drop("fiscal_year").join(years, ["cik", "accession_number"], "left")
    return out.withColumn("fiscal_year", F.col("fy").cast("int")).select(*INDEX_COLUMNS)


def document_manifest(index: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Annual filings with whether their document has landed, and has html."""
    docs = (
        filing_docs.select("doc_path", "landed_at", F.col("html").isNotNull().alias("has_html"))
        .groupBy("doc_path")
        .agg(F.max_by("has_html", "landed_at").alias("has_html"))
        .withColumn("landed", F.lit(True))
    )
    ann = annual_filings(index)
    out = ann.join(docs, "doc_path", "left")
    return out.select(
        "cik",
        "form",
        "filing_date",
        "filing_url",
        "doc_path",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("has_html", F.lit(False)).alias("has_html"),
    )
