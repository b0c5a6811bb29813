"""Stored tables kept current as files land, safe to stop and rerun.

Each run adds one folder ``v-<n>-<id>`` that holds only the rows of what it
changed, so its cost follows the new landings and not the size of the stored
tables. Every row carries its version; a log per table tells which version wrote
a key (a company, a document, a filing) last, and only those rows are current.
Reading is a semi-join with that log. After ``MERGE_AFTER`` runs the current rows
are written together into one folder, from which later reads start. Folders
older than the newest one ending in ``-full`` are no longer read.

A version counts once its commit marker is written. A run that stops midway
leaves a folder without one, so rerunning it neither loses nor repeats rows.
A state folder has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import breakdowns as bd
from ledgerlens.operators import facts as fa
from ledgerlens.operators import filings as fi
from ledgerlens.operators import quality as qa
from ledgerlens.sinks import files
from ledgerlens.sources.html_tables import LOCATED_SCHEMA

MERGE_AFTER = 32

SCHEMAS = {
    "applied": "file_name string, cik string, landed_at timestamp, reason string, error string, annual_metrics array<string>",
    "index": (
        "cik string, form string, filing_date date, accession_number string, primary_document string, "
        "filing_url string, fiscal_year int, src_pos int, landed_at timestamp"
    ),
    "facts": (
        "cik string, metric string, metric_name string, value decimal(28,6), unit string, fiscal_year int, "
        "fiscal_period string, form string, filed_date date, end_date date, frame string, "
        "accession_number string, metric_pos int, src_pos int, landed_at timestamp"
    ),
    "report": "cik string, report_pos int, type string, source string, fiscal_year int, status string, message string",
    "documents": "filing_url string, landed_at timestamp",
    "located": LOCATED_SCHEMA,
    "handled": "filing_url string",
    "breakdowns": (
        "cik string, kind string, filing_date date, filing_url string, source_section string, row_pos int, "
        "name string, year int, value decimal(28,6)"
    ),
    "missing": "cik string, filing_date date, type string, filing_url string, error string",
}
# The log that tells which rows of a table are current, and the key of each log.
LOGS = {"index": "applied", "facts": "applied", "report": "applied", "located": "documents", "breakdowns": "handled", "missing": "handled"}
KEYS = {"applied": "cik", "documents": "filing_url", "handled": "filing_url"}


def _committed(spark: SparkSession, state_dir: str) -> list[str]:
    """Committed version folders, newest first, back to the newest that holds everything."""
    found = []
    for name in sorted(files.list_dirs(spark, state_dir), reverse=True):
        if name.startswith("v-") and files.is_committed(spark, f"{state_dir}/{name}"):
            found.append(name)
            if name.endswith("-full"):
                break
    return found


class State:
    """The stored tables of one folder, and the version that this run adds to them."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.versions = _committed(spark, state_dir)
        self.number = int(self.versions[0].split("-")[1]) + 1 if self.versions else 1
        self.path = self._folder(self.number)
        self.added: list[str] = []

    def _folder(self, number: int, suffix: str = "") -> str:
        return f"{self.state_dir}/v-{number:08d}-{uuid.uuid4().hex[:8]}{suffix}"

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = f"{SCHEMAS[name]}, version int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in folders])

    def _versioned(self, name: str) -> DataFrame:
        def everything(part: str) -> DataFrame:
            own = [self.path] if part in self.added else []
            return self._read(part, own + [f"{self.state_dir}/{v}" for v in self.versions])

        log = LOGS.get(name, name)
        newest = everything(log).groupBy(KEYS[log]).agg(F.max("version").alias("version"))
        return everything(name).join(newest, [KEYS[log], "version"], "left_semi")

    def current(self, name: str) -> DataFrame:
        """The current rows of a table, with those that this run has added so far."""
        return self._versioned(name).select(*[c.split()[0] for c in SCHEMAS[name].split(", ")])

    def once(self, df: DataFrame) -> DataFrame:
        """``df`` written until the commit and read back, so documents are parsed once."""
        files.write_parquet(df, f"{self.path}/_parsed")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/_parsed")

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write the new rows of a table and read them back."""
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        files.write_parquet(df.select(*[c for c in columns if c in df.columns], F.lit(self.number).alias("version")), f"{self.path}/{name}")
        self.added.append(name)
        return self._read(name, [self.path]).drop("version")

    def commit(self) -> None:
        files.mark_committed(self.spark, self.path)
        files.discard(self.spark, f"{self.path}/_parsed")
        if len(self.versions) >= MERGE_AFTER:
            merged = self._folder(self.number + 1, "-full")
            for name in self.added:
                files.write_parquet(self._versioned(name), f"{merged}/{name}")
            files.mark_committed(self.spark, merged)


def read_stored(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The current rows of the stored table ``name``, a key of ``SCHEMAS``."""
    return State(spark, state_dir).current(name)


def newer_landings(landings: DataFrame, applied: DataFrame, key: str = "file_name") -> DataFrame:
    """Landings newer than the applied one of their file.

    Names and times decide, before any document is ranked or parsed.
    """
    seen = applied.select(F.col(key).alias("_key"), F.col("landed_at").alias("_applied"))
    old = F.coalesce(F.col("landed_at") <= F.col("_applied"), F.col("landed_at").isNull())
    return landings.join(seen, (F.col(key) == F.col("_key")) & old, "left_anti")


def _add_filings(state: State, submission_docs: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """Replace the index rows of companies with a newer landing; returns those companies."""
    newer = newer_landings(submission_docs, state.current("applied"))
    rows, status = fi.filing_index_with_status(newer, as_of, years_back, stage=state.once)
    changed = state.add("applied", status).select("cik", "landed_at")
    state.add("index", rows.join(changed, "cik"))
    return changed.select("cik")


def refresh_filing_index(
    spark: SparkSession, submission_docs: DataFrame, state_dir: str, as_of: Column, years_back: int
) -> DataFrame:
    """Apply newer submissions landings to the stored filing index.

    A company with a newer landing has its rows replaced wholly by the
    filing index of that landing (none if it fails; the failure is recorded
    in ``applied``). Returns the stored index with the landing time used.
    """
    state = State(spark, state_dir)
    _add_filings(state, submission_docs, as_of, years_back)
    state.commit()
    return read_stored(spark, state_dir, "index")


def refresh_financial_facts(
    spark: SparkSession, fact_docs: DataFrame, state_dir: str, as_of: Column, years_back: int
) -> DataFrame:
    """Apply newer company-facts landings to the stored financial table and
    its quality report. Returns the stored financial table with the landing
    time used."""
    state = State(spark, state_dir)
    newer = newer_landings(fact_docs, state.current("applied"))
    rows, status = fa.financial_facts_with_status(newer, as_of, years_back, stage=state.once)
    status = state.add("applied", status)
    rows = state.add("facts", rows.join(status.select("cik", "landed_at"), "cik"))
    state.add("report", qa.quality_report(rows.drop("landed_at"), status))
    state.commit()
    return read_stored(spark, state_dir, "facts")


def refresh_breakdowns(
    spark: SparkSession,
    submission_docs: DataFrame,
    filing_docs: DataFrame,
    state_dir: str,
    as_of: Column,
    years_back: int,
) -> DataFrame:
    """Apply newly landed submissions and filing documents to the stored
    breakdown and missing-report tables.

    A document is parsed once, when it lands. Its located tables are kept, never
    its HTML, and wait there if its filing is not indexed yet. A filing's rows
    are made anew when its company's index changes or its document gets a newer
    landing. Returns the stored breakdowns.
    """
    state = State(spark, state_dir)
    before = fi.annual_filings(state.current("index"))
    changed = _add_filings(state, submission_docs, as_of, years_back)
    landings = bd.document_landings(filing_docs)
    fresh = state.add("documents", newer_landings(landings, state.current("documents"), "filing_url"))
    state.add("located", bd.locate_tables(fresh, filing_docs))

    annual = fi.annual_filings(state.current("index"))
    listed = before.join(changed, "cik", "left_semi").unionByName(annual.join(changed, "cik", "left_semi"))
    landed = annual.join(fresh, "filing_url", "left_semi")
    handled = state.add("handled", listed.unionByName(landed).select("filing_url").distinct())
    touched = annual.join(handled, "filing_url", "left_semi").drop("landed_at")
    job = bd.BreakdownJob(
        touched.join(state.current("documents"), "filing_url", "left"),
        state.current("located").join(handled, "filing_url", "left_semi"),
    )
    state.add("breakdowns", job.breakdowns())
    state.add("missing", job.missing_reports().withColumnRenamed("url", "filing_url"))
    state.commit()
    return read_stored(spark, state_dir, "breakdowns")
