"""Jobs over a folder of landed tables, one function per published table.

Every function takes ``(spark, data_dir)`` plus keyword parameters and
returns a lazy DataFrame. ``data_dir`` may also be a ``RawFolder`` of files as they
were fetched. ``as_of`` defaults to the session conf
``spark.ledgerlens.asOf`` or the configured reporting date; ``years_back`` to 5.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import breakdowns as bd
from ledgerlens.operators import companies as co
from ledgerlens.operators import facts as fa
from ledgerlens.operators import filings as fi
from ledgerlens.operators import quality as qa
from ledgerlens.operators import research as rs
from ledgerlens.operators import statements as st
from ledgerlens.session import as_of_column, shared_dir
from ledgerlens.sinks.files import write_in_order
from ledgerlens.sources import documents as docs
from ledgerlens.sources.landed import LandedOf, opened
from ledgerlens.sources.landed import current_landings as _current_landings


MATERIALIZE_CONF = "spark.ledgerlens.materialize"
BUCKETS_CONF = "spark.ledgerlens.buckets"

SUBS_STATUS_COLUMNS = ["cik", "file_name", "landed_at", "reason", "error", "n_filings"]
FACTS_STATUS_COLUMNS = ["cik", "file_name", "landed_at", "reason", "error", "n_facts", "annual_metrics"]


class Inputs:
    """Shared intermediate tables of one run.

    The filing index, the financial table and the per-company statuses feed
    many checks. They are written once per run to shared storage (see
    ``session.shared_dir``) and read back, so each document is parsed once,
    later stages start from columnar files, and the lineage is cut. Set the
    session conf ``spark.ledgerlens.materialize`` to ``false`` to keep everything
    in one lazy plan instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, years_back: int = config.DEFAULT_YEARS_BACK):
        self.spark = spark
        self.landed = opened(spark, data_dir)
        self.as_of = as_of_column(spark, as_of)
        self.years_back = years_back
        self._cache: dict = {}
        self.materialize = spark.conf.get(MATERIALIZE_CONF, "true").lower() != "false"
        self._dir = None

    def only(self, companies: DataFrame) -> Inputs:
        """Read the submissions and facts of these ``companies(cik)`` alone: others are dropped before parsing."""
        self.landed = LandedOf(self.spark, self.landed.base_dir, self.landed, companies)
        return self

    def only_requested(self) -> Inputs:
        """Read only the companies that requested tickers resolve to."""
        winners = co.ticker_winners(self.landed.ticker_directory)
        requested = co.requested_tickers(self.landed.ticker_requests)
        return self.only(winners.join(requested, "ticker", "left_semi").select("cik"))

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def _stage(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``df`` once for this run and read it back.

        With ``by`` and the session conf ``spark.ledgerlens.buckets``, rows are dealt to
        so many buckets by that column as they are written. Later aggregates, windows
        and joins by it then need no shuffle, which pays off for large tables. That takes
        a table in the session's own catalog; with one that outlives the session, rows
        are written as they come.
        """
        if not self.materialize:
            return df
        if self._dir is None:
            self._dir = shared_dir(self.spark, "stage")
        path = f"{self._dir}/{name}"
        buckets = int(self.spark.conf.get(BUCKETS_CONF, "0"))
        if by and buckets and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            table = f"ledgerlens_{name}_{uuid.uuid4().hex}"
            dealt = df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
            dealt.option("path", path).saveAsTable(table)
            return self.spark.table(table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def filing(self):
        """(filing index, submissions status per company)."""

        def build():
            parsed = partial(self._stage, "submissions")
            rows, status = fi.filing_index_with_status(
                self.landed.submission_docs, self.as_of, self.years_back, stage=parsed
            )
            return self._stage("filing_index", rows), status.select(*SUBS_STATUS_COLUMNS)

        return self._memo("filing", build)

    @property
    def index(self) -> DataFrame:
        return self.filing()[0]

    @property
    def subs_status(self) -> DataFrame:
        return self.filing()[1]

    def facts_with_status(self):
        def build():
            parsed = partial(self._stage, "company_facts")
            rows, status = fa.financial_facts_with_status(
                self.landed.fact_docs, self.as_of, self.years_back, stage=parsed
            )
            return self._stage("financial", rows, by="cik"), status.select(*FACTS_STATUS_COLUMNS)

        return self._memo("facts", build)

    @property
    def facts(self) -> DataFrame:
        return self.facts_with_status()[0].select(*fa.FACT_COLUMNS)

    @property
    def facts_status(self) -> DataFrame:
        return self.facts_with_status()[1]

    @property
    def breakdown(self) -> bd.BreakdownJob:
        return self._memo(
            "breakdown", lambda: bd.breakdown_job(self.index, self.landed.filing_docs, stage=self._stage)
        )

    @property
    def breakdowns(self) -> DataFrame:
        """The breakdown rows, read from the located tables once however many sums and checks start from them."""
        return self._memo("breakdowns", lambda: self._stage("breakdowns", self.breakdown.breakdowns()))

    def revenue(self) -> DataFrame:
        return fa.value_per_year(self.facts, "first").filter(F.col("metric") == "revenue")

    def validation(self, tolerance: float = config.BREAKDOWN_TOLERANCE, **options) -> DataFrame:
        sums = bd.breakdown_sums(self.breakdowns, **options)
        return bd.reconcile(sums, self.revenue(), tolerance)


def feed_tables(spark, data_dir, out_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK) -> dict[str, DataFrame]:
    """Write the filing index, the financial table and the breakdowns of a folder as Parquet, and read them back.

    Files list companies by CIK: filings newest first, facts in the standard order,
    breakdowns by filing and row.
    """
    i = Inputs(spark, data_dir, as_of, years_back)
    tables = {
        "filing_index": (i.index, [F.desc("filing_date"), "src_pos"]),
        "financial_facts": (i.facts, fa.standard_order()),
        "segment_geo_breakdowns": (i.breakdowns, ["kind", F.desc("filing_date"), "filing_url", "row_pos", "year"]),
    }
    for name, (table, order) in tables.items():
        write_in_order(table, f"{out_dir}/{name}", "cik", *order)
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}


# ---------------------------------------------------------------- landings
def current_landings(spark, data_dir):
    """Current landing and landing counts of every landed file and document."""
    t = opened(spark, data_dir)
    return _current_landings(t.submission_docs, t.fact_docs, t.filing_docs)


def scan_submissions(spark, data_dir):
    """Recent-filing array lengths of each current submissions file."""
    return docs.scan_submissions(opened(spark, data_dir).submission_docs)


def scan_company_facts(spark, data_dir):
    """us-gaap summary of each current company-facts file."""
    return docs.scan_company_facts(opened(spark, data_dir).fact_docs)


def scan_filing_documents(spark, data_dir):
    """Every current filing document addressed by its filing URL."""
    from ledgerlens.sources.landed import latest_per_key
    from ledgerlens.functions import pad_cik

    d = latest_per_key(opened(spark, data_dir).filing_docs, "doc_path")
    parts = F.split(F.col("doc_path"), "/", 3)
    three = F.size(parts) == 3
    acc = F.get(parts, 1)
    acc_fmt = F.when(
        acc.rlike("^[0-9]{18}$"),
        F.concat_ws("-", F.substring(acc, 1, 10), F.substring(acc, 11, 2), F.substring(acc, 13, 6)),
    )
    return d.select(
        F.concat(F.lit(config.ARCHIVES_PREFIX), "doc_path").alias("filing_url"),
        F.when(three, pad_cik(F.get(parts, 0))).alias("cik"),
        F.when(three, acc_fmt).alias("accession_number"),
        F.when(three, F.get(parts, 2)).alias("primary_document"),
        "landed_at",
        "html",
        F.length("html").cast("bigint").alias("n_chars"),
    )


# ---------------------------------------------------------------- directory
def companies(spark, data_dir):
    """The companies table: one row per directory entry, CIK padded."""
    return co.companies(opened(spark, data_dir).ticker_directory)


def resolve_tickers(spark, data_dir):
    """Requested tickers resolved to their winning directory entry."""
    t = opened(spark, data_dir)
    return co.resolve_tickers(t.ticker_requests, t.ticker_directory)


def unknown_tickers(spark, data_dir):
    """Requested tickers that match no directory entry."""
    t = opened(spark, data_dir)
    return co.unknown_tickers(t.ticker_requests, t.ticker_directory)


def ticker_collisions(spark, data_dir):
    """Ambiguous tickers and multi-ticker CIKs of the directory."""
    return co.ticker_collisions(opened(spark, data_dir).ticker_directory)


def landing_manifest(spark, data_dir):
    """Source files to land per directory entry, and whether each has landed."""
    t = opened(spark, data_dir)
    return co.landing_manifest(t.ticker_directory, t.submission_docs, t.fact_docs)


# ---------------------------------------------------------------- filings
def filing_history(spark, data_dir):
    """Every listed filing of every readable submissions file."""
    return fi.filing_history(opened(spark, data_dir).submission_docs)


def filing_index(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """10-K and 10-Q filing index within the look-back window."""
    return Inputs(spark, data_dir, as_of, years_back).index


def filing_index_failures(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Companies that the filing index leaves out because their submissions file fails."""
    status = Inputs(spark, data_dir, as_of, years_back).subs_status.filter("reason is not null")
    return status.select("cik", F.lit("submissions").alias("stage"), "reason", "error")


def latest_filings(spark, data_dir, as_of=None, n=10, years_back=config.DEFAULT_YEARS_BACK):
    """Each company's ten most recent indexed filings."""
    return fi.latest_filings(Inputs(spark, data_dir, as_of, years_back).index, n)


def filing_fiscal_year(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Filing index with fiscal years filled from the facts citing each filing."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return fi.filing_fiscal_year(i.index, i.facts)


def document_manifest(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Annual filings' document URLs with their landing state."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return fi.document_manifest(i.index, i.landed.filing_docs)


# ---------------------------------------------------------------- facts
def financial_facts(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """The tidy table of the 12 tracked metrics within the look-back window."""
    return Inputs(spark, data_dir, as_of, years_back).facts


def financial_facts_usd_only(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Financial table restricted to US-dollar facts."""
    return fa.usd_only(Inputs(spark, data_dir, as_of, years_back).facts)


def financial_facts_fallback_tags(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Financial table from the best-priority alternate tag per group."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return fa.fallback_facts(i.landed.fact_docs, i.as_of, i.years_back)


def first_value_per_year(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """First-listed annual fact per (cik, fiscal_year, metric)."""
    return fa.value_per_year(Inputs(spark, data_dir, as_of, years_back).facts, "first")


def latest_filed_value_per_year(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Latest-filed annual fact per (cik, fiscal_year, metric)."""
    return fa.value_per_year(Inputs(spark, data_dir, as_of, years_back).facts, "latest_filed")


def metric_year_panel(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """First-reported value of each metric per company year, side by side."""
    return fa.metric_year_panel(Inputs(spark, data_dir, as_of, years_back).facts)


def restatement_differences(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Company years whose first-listed and latest-filed values differ."""
    return fa.restatement_differences(Inputs(spark, data_dir, as_of, years_back).facts)


def fact_coverage(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Fiscal years and metrics covered by each company's annual facts."""
    return fa.fact_coverage(Inputs(spark, data_dir, as_of, years_back).facts)


def latest_facts(spark, data_dir, as_of=None, n=20, years_back=config.DEFAULT_YEARS_BACK):
    """Each company's first twenty facts in the standard order."""
    return fa.latest_facts(Inputs(spark, data_dir, as_of, years_back).facts, n)


# ---------------------------------------------------------------- statement analysis
def financial_ratios(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Free cash flow, margins, returns, leverage and growth per fiscal year end."""
    return st.financial_ratios(Inputs(spark, data_dir, as_of, years_back).facts)


def point_in_time_fundamentals(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Newest annual figures known at each month end, without look-ahead."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return st.point_in_time_fundamentals(i.facts, i.as_of)


def fact_versions(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Revision history of every annual figure."""
    return rs.fact_versions(Inputs(spark, data_dir, as_of, years_back).facts)


def dcf_sensitivity(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Discounted cash flow value of every company over a grid of rates."""
    return rs.dcf_sensitivity(Inputs(spark, data_dir, as_of, years_back).facts)


def factor_ranks(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Rank of every company in each factor at each month end."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return rs.factor_ranks(i.facts, i.as_of)


def growth_training_set(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Features known when each annual report was filed, and next year's revenue growth."""
    return rs.growth_training_set(Inputs(spark, data_dir, as_of, years_back).facts)


def quarterly_revenue_panel(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Quarterly and full-year revenue side by side per fiscal year."""
    return st.quarterly_revenue_panel(Inputs(spark, data_dir, as_of, years_back).facts)


# ---------------------------------------------------------------- quality
def balance_sheet_check(spark, data_dir, as_of=None, tolerance=config.BALANCE_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Assets against liabilities plus equity per company year."""
    return qa.balance_sheet_check(Inputs(spark, data_dir, as_of, years_back).facts, tolerance)


def balance_sheet_check_latest_period(spark, data_dir, as_of=None, tolerance=config.BALANCE_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Balance-sheet check on the latest-period pick."""
    return qa.balance_sheet_check(Inputs(spark, data_dir, as_of, years_back).facts, tolerance, rule="latest_period")


def unbalanced_balance_sheets(spark, data_dir, as_of=None, tolerance=config.BALANCE_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Failed balance-sheet findings across all companies."""
    return qa.unbalanced_balance_sheets(Inputs(spark, data_dir, as_of, years_back).facts, tolerance)


def balance_pick_disagreements(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Company years whose balance verdict depends on the pick rule."""
    return qa.balance_pick_disagreements(Inputs(spark, data_dir, as_of, years_back).facts)


def required_cashflow_metrics(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Companies lacking an annual metric the cash-flow check requires."""
    return qa.required_metrics(Inputs(spark, data_dir, as_of, years_back).facts_status)


def cash_by_year(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Latest-filed ocf, icf, fcf, cash and capex per company year."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.cash_by_year(i.facts, i.facts_status)


def cashflow_check_coded(spark, data_dir, as_of=None, tolerance=config.CASHFLOW_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Cash-flow check: ocf - |capex| against financing cash flow."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.cashflow_check(i.facts, i.facts_status, "coded", tolerance)


def cashflow_check_documented(spark, data_dir, as_of=None, tolerance=config.CASHFLOW_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Cash-flow check: ocf + icf + fcf against the change in cash."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.cashflow_check(i.facts, i.facts_status, "documented", tolerance)


def cashflow_check_latest_period(spark, data_dir, as_of=None, tolerance=config.CASHFLOW_TOLERANCE, years_back=config.DEFAULT_YEARS_BACK):
    """Coded cash-flow check on the latest-period pick."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.cashflow_check(i.facts, i.facts_status, "coded", tolerance, pick="latest_period")


def cashflow_rule_disagreements(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Company years where the two cash-flow rules disagree."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.cashflow_rule_disagreements(i.facts, i.facts_status)


def financial_quality_report(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Per-company ordered quality report (coded cash-flow rule)."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.quality_report(i.facts, i.facts_status, "coded")


def financial_quality_report_documented(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Per-company ordered quality report (documented cash-flow rule)."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.quality_report(i.facts, i.facts_status, "documented")


def quality_summary_by_company(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Quality findings counted per company, check and status."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return qa.quality_summary(qa.quality_report(i.facts, i.facts_status, "coded"))


# ---------------------------------------------------------------- breakdowns
def breakdown_table_location(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Where each annual report's segment and geographic tables were found."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.table_location()


def breakdown_cells(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Cell grid of every located breakdown table, with parsed amounts."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.cells()


def segment_geo_breakdowns(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Segment and geographic revenue rows of every annual report, long form."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.breakdowns()


def breakdown_wide(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Breakdown rows with a year-to-value map (the wide layout)."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.wide()


def revenue_mix(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Share of each segment and region in a company's revenue of a year."""
    return bd.revenue_mix(Inputs(spark, data_dir, as_of, years_back).breakdown.breakdowns())


def missing_reports(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Annual reports whose document or breakdown tables are missing."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.missing_reports()


def document_coverage(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Per company: landed documents, located and parsed breakdown tables."""
    return Inputs(spark, data_dir, as_of, years_back).breakdown.coverage()


def breakdown_sums(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Breakdown totals per company, kind, filing date and year."""
    return bd.breakdown_sums(Inputs(spark, data_dir, as_of, years_back).breakdown.breakdowns())


def breakdown_validation(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK, tolerance=config.BREAKDOWN_TOLERANCE):
    """Breakdown totals reconciled with reported revenue, within ``tolerance`` percent."""
    return Inputs(spark, data_dir, as_of, years_back).validation(tolerance).select(*bd.VALIDATION_COLUMNS)


def breakdown_validation_drop_totals(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Reconciliation without rows named Total."""
    return Inputs(spark, data_dir, as_of, years_back).validation(drop_totals=True).select(*bd.VALIDATION_COLUMNS)


def breakdown_validation_scaled(spark, data_dir, as_of=None, amount_scale=1_000_000, years_back=config.DEFAULT_YEARS_BACK):
    """Reconciliation with table amounts scaled (millions by default)."""
    return Inputs(spark, data_dir, as_of, years_back).validation(amount_scale=amount_scale).select(*bd.VALIDATION_COLUMNS)


def breakdown_validation_covered_years(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Reconciliation of only the years a filing's table shows."""
    return Inputs(spark, data_dir, as_of, years_back).validation(covered_years_only=True).select(*bd.VALIDATION_COLUMNS)


def breakdown_validation_by_filing(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Reconciliation per filing instead of per filing date."""
    v = Inputs(spark, data_dir, as_of, years_back).validation(by="filing_url")
    return v.select("cik", "kind", "filing_url", *bd.VALIDATION_COLUMNS[2:])


def reconciliation_failure_causes(spark, data_dir, as_of=None, years_back=config.DEFAULT_YEARS_BACK):
    """Likely cause of each failed revenue reconciliation."""
    i = Inputs(spark, data_dir, as_of, years_back)
    return bd.failure_causes(i.validation(), i.breakdowns, i.validation(drop_totals=True))
