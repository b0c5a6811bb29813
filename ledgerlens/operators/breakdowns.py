"""Segment and geographic revenue breakdowns scraped from annual reports,
and their reconciliation with reported revenue.

Plan, per run:

1. Current landing time per document, from the path and time columns only;
   joined with the annual filings of the index (small tables).
2. The documents themselves are semi-joined on (path, landing time): AQE
   broadcasts the wanted keys when they are small, so stale landings and
   documents no filing refers to are dropped where they are read, without
   shipping HTML through a shuffle.
3. One ``mapInArrow`` pass parses each document and emits, per kind, the
   located table's cell texts. Everything after that (header, year columns,
   amounts, sums, verdicts) is Spark expressions on small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import format_pct, is_year_cell, parse_amount
from ledgerlens.operators.filings import annual_filings
from ledgerlens.session import ship_code
from ledgerlens.sources.html_tables import LOCATED_SCHEMA, locate_batches
from ledgerlens.sources.landed import DOC_PATH_PATTERN

BREAKDOWN_COLUMNS = [
    "cik",
    "kind",
    "filing_date",
    "filing_url",
    "source_section",
    "row_pos",
    "name",
    "year",
    "value",
]
VALIDATION_COLUMNS = [
    "cik",
    "kind",
    "filing_date",
    "year",
    "breakdown_total",
    "revenue",
    "diff_pct",
    "status",
    "bucket",
    "message",
]


def _document_url() -> Column:
    return F.concat(F.lit(config.ARCHIVES_PREFIX), F.col("doc_path"))


def document_landings(filing_docs: DataFrame) -> DataFrame:
    """``(filing_url, landed_at)``: the current landing of each filing document.

    Only paths and times are read.
    """
    named = filing_docs.filter(F.col("doc_path").rlike(DOC_PATH_PATTERN))
    return named.groupBy(_document_url().alias("filing_url")).agg(F.max("landed_at").alias("landed_at"))


def annual_documents(index: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """``(cik, form, filing_date, filing_url, landed_at)`` of the annual filings;
    ``landed_at`` is null when the document never landed."""
    annual = annual_filings(index).select("cik", "form", "filing_date", "filing_url")
    return annual.join(document_landings(filing_docs), "filing_url", "left")


def locate_tables(docs: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Located breakdown tables per (filing_url, kind) of the landings in
    ``docs(filing_url, landed_at)``: located, source_section, table_pos, grid,
    parse_error. A document without html gives one row without a kind."""
    wanted = docs.select("filing_url", "landed_at").filter("landed_at is not null")
    html = filing_docs.select(_document_url().alias("filing_url"), "landed_at", "html")
    html = html.join(wanted, ["filing_url", "landed_at"], "left_semi").select("filing_url", "html")
    ship_code()
    located = html.mapInArrow(locate_batches, LOCATED_SCHEMA)
    # Exact repeats of a landing parse to the same rows; keep one.
    return located.dropDuplicates(["filing_url", "kind"])


def _year_columns(grid: Column) -> tuple[Column, Column]:
    """(1-based header row position or 0, array of (idx, year))."""
    flags = F.transform(F.slice(grid, 1, 5), lambda r: F.exists(r, is_year_cell))
    hpos = F.when(F.size(grid) >= 2, F.array_position(flags, True)).otherwise(F.lit(0))
    header = F.get(grid, F.greatest(hpos - 1, F.lit(0)))
    cells = F.transform(header, lambda c, j: F.struct(j.alias("idx"), c.alias("text")))
    years = F.transform(
        F.filter(cells, lambda e: is_year_cell(e["text"])),
        lambda e: F.struct(e["idx"].alias("idx"), e["text"].cast("int").alias("year")),
    )
    return hpos, years


def breakdown_row_values(located: DataFrame) -> DataFrame:
    """Per table row below the header: name and its (year, value) list.

    A row counts unless it is shorter than the last year column + 1 or its
    name (first cell) is under two characters; a repeated year keeps its last
    cell with a value; rows without any value are dropped.
    """
    hpos, years = _year_columns(F.col("grid"))
    t = located.filter("located").select(
        "filing_url", "kind", "source_section", "grid", hpos.cast("int").alias("hpos"), years.alias("years")
    )
    t = t.filter((F.col("hpos") > 0) & (F.size("years") > 0))
    t = t.withColumn("max_idx", F.array_max(F.transform("years", lambda e: e["idx"])))
    rows = t.select(
        "filing_url", "kind", "source_section", "years", "max_idx", "hpos", F.posexplode("grid").alias("row_pos", "cells")
    ).filter(F.col("row_pos") >= F.col("hpos"))
    name = F.get(F.col("cells"), 0)
    rows = rows.filter((F.size("cells") >= F.col("max_idx") + 1) & (F.length(name) >= 2))
    vals = F.transform(
        "years",
        lambda e: F.struct(e["year"].alias("year"), parse_amount(F.get(F.col("cells"), e["idx"])).alias("value")),
    )
    rows = rows.withColumn("vals", F.filter(vals, lambda v: v["value"].isNotNull()))
    last = F.filter(
        "vals",
        lambda v, i: ~F.exists(F.slice(F.col("vals"), i + 2, F.size("vals") + 1), lambda w: w["year"] == v["year"]),
    )
    rows = rows.withColumn("vals", last).filter(F.size("vals") > 0)
    return rows.select(
        "filing_url", "kind", "source_section", F.col("row_pos").cast("int"), name.alias("name"), "vals"
    )


class BreakdownJob:
    """Breakdown tables of annual filings (see ``annual_documents``) from the
    tables located in their documents (see ``locate_tables``)."""

    def __init__(self, docs: DataFrame, located: DataFrame):
        empty = located.filter("kind is null").select("filing_url", F.lit(False).alias("has_html"))
        has_html = F.coalesce("has_html", F.col("landed_at").isNotNull())
        self.docs = docs.join(empty, "filing_url", "left").withColumn("has_html", has_html)
        self.located = located.filter("kind is not null")
        self.row_values = breakdown_row_values(self.located)

    def table_location(self) -> DataFrame:
        return self.located.select("filing_url", "kind", "located", "source_section", "table_pos")

    def cells(self) -> DataFrame:
        rows = self.located.filter("located").select(
            "filing_url", "kind", F.posexplode("grid").alias("row_pos", "cells")
        )
        cells = rows.select("filing_url", "kind", "row_pos", F.posexplode("cells").alias("cell_pos", "text"))
        return cells.select(
            "filing_url",
            "kind",
            F.col("row_pos").cast("int"),
            F.col("cell_pos").cast("int"),
            "text",
            parse_amount("text").alias("value"),
        )

    def _filings(self) -> DataFrame:
        return self.docs.select("cik", "filing_date", "filing_url").dropDuplicates(["filing_url"])

    def breakdowns(self) -> DataFrame:
        """Long form: one row per (filing, kind, row, year) with a value."""
        r = self.row_values.select(
            "filing_url", "kind", "source_section", "row_pos", "name", F.explode("vals").alias("v")
        )
        r = r.join(self._filings(), "filing_url")
        return r.select(
            "cik",
            "kind",
            "filing_date",
            "filing_url",
            "source_section",
            "row_pos",
            "name",
            F.col("v.year").alias("year"),
            F.col("v.value").alias("value"),
        )

    def wide(self) -> DataFrame:
        """One row per table row, with a ``year_<YYYY>`` to value map."""
        r = self.row_values.join(self._filings(), "filing_url")
        years = F.map_from_entries(
            F.transform("vals", lambda v: F.struct(F.concat(F.lit("year_"), v["year"].cast("string")), v["value"]))
        )
        return r.select(
            "filing_url", "kind", "row_pos", "cik", "name", "filing_date", "source_section", years.alias("years")
        )

    def missing_reports(self) -> DataFrame:
        """Per annual filing: an error row when its document cannot be read,
        else a row per kind whose table is not located."""
        f = self.docs
        no_doc = f.filter(~F.col("has_html")).select(
            "cik",
            "filing_date",
            F.lit("error").alias("type"),
            F.col("filing_url").alias("url"),
            F.when(F.col("landed_at").isNull(), F.lit("document not landed"))
            .otherwise(F.lit("document has no html"))
            .alias("error"),
        )
        loc = self.located.join(self._filings(), "filing_url")
        failed = (
            loc.filter(F.col("parse_error").isNotNull())
            .select("cik", "filing_date", F.lit("error").alias("type"), F.col("filing_url").alias("url"),
                    F.col("parse_error").alias("error"))
            .dropDuplicates(["url"])
        )
        not_found = loc.filter(~F.col("located") & F.col("parse_error").isNull()).select(
            "cik", "filing_date", F.col("kind").alias("type"), F.col("filing_url").alias("url"),
            F.lit(None).cast("string").alias("error"),
        )
        return no_doc.unionByName(failed).unionByName(not_found).dropDuplicates(["url", "type"])

    def coverage(self) -> DataFrame:
        """Per company: annual filings, landed documents, located and parsed
        tables, and located tables that gave no rows."""
        loc = self.located.select("filing_url", "kind", "located")
        parsed = self.row_values.select("filing_url", "kind").distinct().withColumn("parsed", F.lit(True))
        per = loc.join(parsed, ["filing_url", "kind"], "left").withColumn("parsed", F.coalesce("parsed", F.lit(False)))
        flags = per.groupBy("filing_url").agg(
            F.max(F.when(F.col("kind") == "segment", F.col("located"))).alias("seg_loc"),
            F.max(F.when(F.col("kind") == "geographic", F.col("located"))).alias("geo_loc"),
            F.max(F.when(F.col("kind") == "segment", F.col("parsed"))).alias("seg_parsed"),
            F.max(F.when(F.col("kind") == "geographic", F.col("parsed"))).alias("geo_parsed"),
            F.count_if(F.col("located") & ~F.col("parsed")).alias("unparsed"),
        )
        f = self.docs.select("cik", "filing_url", "has_html").join(flags, "filing_url", "left")
        return f.groupBy("cik").agg(
            F.count(F.lit(1)).alias("annual_filings"),
            F.count_if("has_html").alias("with_document"),
            F.count_if(F.coalesce("seg_loc", F.lit(False))).alias("segment_located"),
            F.count_if(F.coalesce("geo_loc", F.lit(False))).alias("geographic_located"),
            F.count_if(F.coalesce("seg_parsed", F.lit(False))).alias("segment_parsed"),
            F.count_if(F.coalesce("geo_parsed", F.lit(False))).alias("geographic_parsed"),
            F.coalesce(F.sum("unparsed"), F.lit(0)).cast("bigint").alias("located_unparsed"),
        )


def breakdown_job(index: DataFrame, filing_docs: DataFrame, stage=lambda name, df: df) -> BreakdownJob:
    """The breakdown job over a filing index and the landed documents.

    ``stage`` may store the located tables, so documents are parsed once.
    """
    docs = stage("annual_documents", annual_documents(index, filing_docs))
    return BreakdownJob(docs, stage("located_tables", locate_tables(docs, filing_docs)))


def breakdown_sums(
    breakdowns: DataFrame,
    by: str = "filing_date",
    drop_totals: bool = False,
    amount_scale=1,
    covered_years_only: bool = False,
) -> DataFrame:
    """Breakdown totals per (cik, kind, ``by``, year).

    Per (cik, kind) the rows are the company's years of that kind times its
    distinct ``by`` values (filing dates, or filing URLs); a combination
    without rows sums to 0 unless ``covered_years_only``. Both lists are
    bounded by the look-back window (a handful of annual filings and years
    per company), so the product stays small.
    """
    b = breakdowns
    if drop_totals:
        b = b.filter(~F.lower(F.trim(F.col("name"))).startswith("total"))
    value = F.col("value").cast(config.SUM_AMOUNT)
    if amount_scale != 1:
        value = (F.col("value") * F.lit(str(amount_scale)).cast("decimal(20,6)")).cast(config.SUM_AMOUNT)
    keys = ["cik", "kind", by] + (["filing_date"] if by != "filing_date" else [])
    sums = b.groupBy(*keys, "year").agg(
        F.sum(value).cast(config.SUM_AMOUNT).alias("breakdown_total"), F.count(F.lit(1)).alias("n_rows")
    )
    if covered_years_only:
        return sums.select("cik", "kind", *keys[2:], "year", "breakdown_total", "n_rows")
    dims = sums.groupBy("cik", "kind").agg(
        F.collect_set("year").alias("years"), F.collect_set(F.struct(*keys[2:])).alias("groups")
    )
    grid = dims.select("cik", "kind", F.explode("groups").alias("g"), "years").select(
        "cik", "kind", *[F.col(f"g.{k}").alias(k) for k in keys[2:]], F.explode("years").alias("year")
    )
    out = grid.join(sums.drop(*[k for k in keys[2:] if k != by]), ["cik", "kind", by, "year"], "left")
    return out.select(
        "cik",
        "kind",
        *keys[2:],
        "year",
        F.coalesce("breakdown_total", F.lit(0).cast(config.SUM_AMOUNT)).alias("breakdown_total"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def revenue_mix(breakdowns: DataFrame) -> DataFrame:
    """Each row's share of its company's revenue by kind and year, without total rows.

    Annual reports overlap in the years they show: the newest filing with the
    year counts. Shares are null where the values add up to 0 or less.
    """
    total = F.coalesce(F.col("name").rlike(r"^[\s\p{Z}]*(?i:total)"), F.lit(False))
    year = Window.partitionBy("cik", "kind", "year")
    filing = F.struct("filing_date", "filing_url")
    newest = breakdowns.filter(~total).withColumn("newest", F.max(filing).over(year)).filter(filing == F.col("newest"))
    whole = F.sum(F.col("value").cast(config.SUM_AMOUNT)).over(year)
    share = F.when(F.col("whole") > 0, F.col("value").cast("double") / F.col("whole").cast("double"))
    return newest.withColumn("whole", whole).select(
        "cik", "kind", "year", "row_pos", "name", "value", share.alias("share"), "filing_date", "filing_url"
    )


def reconcile(sums: DataFrame, revenue: DataFrame, tolerance: float = config.BREAKDOWN_TOLERANCE) -> DataFrame:
    """Breakdown totals against reported revenue (> 0) of the same year.

    ``revenue``: (cik, fiscal_year, value), the first-listed annual revenue.
    """
    rev = revenue.select("cik", F.col("fiscal_year").alias("year"), F.col("value").alias("revenue"))
    j = sums.join(rev, ["cik", "year"]).filter(F.col("revenue") > 0)
    pct = F.abs((F.col("breakdown_total") - F.col("revenue")).cast("double")) / F.col("revenue").cast("double") * 100
    j = j.withColumn("diff_pct", pct)
    failed = F.col("diff_pct") > F.lit(float(tolerance))
    kind_label = F.when(F.col("kind") == "segment", "Segment").otherwise("Geographic")
    fy = F.concat(F.lit("FY"), F.col("year").cast("string"), F.lit(": "))
    return (
        j.withColumn("status", F.when(failed, "failed").otherwise("passed"))
        .withColumn(
            "bucket",
            F.when(failed, "warnings").when(F.col("kind") == "segment", "segment_checks").otherwise("geo_checks"),
        )
        .withColumn(
            "message",
            F.when(
                failed,
                F.concat(fy, kind_label, F.lit(" sum differs from total revenue by "), format_pct("diff_pct"), F.lit("%")),
            ).otherwise(F.concat(fy, kind_label, F.lit(" validation passed ("), format_pct("diff_pct"), F.lit("% diff)"))),
        )
    )


def failure_causes(validation: DataFrame, breakdowns: DataFrame, drop_totals_validation: DataFrame) -> DataFrame:
    """Likely cause of each failed reconciliation: an uncovered year, several
    filings on one date, a total row, a unit scale, or other."""
    failed = validation.filter("status = 'failed'")
    same_day = (
        breakdowns.groupBy("cik", "kind", "filing_date")
        .agg(F.count_distinct("filing_url").alias("n_urls"))
    )
    passes = drop_totals_validation.filter("status = 'passed'").select(
        "cik", "kind", "filing_date", "year", F.lit(True).alias("total_pass")
    )
    j = failed.join(same_day, ["cik", "kind", "filing_date"], "left").join(
        passes, ["cik", "kind", "filing_date", "year"], "left"
    )
    ratio = F.when(
        F.col("breakdown_total") != 0, F.col("revenue").cast("double") / F.col("breakdown_total").cast("double")
    )
    j = j.withColumn("ratio", ratio)

    def near(target: float) -> Column:
        return F.abs(F.col("ratio") - target) <= 0.03 * target

    cause = (
        F.when(F.col("n_rows") == 0, "uncovered_year")
        .when(F.coalesce(F.col("n_urls"), F.lit(0)) > 1, "same_day_filings")
        .when(F.coalesce(F.col("total_pass"), F.lit(False)), "total_row")
        .when(near(1000.0) | near(1000000.0), "scale")
        .otherwise("other")
    )
    return j.select("cik", "kind", "filing_date", "year", "diff_pct", "ratio", cause.alias("cause"))
