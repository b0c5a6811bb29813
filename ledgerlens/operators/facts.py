"""The tidy financial table and the per-year value picks built on it.

Facts are flattened from each company's parsed document in the task that read
it (the tags, then the records of each tag's chosen unit, with positions), so
the flattening is narrow. Picks per (company, year, metric) are aggregates
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import parse_iso_date
from ledgerlens.sources.documents import facts_status, parse_facts

FACT_COLUMNS = [
    "cik",
    "metric",
    "metric_name",
    "value",
    "unit",
    "fiscal_year",
    "fiscal_period",
    "form",
    "filed_date",
    "end_date",
    "frame",
    "accession_number",
    "metric_pos",
    "src_pos",
]

PICK_COLUMNS = ["value", "unit", "end_date", "filed_date", "src_pos"]


def fact_rows(status: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """Financial rows of the companies whose facts status has no failure."""
    cutoff = F.date_sub(as_of, 365 * years_back)
    # Exploding a conditional array instead of filtering keeps the optimizer
    # from pushing the status test below the parse, which would re-parse
    # each document once per reference.
    ok_tags = F.when(F.col("reason").isNull(), F.col("tags"))
    tags = status.select("cik", F.explode(ok_tags).alias("t")).select("cik", "t.*")
    # Only the tag's scalar fields travel with each exploded record.
    recs = tags.select(
        "cik", "metric", "metric_name", "metric_pos", "priority", "unit",
        F.posexplode("records").alias("src_pos", "r"),
    )
    recs = recs.withColumn("filed_date", parse_iso_date("r.filed")).filter(F.col("filed_date") > cutoff)
    return recs.select(
        "cik",
        "metric",
        "metric_name",
        F.col("r.val").alias("value"),
        "unit",
        F.col("r.fy").alias("fiscal_year"),
        F.col("r.fp").alias("fiscal_period"),
        F.col("r.form").alias("form"),
        "filed_date",
        parse_iso_date("r.end").alias("end_date"),
        F.col("r.frame").alias("frame"),
        F.col("r.accn").alias("accession_number"),
        F.col("metric_pos").cast("int").alias("metric_pos"),
        F.col("src_pos").cast("int").alias("src_pos"),
        F.col("priority").cast("int").alias("priority"),
    )


def financial_facts_with_status(
    fact_docs: DataFrame, as_of: Column, years_back: int, fallback: bool = False, stage=lambda df: df
):
    """(fact rows with ``priority``, per-company status).

    Both come from one table of parsed documents, which ``stage`` may store.
    """
    status = stage(facts_status(parse_facts(fact_docs), as_of, years_back, fallback))
    return fact_rows(status, as_of, years_back), status


def financial_facts(fact_docs: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """The 12 tracked metrics of every company, within the look-back window."""
    return financial_facts_with_status(fact_docs, as_of, years_back)[0].select(*FACT_COLUMNS)


def usd_only(facts: DataFrame) -> DataFrame:
    """Facts whose chosen unit is exactly USD (drops per-share values)."""
    return facts.filter(F.col("unit") == "USD")


def fallback_facts(fact_docs: DataFrame, as_of: Column, years_back: int) -> DataFrame:
    """Facts from the best-priority tag per (cik, metric, fiscal_year,
    fiscal_period); null years and periods form their own groups."""
    rows = financial_facts_with_status(fact_docs, as_of, years_back, fallback=True)[0]
    w = Window.partitionBy("cik", "metric", "fiscal_year", "fiscal_period")
    best = rows.withColumn("_best", F.min("priority").over(w)).filter(F.col("priority") == F.col("_best"))
    return best.select(
        "cik", "metric", "metric_name", "priority", *[c for c in FACT_COLUMNS if c not in ("cik", "metric", "metric_name")]
    )


def annual(facts: DataFrame) -> DataFrame:
    """Annual facts with a fiscal year: the input of the per-year checks."""
    return facts.filter((F.col("fiscal_period") == "FY") & F.col("fiscal_year").isNotNull())


# Pick rules. Each maps a fact row to an ordering key; the row with the
# greatest key wins within a (cik, fiscal_year, metric) group.
#  first         lowest src_pos: the first record listed (balance and revenue)
#  latest_filed  greatest filed_date, then lowest src_pos (cash flow)
#  latest_period greatest (end_date, filed_date, src_pos)
def pick_key(rule: str) -> Column:
    if rule == "first":
        return F.struct((-F.col("src_pos")).alias("k0"))
    if rule == "latest_filed":
        return F.struct(F.col("filed_date").alias("k0"), (-F.col("src_pos")).alias("k1"))
    if rule == "latest_period":
        return F.struct(
            F.col("end_date").alias("k0"), F.col("filed_date").alias("k1"), F.col("src_pos").alias("k2")
        )
    raise ValueError(f"unknown pick rule: {rule}")


def value_per_year(facts: DataFrame, rule: str) -> DataFrame:
    """One row per (cik, fiscal_year, metric) of annual facts: the picked fact."""
    picked = F.max_by(F.struct(*PICK_COLUMNS), pick_key(rule))
    out = annual(facts).groupBy("cik", "fiscal_year", "metric").agg(picked.alias("p"))
    return out.select("cik", "fiscal_year", "metric", *[F.col(f"p.{c}").alias(c) for c in PICK_COLUMNS])


def year_panel(facts: DataFrame, rule: str, metrics: list[str] | None = None) -> DataFrame:
    """One row per (cik, fiscal_year) of annual facts with the picked value of
    each metric side by side (null when absent), in a single aggregation."""
    metrics = metrics or config.METRIC_NAMES
    key = pick_key(rule)
    aggs = []
    for m in metrics:
        hit = F.col("metric") == m
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, key)).alias(m))
    return annual(facts).groupBy("cik", "fiscal_year").agg(*aggs)


def metric_year_panel(facts: DataFrame) -> DataFrame:
    """First-reported value of each metric per (cik, fiscal_year), with the
    distinct units of the row's values."""
    key = pick_key("first")
    aggs = []
    for m in config.METRIC_NAMES:
        hit = F.col("metric") == m
        aggs.append(
            F.max_by(F.when(hit, F.struct("value", "unit")), F.when(hit, key)).alias(m)
        )
    panel = annual(facts).groupBy("cik", "fiscal_year").agg(*aggs)
    units = F.array_sort(
        F.array_distinct(
            F.filter(F.array(*[F.col(f"{m}.unit") for m in config.METRIC_NAMES]), lambda u: u.isNotNull())
        )
    )
    return panel.select(
        "cik", "fiscal_year", *[F.col(f"{m}.value").alias(m) for m in config.METRIC_NAMES], units.alias("units")
    )


def restatement_differences(facts: DataFrame) -> DataFrame:
    """(cik, fiscal_year, metric) groups whose first-listed and latest-filed
    values differ, with the cause: a comparative period or a restatement."""
    first = F.max_by(F.struct("value", "end_date", "filed_date"), pick_key("first"))
    latest = F.max_by(F.struct("value", "end_date", "filed_date"), pick_key("latest_filed"))
    g = annual(facts).groupBy("cik", "fiscal_year", "metric").agg(first.alias("f"), latest.alias("l"))
    g = g.filter(F.col("f.value") != F.col("l.value"))
    change = (F.col("l.value") - F.col("f.value")).cast(config.AMOUNT)
    return g.select(
        "cik",
        "fiscal_year",
        "metric",
        F.col("f.value").alias("first_value"),
        F.col("f.end_date").alias("first_end_date"),
        F.col("f.filed_date").alias("first_filed_date"),
        F.col("l.value").alias("latest_value"),
        F.col("l.end_date").alias("latest_end_date"),
        F.col("l.filed_date").alias("latest_filed_date"),
        change.alias("change"),
        F.when(
            F.col("f.value") != 0,
            F.abs(change.cast("double")) / F.abs(F.col("f.value").cast("double")) * 100,
        ).alias("change_pct"),
        F.when(F.col("f.end_date") != F.col("l.end_date"), F.lit("comparative"))
        .otherwise(F.lit("restated"))
        .alias("cause"),
    )


def fact_coverage(facts: DataFrame) -> DataFrame:
    """Per company: fiscal years and tracked metrics its annual facts cover."""
    fy = facts.filter(F.col("fiscal_period") == "FY")
    g = fy.groupBy("cik").agg(
        F.array_sort(F.collect_set("fiscal_year")).alias("years"),
        F.array_sort(F.collect_set(F.struct("metric_pos", "metric"))).alias("_m"),
        F.count(F.lit(1)).alias("n_facts"),
        F.count_if(F.col("fiscal_year").isNull()).alias("null_year_facts"),
        F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"),
    )
    return g.select(
        "cik",
        F.col("years").cast("array<int>").alias("years"),
        F.transform("_m", lambda s: s["metric"]).alias("metrics"),
        "n_facts",
        "null_year_facts",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def standard_order() -> list[Column]:
    """Standard fact order: fiscal year, then fiscal period as text, both
    descending with nulls last, then metric and list position."""
    return [
        F.col("fiscal_year").desc_nulls_last(),
        F.col("fiscal_period").desc_nulls_last(),
        F.col("metric_pos"),
        F.col("src_pos"),
    ]


def latest_facts(facts: DataFrame, n: int = 20) -> DataFrame:
    """Each company's first ``n`` facts in the standard order."""
    w = Window.partitionBy("cik").orderBy(*standard_order())
    ranked = facts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("cik", F.col("rank").cast("int"), *[c for c in FACT_COLUMNS if c != "cik"])
