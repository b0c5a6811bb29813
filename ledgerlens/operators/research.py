"""Datasets for valuation and factor research, built from the financial table.

None looks ahead: whatever a row says was on file on the row's date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators.statements import YEAR_APART, difference, known_at_month_ends, ratio, year_ends

STALE_DAYS = 548  # a year and a half: older annual figures are left out of rankings
DISCOUNT_RATES = ["0.08", "0.09", "0.10", "0.11", "0.12"]
TERMINAL_GROWTH = ["0.01", "0.02", "0.03"]
FORECAST_YEARS = 5
TRAIN_UNTIL = dt.date(2024, 6, 30)


def fact_versions(facts: DataFrame) -> DataFrame:
    """Every value that an annual figure has had, from when until when, and the filing that brought it.

    A figure is a metric of a company at a period end. A filing that repeats the
    current value and unit confirms it; any other begins a version.
    """
    figure = ["cik", "metric", "end_date"]
    row = F.min_by(F.struct("value", "unit", "form", "accession_number"), "src_pos").alias("row")
    days = facts.filter("fiscal_period = 'FY'").groupBy(*figure, "filed_date").agg(row)
    by_date = Window.partitionBy(*figure).orderBy("filed_date")
    stated = F.struct("row.value", "row.unit")
    days = days.withColumn("begins", (~F.lag(stated).over(by_date).eqNullSafe(stated)).cast("int"))
    days = days.withColumn("version_no", F.sum("begins").over(by_date).cast("int"))
    versions = days.groupBy(*figure, "version_no").agg(
        F.min_by("row", "filed_date").alias("row"), F.min("filed_date").alias("valid_from"), (F.count(F.lit(1)) - 1).alias("confirmations")
    )
    until = F.lead("valid_from").over(Window.partitionBy(*figure).orderBy("version_no"))
    return versions.select(*figure, "version_no", "row.*", "valid_from", until.alias("valid_to"), "confirmations")


def dcf_sensitivity(facts: DataFrame) -> DataFrame:
    """Enterprise value of each company for a grid of discount rates and terminal growth rates.

    The last free cash flow grows for five years as revenue has grown per year. A company
    needs two year ends at least ``YEAR_APART`` apart and amounts in one unit.
    """
    years = year_ends(facts).filter(F.col("revenue.value") > 0)
    row = F.struct("end_date", "revenue", "free_cash_flow", F.col("ocf.unit").alias("unit"))
    ends = years.groupBy("cik").agg(F.min_by(row, "end_date").alias("first"), F.max_by(row, "end_date").alias("last"))
    days = F.date_diff("last.end_date", "first.end_date")
    one_unit = (F.col("first.revenue.unit") == F.col("last.revenue.unit")) & (F.col("last.unit") == F.col("last.revenue.unit"))
    ends = ends.filter((days >= YEAR_APART[0]) & F.col("last.free_cash_flow").isNotNull() & one_unit)
    grown = F.col("last.revenue.value").cast("double") / F.col("first.revenue.value").cast("double")
    rates = lambda values: F.explode(F.array(*[F.lit(v).cast("decimal(4,2)") for v in values]))
    grid = ends.withColumn("growth", F.pow(grown, 365.25 / days) - 1).withColumn("discount_rate", rates(DISCOUNT_RATES))
    grid = grid.withColumn("terminal_growth", rates(TERMINAL_GROWTH))
    d, g = F.col("discount_rate").cast("double"), F.col("terminal_growth").cast("double")
    flow = lambda t: F.col("last.free_cash_flow").cast("double") * F.pow(1 + F.col("growth"), F.lit(t))
    value = flow(FORECAST_YEARS) * (1 + g) / ((d - g) * F.pow(1 + d, F.lit(FORECAST_YEARS)))
    for t in range(1, FORECAST_YEARS + 1):
        value = value + flow(t) / F.pow(1 + d, F.lit(t))
    return grid.select(
        "cik",
        "discount_rate",
        "terminal_growth",
        F.col("last.end_date").alias("end_date"),
        F.col("last.unit").alias("unit"),
        F.col("last.free_cash_flow").alias("base_cash_flow"),
        "growth",
        value.alias("enterprise_value"),
    )


def factor_ranks(facts: DataFrame, as_of: Column) -> DataFrame:
    """At each month end, where every company stands in profitability, accruals, leverage, investment and cash.

    ``percentile`` is the share of companies with this value or a lower one. Companies whose
    last year end is more than ``STALE_DAYS`` old take no part.
    """
    known = known_at_month_ends(facts, as_of).filter(F.date_diff("month_end", "period_end") <= STALE_DAYS)
    m = {name: F.col(name) for name in config.METRIC_NAMES}
    factors = {
        "return_on_assets": ratio(m["net_income"], m["assets"]),
        "operating_margin": ratio(m["operating_income"], m["revenue"]),
        "accruals": ratio(difference(m["net_income"], m["ocf"]), m["assets"]),
        "leverage": ratio(m["liabilities"], m["assets"]),
        "investment": F.abs(ratio(m["capex"], m["assets"])),
        "cash_share": ratio(m["cash"], m["assets"]),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("factor"), F.round(value, 9).alias("value")) for name, value in factors.items()])
    rows = known.select("month_end", "cik", F.explode(pairs).alias("f")).select("month_end", "f.factor", "cik", "f.value").filter("value is not null")
    group = Window.partitionBy("month_end", "factor")
    upto = F.count(F.lit(1)).over(group.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("upto", upto).withColumn("all", F.count(F.lit(1)).over(group))
    quintile = F.expr("(5 * upto + all - 1) div all").cast("int")
    return rows.select("month_end", "factor", "cik", "value", (F.col("upto") / F.col("all")).alias("percentile"), quintile.alias("quintile"))


def growth_training_set(facts: DataFrame, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Per company and annual report, what was known when it was filed, and the next year's revenue growth.

    A row is observed on the day on which its period end was first reported. It is left out
    if a later period end was known by then. Rows whose label became known only after
    ``train_until`` though they were observed before are ``purged``: they belong to neither side.
    """
    used = ["revenue", "operating_income", "net_income", "assets", "liabilities", "ocf"]
    filed = F.struct("filed_date", (-F.col("src_pos")).alias("pos"), "value", "unit")
    annual = facts.filter("fiscal_period = 'FY'")
    ends = annual.groupBy("cik", "end_date").agg(
        F.min("filed_date").alias("observed_on"),
        # What a report says of its own year is what was filed on the first day.
        *[F.collect_list(F.when(F.col("metric") == m, filed)).alias(m) for m in used],
    )
    known = lambda facts_of, day: F.array_max(F.filter(facts_of, lambda f: f["filed_date"] <= day))
    near, far = YEAR_APART
    company = Window.partitionBy("cik").orderBy(F.unix_date("end_date"))
    earlier = F.collect_list(F.struct("end_date", "observed_on", "revenue")).over(company.rangeBetween(-far, -near))
    rows = ends.withColumn("earlier", earlier)
    rows = rows.withColumn("overtaken", F.min("observed_on").over(company.rowsBetween(1, Window.unboundedFollowing)) <= F.col("observed_on"))
    before = F.array_max(F.filter("earlier", lambda e: e["observed_on"] <= F.col("observed_on")))
    rows = rows.filter(~F.coalesce("overtaken", F.lit(False))).withColumn("before", before)
    rows = rows.withColumn("before", known(F.col("before.revenue"), F.col("observed_on")))
    rows = rows.select("cik", "end_date", "observed_on", "before", *[known(F.col(m), F.col("observed_on")).alias(m) for m in used])
    rows = rows.withColumn("next", F.last(F.struct("revenue", "observed_on")).over(company.rangeBetween(near, far)))
    label = ratio(F.col("next.revenue"), F.col("revenue")) - 1
    day = F.lit(train_until)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("label_known_on") <= day, "train")
        .when(F.col("observed_on") > day, "test")
        .otherwise("purged")
    )
    of = lambda part, whole: ratio(F.col(part), F.col(whole))
    return rows.select(
        "cik",
        "end_date",
        "observed_on",
        F.col("revenue.value").alias("revenue"),
        of("operating_income", "revenue").alias("operating_margin"),
        of("net_income", "assets").alias("return_on_assets"),
        of("liabilities", "assets").alias("liabilities_to_assets"),
        (of("revenue", "before") - 1).alias("revenue_growth"),
        ratio(difference(F.col("net_income"), F.col("ocf")), F.col("assets")).alias("accruals"),
        label.alias("label"),
        F.col("next.observed_on").alias("label_known_on"),
    ).withColumn("split", split)
