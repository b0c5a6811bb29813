"""Tables for analysing statements: ratios, point-in-time figures and quarters.

All are built from the financial table. Figures are picked by period end, not by
the fiscal year of the filing, since annual reports repeat earlier years under
their own fiscal year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators.facts import pick_key

QUARTERS = ["Q1", "Q2", "Q3"]
# Days between two fiscal year ends that count as one year apart.
YEAR_APART = (350, 380)


def ratio(part: Column, whole: Column) -> Column:
    """``part`` over ``whole``, each a value with its unit: null where one is missing, units differ or ``whole`` is not above 0."""
    fits = (part["unit"] == whole["unit"]) & (whole["value"] > 0)
    return F.when(fits, part["value"].cast("double") / whole["value"].cast("double"))


def difference(a: Column, b: Column) -> Column:
    """``a - b`` of two values in the same unit, with that unit; else a null value."""
    value = F.when(a["unit"] == b["unit"], a["value"] - b["value"])
    return F.struct(value.alias("value"), a["unit"].alias("unit"))


def year_ends(facts: DataFrame) -> DataFrame:
    """Per company and fiscal year end, the latest filed value of each metric with its unit."""
    key = pick_key("latest_filed")
    used = ["revenue", "operating_income", "net_income", "assets", "liabilities", "ocf", "capex"]
    hits = {m: F.col("metric") == m for m in used}
    picks = [F.max_by(F.when(hit, F.struct("value", "unit")), F.when(hit, key)).alias(m) for m, hit in hits.items()]
    free = F.when(F.col("ocf.unit") == F.col("capex.unit"), F.col("ocf.value") - F.abs("capex.value"))
    years = facts.filter("fiscal_period = 'FY'").groupBy("cik", "end_date").agg(*picks)
    return years.withColumn("free_cash_flow", free.cast(config.AMOUNT))


def financial_ratios(facts: DataFrame) -> DataFrame:
    """Free cash flow, margins, return on assets, leverage and growth per fiscal year end.

    A restated value replaces the original. A ratio is null where an input is
    missing, units differ, or the divisor is not above 0.
    """
    near, far = YEAR_APART
    before = Window.partitionBy("cik").orderBy(F.unix_date("end_date")).rangeBetween(-far, -near)
    years = year_ends(facts).withColumn("earlier", F.last("revenue").over(before))
    of = lambda part, whole: ratio(F.col(part), F.col(whole))
    return years.select(
        "cik",
        "end_date",
        F.col("revenue.value").alias("revenue"),
        "free_cash_flow",
        of("operating_income", "revenue").alias("operating_margin"),
        of("net_income", "revenue").alias("net_margin"),
        of("net_income", "assets").alias("return_on_assets"),
        of("liabilities", "assets").alias("liabilities_to_assets"),
        (of("revenue", "earlier") - 1).alias("revenue_growth"),
    )


def point_in_time_fundamentals(facts: DataFrame, as_of: Column) -> DataFrame:
    """Per company and month end, the newest annual figures filed by then.

    The months in which a company filed something are found first, with the
    figures known after each. Each such state is then repeated up to the month
    before the next, so facts are never joined with months.
    """
    known = known_at_month_ends(facts, as_of)
    return known.select("cik", "month_end", "period_end", *[F.col(m)["value"].alias(m) for m in config.METRIC_NAMES])


def known_at_month_ends(facts: DataFrame, as_of: Column) -> DataFrame:
    """``point_in_time_fundamentals`` with each figure's unit beside its value."""
    metrics = config.METRIC_NAMES
    month = F.last_day("filed_date")
    last_month = F.last_day(F.add_months(F.date_add(as_of, 1), -1))  # the last month that has ended by as_of
    known = facts.filter("fiscal_period = 'FY'").withColumn("month", month).filter(F.col("month") <= last_month)
    newest = F.struct("filed_date", (-F.col("src_pos")).alias("pos"), "value", "unit")
    for_metric = [F.max(F.when((F.col("metric") == m) & F.col("end_date").isNotNull(), newest)).alias(m) for m in metrics]
    filed = known.groupBy("cik", "end_date", "month").agg(*for_metric)

    so_far = Window.partitionBy("cik", "end_date").orderBy("month")
    states = filed.select("cik", "end_date", "month", *[F.max(m).over(so_far).alias(m) for m in metrics])

    months = Window.partitionBy("cik").orderBy("month")
    upto = months.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = states.withColumn("period_end", F.max("end_date").over(upto)).filter(F.col("end_date").eqNullSafe(F.col("period_end")))
    until = F.coalesce(F.add_months(F.trunc(F.lead("month").over(months), "month"), -1), F.trunc(last_month, "month"))
    starts = F.sequence(F.trunc("month", "month"), "until", F.expr("interval 1 month"))
    return (
        current.withColumn("until", until)
        .withColumn("start", F.explode(starts))
        .select("cik", F.last_day("start").alias("month_end"), "period_end", *metrics)
    )


def quarterly_revenue_panel(facts: DataFrame) -> DataFrame:
    """First to third quarter and full-year revenue side by side per fiscal year.

    Of several figures for a period the one with the latest period end counts,
    then the latest filed. ``remainder`` is what the fourth quarter must hold.
    """
    key = pick_key("latest_period")
    picks = []
    for period in [*QUARTERS, "FY"]:
        hit = F.col("fiscal_period") == period
        picks.append(F.max_by(F.when(hit, F.struct("value", "end_date")), F.when(hit, key)).alias(period))
    rows = facts.filter((F.col("metric") == "revenue") & F.col("fiscal_year").isNotNull())
    rows = rows.filter(F.col("fiscal_period").isin(*QUARTERS, "FY"))
    panel = rows.groupBy("cik", "fiscal_year").agg(F.max("unit").alias("unit"), *picks)
    q1, q2, q3, fy = (F.col(f"{p}.value") for p in [*QUARTERS, "FY"])
    total = (q1 + q2 + q3).cast(config.SUM_AMOUNT)
    return panel.select(
        "cik",
        "fiscal_year",
        "unit",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        fy.alias("fy"),
        F.col("FY.end_date").alias("fy_end_date"),
        total.alias("quarters_sum"),
        (fy - total).cast(config.SUM_AMOUNT).alias("remainder"),
    )
