"""Data-quality checks on the financial table.

Each check yields typed finding rows (status, operands, deviation, message)
instead of message lists, so findings can be filtered, counted and joined.
A check fails only when its deviation is strictly above the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import format_money, format_pct, quoted_list
from ledgerlens.operators.facts import year_panel

CHECK_COLUMNS = [
    "cik",
    "fiscal_year",
    "prev_year",
    "status",
    "lhs",
    "rhs",
    "delta_cash",
    "diff",
    "diff_pct",
    "message",
]
BALANCE_COLUMNS = ["cik", "fiscal_year", "assets", "liabilities", "equity", "diff", "diff_pct", "status", "message"]
REPORT_COLUMNS = ["cik", "report_pos", "type", "source", "fiscal_year", "status", "message"]


def _amt(c: Column) -> Column:
    return c.cast(config.AMOUNT)


def _fy(c: Column | str = "fiscal_year") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("FY"), c.cast("string"), F.lit(": "))


def balance_sheet_check(facts: DataFrame, tolerance: float = config.BALANCE_TOLERANCE, rule: str = "first") -> DataFrame:
    """Assets against liabilities plus equity per (cik, fiscal_year).

    Years lacking any of the three metrics give nothing; zero assets pass.
    ``rule`` chooses the fact per year and metric ("first" as listed, or
    "latest_period").
    """
    p = year_panel(facts, rule, ["assets", "liabilities", "equity"])
    p = p.filter(F.col("assets").isNotNull() & F.col("liabilities").isNotNull() & F.col("equity").isNotNull())
    diff = _amt(F.col("assets") - (F.col("liabilities") + F.col("equity")))
    p = p.withColumn("diff", diff)
    pct = F.when(
        F.col("assets") == 0, F.lit(0.0)
    ).otherwise(F.abs(F.col("diff").cast("double") / F.col("assets").cast("double") * 100))
    p = p.withColumn("diff_pct", pct)
    failed = F.col("diff_pct") > F.lit(float(tolerance))
    p = p.withColumn("status", F.when(failed, "failed").otherwise("passed"))
    msg = F.when(
        failed,
        F.concat(
            _fy(),
            F.lit("Assets balance check failed. Difference: $"),
            format_money("diff"),
            F.lit(" ("),
            format_pct("diff_pct"),
            F.lit("%)"),
        ),
    ).otherwise(F.concat(_fy(), F.lit("Assets balance check passed")))
    return p.withColumn("message", msg).select(*BALANCE_COLUMNS)


def unbalanced_balance_sheets(facts: DataFrame, tolerance: float = config.BALANCE_TOLERANCE) -> DataFrame:
    """Failed balance-sheet findings across all companies."""
    return balance_sheet_check(facts, tolerance).filter("status = 'failed'").drop("status", "message")


def required_metrics(status: DataFrame, required: list[str] = config.REQUIRED_CODED) -> DataFrame:
    """Companies (with a readable facts file) lacking a required annual metric.

    ``status`` is the per-company facts status, whose ``annual_metrics`` lists
    the metrics with an in-window annual fact. A company with no annual facts
    misses them all.
    """
    req = F.array(*[F.lit(m) for m in required])
    ok = status.filter("reason is null")
    missing = F.filter(req, lambda m: ~F.array_contains(F.col("annual_metrics"), m))
    out = ok.select("cik", missing.alias("missing")).filter(F.size("missing") > 0)
    return out.select(
        "cik",
        "missing",
        F.lit("missing_metrics").alias("status"),
        F.concat(F.lit("Missing required cashflow metrics: "), quoted_list("missing")).alias("message"),
    )


def cash_by_year(facts: DataFrame, status: DataFrame, rule: str = "latest_filed") -> DataFrame:
    """Per (cik, fiscal_year) with ocf, icf, fcf and cash: the picked values
    the cash-flow check compares, for companies with every required metric."""
    gated = facts.join(required_metrics(status).select("cik"), "cik", "left_anti")
    p = year_panel(gated, rule, ["ocf", "icf", "fcf", "cash", "capex"])
    complete = F.col("ocf").isNotNull() & F.col("icf").isNotNull() & F.col("fcf").isNotNull() & F.col("cash").isNotNull()
    return p.filter(complete).select("cik", "fiscal_year", "ocf", "icf", "fcf", "cash", "capex")


def cashflow_check(
    facts: DataFrame,
    status: DataFrame,
    rule: str = "coded",
    tolerance: float = config.CASHFLOW_TOLERANCE,
    pick: str = "latest_filed",
) -> DataFrame:
    """Cash-flow check per observed fiscal year.

    ``rule="coded"``: ``ocf - |capex|`` against financing cash flow ``fcf``.
    ``rule="documented"``: ``ocf + icf + fcf`` against the change in cash.
    Years are every fiscal year with an annual fact; the previous year is the
    previous *observed* year, complete or not. Decision order: incomplete year
    (no row), missing capex (coded only), first year, previous year
    incomplete, both operands zero, then failed or passed.
    """
    required = config.REQUIRED_CODED if rule == "coded" else config.REQUIRED_DOCUMENTED
    gated = facts.join(required_metrics(status, required).select("cik"), "cik", "left_anti")
    p = year_panel(gated, pick, ["ocf", "icf", "fcf", "cash", "capex"])
    complete = F.col("ocf").isNotNull() & F.col("icf").isNotNull() & F.col("fcf").isNotNull() & F.col("cash").isNotNull()
    p = p.withColumn("complete", complete)
    w = Window.partitionBy("cik").orderBy("fiscal_year")
    p = (
        p.withColumn("prev_year", F.lag("fiscal_year").over(w))
        .withColumn("prev_complete", F.lag("complete").over(w))
        .withColumn("prev_cash", F.lag("cash").over(w))
    )
    p = p.filter("complete")
    delta = F.when(F.col("prev_complete"), _amt(F.col("cash") - F.col("prev_cash")))
    p = p.withColumn("delta_cash", delta)
    if rule == "coded":
        lhs = _amt(F.col("ocf") - F.abs(F.col("capex")))
        rhs = F.col("fcf")
    else:
        lhs = _amt(F.col("ocf") + F.col("icf") + F.col("fcf"))
        rhs = F.col("delta_cash")
    missing_capex = F.lit(rule == "coded") & F.col("capex").isNull()
    first = F.col("prev_year").isNull()
    prior_missing = ~F.col("prev_complete")
    evaluated = ~(missing_capex | first | prior_missing)
    p = p.withColumn("lhs", F.when(evaluated, lhs)).withColumn("rhs", _amt(F.when(evaluated, rhs)))
    zero = (F.col("lhs") == 0) & (F.col("rhs") == 0)
    p = p.withColumn("diff", F.when(evaluated & ~zero, _amt(F.abs(F.col("lhs") - F.col("rhs")))))
    denom = F.greatest(F.abs(F.col("lhs")), F.abs(F.col("rhs"))).cast("double")
    p = p.withColumn("diff_pct", F.when(F.col("diff").isNotNull(), F.col("diff").cast("double") / denom * 100))
    failed = F.col("diff_pct") > F.lit(float(tolerance))
    status_col = (
        F.when(missing_capex, "missing_capex")
        .when(first, "skipped_first_year")
        .when(prior_missing, "skipped_prior_missing")
        .when(zero, "passed_zero")
        .when(failed, "failed")
        .otherwise("passed")
    )
    p = p.withColumn("status", status_col)
    head = F.concat(_fy(), F.lit("Cashflow balance check "))
    detail = F.concat(
        F.col("status"),
        F.lit(". OCF+ICF+FCF: $"),
        format_money("lhs"),
        F.lit(", ΔCash: $"),
        format_money("delta_cash"),
        F.lit(", Difference: $"),
        format_money("diff"),
        F.lit(" ("),
        format_pct("diff_pct"),
        F.lit("%)"),
    )
    msg = (
        F.when(F.col("status") == "missing_capex", F.lit("error - missing capex"))
        .when(F.col("status") == "skipped_first_year", F.lit("skipped - First year, no prior cash balance"))
        .when(
            F.col("status") == "skipped_prior_missing",
            F.concat(F.lit("skipped - Previous year ("), F.col("prev_year").cast("string"), F.lit(") data missing")),
        )
        .when(F.col("status") == "passed_zero", F.lit("passed (both values are zero)"))
        .otherwise(detail)
    )
    p = p.withColumn("message", F.concat(head, msg))
    return p.select(
        "cik",
        "fiscal_year",
        F.col("prev_year").cast("int"),
        "status",
        _amt(F.col("lhs")).alias("lhs"),
        _amt(F.col("rhs")).alias("rhs"),
        _amt(F.col("delta_cash")).alias("delta_cash"),
        _amt(F.col("diff")).alias("diff"),
        "diff_pct",
        "message",
    )


_TYPE = {
    "passed": "check",
    "passed_zero": "check",
    "failed": "warning",
    "skipped_first_year": "warning",
    "skipped_prior_missing": "warning",
    "missing_metrics": "error",
    "missing_capex": "error",
}


def _type_of(status: Column) -> Column:
    expr = None
    for k, v in _TYPE.items():
        expr = (F.when(status == k, v) if expr is None else expr.when(status == k, v))
    return expr


def quality_report(
    facts: DataFrame,
    status: DataFrame,
    cashflow_rule: str = "coded",
    tolerance_balance: float = config.BALANCE_TOLERANCE,
    tolerance_cashflow: float = config.CASHFLOW_TOLERANCE,
) -> DataFrame:
    """Per-company report: checks, then warnings, then errors; within a type,
    balance rows by year descending, cash-flow rows by year ascending, then the
    required-metrics error. ``report_pos`` numbers each company's rows from 1."""
    required = config.REQUIRED_CODED if cashflow_rule == "coded" else config.REQUIRED_DOCUMENTED
    bal = balance_sheet_check(facts, tolerance_balance).select(
        "cik", F.lit("balance").alias("source"), "fiscal_year", "status", "message"
    )
    cf = cashflow_check(facts, status, cashflow_rule, tolerance_cashflow).select(
        "cik", F.lit("cashflow").alias("source"), "fiscal_year", "status", "message"
    )
    req = required_metrics(status, required).select(
        "cik", F.lit("required").alias("source"), F.lit(None).cast("int").alias("fiscal_year"), "status", "message"
    )
    rows = bal.unionByName(cf).unionByName(req).withColumn("type", _type_of(F.col("status")))
    type_rank = F.when(F.col("type") == "check", 0).when(F.col("type") == "warning", 1).otherwise(2)
    source_rank = F.when(F.col("source") == "balance", 0).when(F.col("source") == "cashflow", 1).otherwise(2)
    year_key = F.when(F.col("source") == "balance", -F.col("fiscal_year")).otherwise(F.col("fiscal_year"))
    w = Window.partitionBy("cik").orderBy(type_rank, source_rank, year_key)
    return rows.withColumn("report_pos", F.row_number().over(w)).select(*REPORT_COLUMNS)


def quality_summary(report: DataFrame) -> DataFrame:
    """Findings per (cik, source, status) with their year span."""
    return report.groupBy("cik", "source", "status").agg(
        F.count(F.lit(1)).alias("findings"),
        F.min("fiscal_year").cast("int").alias("first_year"),
        F.max("fiscal_year").cast("int").alias("last_year"),
    )


def cashflow_rule_disagreements(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Company years where the coded and documented cash-flow verdicts differ
    (a side without a row counts as a null status)."""
    c = cashflow_check(facts, status, "coded").select(
        "cik", "fiscal_year", F.col("status").alias("coded_status"), F.col("diff_pct").alias("coded_diff_pct")
    )
    d = cashflow_check(facts, status, "documented").select(
        "cik", "fiscal_year", F.col("status").alias("documented_status"), F.col("diff_pct").alias("documented_diff_pct")
    )
    j = c.join(d, ["cik", "fiscal_year"], "full_outer")
    j = j.filter(~F.col("coded_status").eqNullSafe(F.col("documented_status")))
    return j.select("cik", "fiscal_year", "coded_status", "documented_status", "coded_diff_pct", "documented_diff_pct")


def balance_pick_disagreements(facts: DataFrame) -> DataFrame:
    """Company years whose balance verdict differs between the first-listed
    and the latest-period picks."""
    a = balance_sheet_check(facts, rule="first").select(
        "cik", "fiscal_year", F.col("status").alias("first_status"),
        F.col("diff_pct").alias("first_diff_pct"), F.col("assets").alias("first_assets"),
    )
    b = balance_sheet_check(facts, rule="latest_period").select(
        "cik", "fiscal_year", F.col("status").alias("latest_status"),
        F.col("diff_pct").alias("latest_diff_pct"), F.col("assets").alias("latest_assets"),
    )
    j = a.join(b, ["cik", "fiscal_year"], "inner").filter(F.col("first_status") != F.col("latest_status"))
    return j.select(
        "cik", "fiscal_year", "first_status", "latest_status", "first_diff_pct", "latest_diff_pct",
        "first_assets", "latest_assets",
    )
