"""Balance-sheet and cash-flow checks on small company-facts documents."""

from ledgerlens.plans import jobs
from tests.conftest import facts_body, fy_record, landed_tables, ts

AS_OF = "2025-06-30"


def _facts_docs(spark, base, per_year, cik=1001):
    """One company's facts: ``per_year`` maps year -> {metric tag: value}."""
    tags = {}
    for year, values in sorted(per_year.items()):
        for tag, val in values.items():
            tags.setdefault(tag, {"USD": []})["USD"].append(fy_record(year, val))
    body = facts_body(cik, tags)
    return landed_tables(
        spark,
        base,
        fact_docs=[{"file_name": f"CIK{cik:010d}.json", "landed_at": ts("2026-03-01T00:00:00"), "body": body}],
    )


def test_balance_sheet_cases(spark, scratch):
    years = {
        2020: {"Assets": 1000, "Liabilities": 600, "Equity": 400},
        2021: {"Assets": 1000, "Liabilities": 600, "Equity": 390},
        2022: {"Assets": 1000, "Liabilities": 600, "Equity": 420},
        2023: {"Assets": 0, "Liabilities": 600, "Equity": 400},
        2024: {"Assets": 1000, "Liabilities": 600},
    }
    base = _facts_docs(spark, scratch, years)
    rows = {r.fiscal_year: r for r in jobs.balance_sheet_check(spark, base, as_of=AS_OF).collect()}
    assert set(rows) == {2020, 2021, 2022, 2023}
    assert rows[2020].status == "passed"
    assert rows[2021].status == "passed" and rows[2021].diff_pct == 1.0
    assert rows[2022].status == "failed"
    assert rows[2022].message == "FY2022: Assets balance check failed. Difference: $-20 (2.00%)"
    assert rows[2023].status == "passed" and rows[2023].diff_pct == 0.0
    assert rows[2020].message == "FY2020: Assets balance check passed"


CASH = {
    "ocf": "NetCashProvidedByUsedInOperatingActivities",
    "icf": "NetCashProvidedByUsedInInvestingActivities",
    "fcf": "NetCashProvidedByUsedInFinancingActivities",
    "capex": "CapitalExpenditures",
    "cash": "CashAndCashEquivalentsAtCarryingValue",
}
# year: (ocf, icf, fcf, capex, cash); None = not reported. 2022 has no facts.
CASH_YEARS = {
    2017: (100, -30, -20, 30, 500),
    2018: (100, -150, 70, 30, 520),
    2019: (200, -100, -50, 40, 570),
    2020: (100, -30, -20, 30, None),
    2021: (100, -30, -20, 30, 600),
    2023: (50, -20, 0, -50, 640),
    2024: (100, -30, -20, None, 690),
}


# Early enough that the five-year window keeps the 2017 facts (filed 2018).
CASH_AS_OF = "2022-12-31"


def _cash_docs(spark, base):
    per_year = {}
    for year, vals in CASH_YEARS.items():
        per_year[year] = {CASH[m]: v for m, v in zip(CASH, vals) if v is not None}
    return _facts_docs(spark, base, per_year)


def test_cashflow_coded_decision_table(spark, scratch):
    base = _cash_docs(spark, scratch)
    rows = {r.fiscal_year: r for r in jobs.cashflow_check_coded(spark, base, as_of=CASH_AS_OF).collect()}
    assert {y: r.status for y, r in rows.items()} == {
        2017: "skipped_first_year",
        2018: "passed",
        2019: "failed",
        2021: "skipped_prior_missing",
        2023: "passed_zero",
        2024: "missing_capex",
    }
    assert rows[2019].diff_pct == 131.25
    assert rows[2019].message == (
        "FY2019: Cashflow balance check failed. OCF+ICF+FCF: $160, ΔCash: $50, Difference: $210 (131.25%)"
    )
    assert rows[2021].message == "FY2021: Cashflow balance check skipped - Previous year (2020) data missing"
    assert rows[2021].prev_year == 2020
    assert rows[2023].prev_year == 2021
    assert rows[2024].message == "FY2024: Cashflow balance check error - missing capex"


def test_cashflow_documented_decision_table(spark, scratch):
    base = _cash_docs(spark, scratch)
    rows = {r.fiscal_year: r for r in jobs.cashflow_check_documented(spark, base, as_of=CASH_AS_OF).collect()}
    assert {y: r.status for y, r in rows.items()} == {
        2017: "skipped_first_year",
        2018: "passed",
        2019: "passed",
        2021: "skipped_prior_missing",
        2023: "failed",
        2024: "passed",
    }
    assert rows[2023].diff_pct == 25.0
    assert int(rows[2023].delta_cash) == 40


def test_required_metrics_message_and_gate(spark, scratch):
    per_year = {2023: {CASH["ocf"]: 1, CASH["fcf"]: 1, CASH["cash"]: 1}}
    base = _facts_docs(spark, scratch, per_year)
    req = jobs.required_cashflow_metrics(spark, base, as_of="2025-06-30").collect()
    assert len(req) == 1
    assert req[0].missing == ["icf", "capex"]
    assert req[0].message == "Missing required cashflow metrics: ['icf', 'capex']"
    assert jobs.cashflow_check_coded(spark, base, as_of="2025-06-30").count() == 0


def test_quality_report_order(spark, scratch):
    per_year = {
        2020: {"Assets": 1000, "Liabilities": 600, "Equity": 400},
        2021: {"Assets": 1000, "Liabilities": 600, "Equity": 300},
        2022: {"Assets": 1000, "Liabilities": 600, "Equity": 400},
    }
    base = _facts_docs(spark, scratch, per_year)
    rep = jobs.financial_quality_report(spark, base, as_of="2025-06-30").orderBy("report_pos").collect()
    assert [(r.type, r.source, r.fiscal_year) for r in rep] == [
        ("check", "balance", 2022),
        ("check", "balance", 2020),
        ("warning", "balance", 2021),
        ("error", "required", None),
    ]
    assert [r.report_pos for r in rep] == [1, 2, 3, 4]


def test_first_and_latest_picks_differ(spark, scratch):
    # Assets under FY2023: a prior-year comparative listed first, then the
    # current value, then an amended restatement filed later.
    recs = [
        fy_record(2023, 900, end="2022-12-31", filed="2024-02-01"),
        fy_record(2023, 1000, filed="2024-02-01"),
        fy_record(2023, 1010, filed="2024-04-01", form="10-K/A"),
    ]
    body = facts_body(1001, {"Assets": {"EUR": [fy_record(2023, 1)], "USD": recs},
                             "EarningsPerShareBasic": {"USD/shares": [fy_record(2023, 6.16)], "EUR/shares": [fy_record(2023, 5.5)]},
                             "Liabilities": {},
                             "GrossProfit": {"USD": [fy_record(2023, 7)]}})
    base = landed_tables(spark, scratch, fact_docs=[{"file_name": "CIK0000001001.json", "landed_at": ts("2026-03-01T00:00:00"), "body": body}])
    facts = jobs.financial_facts(spark, base, as_of="2025-06-30").collect()
    assert sorted((f.metric, f.unit) for f in facts) == [("assets", "USD")] * 3 + [("eps", "USD/shares")]
    first = {r.metric: r.value for r in jobs.first_value_per_year(spark, base, as_of="2025-06-30").collect()}
    latest = {r.metric: r.value for r in jobs.latest_filed_value_per_year(spark, base, as_of="2025-06-30").collect()}
    assert int(first["assets"]) == 900
    assert int(latest["assets"]) == 1010
