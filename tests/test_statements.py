"""Statement analysis on small made-up company facts and breakdown rows."""

import datetime as dt
import json

from ledgerlens.operators import breakdowns, companies
from ledgerlens.plans import jobs
from tests.conftest import facts_body, fy_record, landed_tables, ts

AS_OF = "2025-06-30"


def _landed(spark, base, tags):
    file = {"file_name": "CIK0000001001.json", "landed_at": ts("2026-03-01T00:00:00"), "body": facts_body(1001, tags)}
    return landed_tables(spark, base, fact_docs=[file])


def test_later_filings_do_not_change_earlier_months(spark, scratch):
    revenue = [
        fy_record(2022, 100, filed="2023-02-10"),
        fy_record(2022, 90, filed="2023-04-30"),  # restated on the last day of a month
        fy_record(2023, 120, filed="2024-02-10"),
        fy_record(2022, 80, filed="2024-03-01"),  # an older period, restated after a newer one is known
    ]
    base = _landed(spark, scratch, {"Revenues": {"USD": revenue}, "Assets": {"USD": [fy_record(2022, 7, filed="2023-03-05")]}})
    rows = {str(r.month_end): r for r in jobs.point_in_time_fundamentals(spark, base, as_of="2025-06-29").collect()}
    assert min(rows) == "2023-02-28" and max(rows) == "2025-05-31" and len(rows) == 28
    assert [int(rows[m].revenue) for m in ("2023-02-28", "2023-03-31", "2023-04-30", "2024-01-31")] == [100, 100, 90, 90]
    assert rows["2023-02-28"].assets is None and rows["2023-03-31"].assets == 7
    assert rows["2024-02-29"].revenue == rows["2025-05-31"].revenue == 120
    assert rows["2024-02-29"].assets is None


def test_ratios_need_equal_units_and_positive_divisors(spark, scratch):
    tags = {
        "Revenues": {"USD": [fy_record(2021, 100), fy_record(2022, 150), fy_record(2023, 0)]},
        "NetIncomeLoss": {"USD": [fy_record(2021, 25), fy_record(2022, -15), fy_record(2023, 5)]},
        "Assets": {"EUR": [fy_record(2022, 1000)]},
        "NetCashProvidedByUsedInOperatingActivities": {"USD": [fy_record(2022, 40)]},
        "CapitalExpenditures": {"USD": [fy_record(2022, -10)]},
    }
    rows = {r.end_date.year: r for r in jobs.financial_ratios(spark, _landed(spark, scratch, tags), as_of=AS_OF).collect()}
    assert rows[2021].net_margin == 0.25 and rows[2021].revenue_growth is None
    assert rows[2022].revenue_growth == 0.5 and rows[2022].free_cash_flow == 30
    assert rows[2022].return_on_assets is None
    assert rows[2023].net_margin is None and rows[2023].revenue_growth == -1


def test_quarters_prefer_the_years_own_figure(spark, scratch):
    records = [
        fy_record(2023, 10, fp="Q1", end="2023-03-31", filed="2023-05-01"),
        fy_record(2023, 8, fp="Q1", end="2022-03-31", filed="2023-05-01"),  # the prior year's, for comparison
        fy_record(2023, 11, fp="Q2", end="2023-06-30", filed="2023-08-01"),
        fy_record(2023, 12, fp="Q3", end="2023-09-30", filed="2023-11-01"),
        fy_record(2023, 50),
        fy_record(2024, 60),
    ]
    rows = jobs.quarterly_revenue_panel(spark, _landed(spark, scratch, {"Revenues": {"USD": records}}), as_of=AS_OF).collect()
    rows = {r.fiscal_year: r for r in rows}
    assert (rows[2023].q1, rows[2023].quarters_sum, rows[2023].remainder) == (10, 33, 17)
    assert rows[2024].fy == 60 and rows[2024].remainder is None


def test_revenue_mix_takes_the_newest_filing_of_a_year(spark):
    old, new = dt.date(2023, 2, 1), dt.date(2024, 2, 1)
    rows = [
        ("1", "segment", old, "a", 1, "Tools", 2022, 1),
        ("1", "segment", new, "b", 1, "Tools", 2022, 30),
        ("1", "segment", new, "b", 2, "Parts", 2022, 10),
        ("1", "segment", new, "b", 3, "  TOTAL revenue", 2022, 40),
        ("1", "segment", old, "a", 1, "Tools", 2021, 5),
        ("1", "geographic", new, "b", 1, "Europe", 2022, -5),
    ]
    schema = "cik string, kind string, filing_date date, filing_url string, row_pos int, name string, year int, value int"
    table = spark.createDataFrame(rows, schema).withColumn("value", breakdowns.F.col("value").cast("decimal(28,6)"))
    got = {(r.kind, r.year, r.name): r.share for r in breakdowns.revenue_mix(table).collect()}
    assert got == {
        ("segment", 2022, "Tools"): 0.75,
        ("segment", 2022, "Parts"): 0.25,
        ("segment", 2021, "Tools"): 1.0,
        ("geographic", 2022, "Europe"): None,
    }


def test_directory_keeps_the_order_of_its_file(spark, tmp_path):
    members = {"9": {"cik_str": 12345678901, "ticker": "B", "title": ' Q"uote\nAG é'}, "10": {"ticker": "A", "title": "x"}}
    members["2"] = {"cik_str": 7, "ticker": "a ", "title": "y"}
    path = tmp_path / "directory.json"
    path.write_text(json.dumps(members, indent=1, ensure_ascii=False), encoding="utf-8")
    rows = [tuple(r) for r in companies.directory_from_json(spark, str(path)).orderBy("src_pos").collect()]
    assert rows == [(0, ' Q"uote\nAG é', "B", "12345678901"), (1, "x", "A", None), (2, "y", "a ", "0000000007")]


def test_failing_companies_are_not_in_the_index(spark, scratch):
    filing = {"accessionNumber": ["0000001001-25-000001"], "filingDate": ["2025-02-30"], "form": ["10-K"], "primaryDocument": ["a.htm"]}
    bodies = {1001: json.dumps({"filings": {"recent": filing}}), 1002: " ", 1003: json.dumps({"filings": {"recent": {}}})}
    files = [{"file_name": f"CIK{c:010d}.json", "landed_at": ts("2026-03-01T00:00:00"), "body": b} for c, b in bodies.items()]
    base = landed_tables(spark, scratch, submission_docs=files)
    rows = jobs.filing_index_failures(spark, base, as_of=AS_OF).collect()
    assert {(r.cik, r.stage, r.reason) for r in rows} == {
        ("0000001001", "submissions", "invalid_date"),
        ("0000001002", "submissions", "invalid_json"),
    }
    assert all(r.error for r in rows)
