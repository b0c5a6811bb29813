"""Stated results for one made-up company: every table's own rule decides a value here."""

import datetime as dt
import json
from glob import glob

import pytest

from ledgerlens.operators import breakdowns as bd
from ledgerlens.operators import facts as fa
from ledgerlens.operators import filings as fi
from ledgerlens.plans import jobs
from tests.conftest import facts_body, fy_record, landed_tables, ts

AT = ts("2026-03-01T00:00:00")
CIK = "0000001001"
ANNUAL = {"2025-02-01": ("0000001001-25-000001", "new.htm"), "2024-02-01": ("0000001001-24-000001", "old.htm")}


def table(years, rows):
    head = "".join(f"<th>{y}</th>" for y in years)
    body = "".join(f"<tr><td>{name}</td>" + "".join(f"<td>{v}</td>" for v in values) + "</tr>" for name, values in rows)
    return f"<div><h2>Segment Information</h2><table><tr><th></th>{head}</tr>{body}</table></div>"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    quarters = [f"2025-{m:02d}-15" for m in range(12, 0, -1)]
    filed = [*quarters, *ANNUAL, "2025-12-15"]
    recent = {
        "form": ["10-Q"] * 12 + ["10-K", "10-K", "8-K"],
        "filingDate": filed,
        "accessionNumber": [f"q{i}" for i in range(12)] + [a for a, _ in ANNUAL.values()] + ["x"],
        "primaryDocument": ["q.htm"] * 12 + [d for _, d in ANNUAL.values()] + ["x.htm"],
    }
    tags = {
        "Revenues": {"USD": [fy_record(y, 100 * (y - 2021)) for y in (2022, 2023, 2024)]},
        "Assets": {"USD": [fy_record(2024, 50), fy_record(2024, 51, fp="Q1", form="10-Q"), fy_record(2023, 40) | {"fy": None}]},
        "EarningsPerShareBasic": {"USD/shares": [fy_record(2024, 2)] * 20},
    }
    html = {"new.htm": table((2024, 2023), [("A, Inc", (250, 150)), ("Bolts", (50, "-"))]), "old.htm": table((2023, 2022), [("A, Inc", (190, 100))])}
    return landed_tables(
        spark,
        str(tmp_path_factory.mktemp("values") / "in"),
        ticker_directory=[{"entry_no": 1, "cik_str": 1001, "ticker": "ONE", "title": "One"}, {"entry_no": 2, "cik_str": 7, "ticker": "NO", "title": "None"}],
        submission_docs=[{"file_name": f"CIK{CIK}.json", "landed_at": AT, "body": json.dumps({"filings": {"recent": recent}})}],
        fact_docs=[{"file_name": f"CIK{CIK}.json", "landed_at": AT, "body": facts_body(1001, tags)}],
        filing_docs=[{"doc_path": f"1001/{a.replace('-', '')}/{d}", "landed_at": AT, "content_type": "text/html", "html": html[d]} for a, d in ANNUAL.values()],
    )


@pytest.fixture(scope="module")
def inputs(spark, base):
    return jobs.Inputs(spark, base)


def test_years_of_other_filings_count_as_zero(inputs):
    rows = {(str(r.filing_date), r.year): (int(r.breakdown_total), r.n_rows) for r in bd.breakdown_sums(inputs.breakdown.breakdowns()).collect()}
    assert rows == {
        ("2025-02-01", 2024): (300, 2), ("2025-02-01", 2023): (150, 1), ("2025-02-01", 2022): (0, 0),
        ("2024-02-01", 2024): (0, 0), ("2024-02-01", 2023): (190, 1), ("2024-02-01", 2022): (100, 1),
    }


def test_tolerance_decides_the_verdict(spark, base, inputs):
    failed = lambda tolerance: {(str(r.filing_date), r.year) for r in inputs.validation(tolerance).where("status = 'failed'").collect()}
    zero = {("2025-02-01", 2022), ("2024-02-01", 2024)}
    assert failed(3) == zero | {("2025-02-01", 2023), ("2024-02-01", 2023)}
    assert failed(5) == zero | {("2025-02-01", 2023)} and failed(25) == zero


def test_wide_rows_hold_only_their_years(inputs):
    rows = {(r.filing_url.split("/")[-1], r.row_pos, r.name): {k: int(v) for k, v in r.years.items()} for r in inputs.breakdown.wide().collect()}
    assert rows == {
        ("new.htm", 1, "A, Inc"): {"year_2024": 250, "year_2023": 150},
        ("new.htm", 2, "Bolts"): {"year_2024": 50},
        ("old.htm", 1, "A, Inc"): {"year_2023": 190, "year_2022": 100},
    }


def test_latest_filings_are_the_newest_ten(inputs):
    rows = sorted(fi.latest_filings(inputs.index).collect(), key=lambda r: r["rank"])
    assert [(r["rank"], str(r.filing_date)) for r in rows] == [(i + 1, f"2025-{12 - i:02d}-15") for i in range(10)]


def test_latest_facts_follow_the_standard_order(inputs):
    rows = sorted(fa.latest_facts(inputs.facts).collect(), key=lambda r: r["rank"])
    head = [(r.metric, r.fiscal_year, r.fiscal_period, r.src_pos) for r in rows]
    assert head == [("assets", 2024, "Q1", 1), ("revenue", 2024, "FY", 2)] + [("eps", 2024, "FY", i) for i in range(18)]


def test_fiscal_year_comes_from_facts_that_cite_the_filing(inputs):
    rows = {r.accession_number: r.fiscal_year for r in fi.filing_fiscal_year(inputs.index, inputs.facts).collect()}
    assert len(rows) == 14 and {k: v for k, v in rows.items() if v} == {"0000001001-25-000001": 2024, "0000001001-24-000001": 2023}


def test_coverage_counts_annual_facts(inputs):
    (row,) = fa.fact_coverage(inputs.facts).collect()
    assert tuple(row) == (CIK, [2022, 2023, 2024], ["revenue", "eps", "assets"], 25, 1, 2022, 2024)


def test_dollar_facts_leave_out_values_per_share(inputs):
    assert {(r.metric, r.unit) for r in fa.usd_only(inputs.facts).collect()} == {("revenue", "USD"), ("assets", "USD")}


def test_manifest_names_the_published_addresses(spark, base):
    rows = sorted(jobs.landing_manifest(spark, base).collect())
    assert tuple(rows[0]) == (
        1, "ONE", CIK, f"https://data.sec.gov/submissions/CIK{CIK}.json", f"https://data.sec.gov/api/xbrl/companyfacts/CIK{CIK}.json", f"ONE_{CIK}", True, True,
    )
    assert tuple(rows[1])[-2:] == (False, False)


def test_documents_are_addressed_by_their_path(spark, scratch):
    paths = {"12/000000001226000001/a/b.htm": "<p>", "12/34/c.htm": None, "odd": ""}
    base = landed_tables(spark, scratch, filing_docs=[{"doc_path": p, "landed_at": AT, "html": h} for p, h in paths.items()])
    rows = {tuple(r)[1:4] + tuple(r)[5:] for r in jobs.scan_filing_documents(spark, base).collect()}
    assert rows == {("0000000012", "0000000012-26-000001", "a/b.htm", "<p>", 3), ("0000000012", None, "c.htm", None, None), (None, None, None, "", 0)}


def test_tables_are_written_in_their_order(spark, base, tmp_path):
    jobs.feed_tables(spark, base, str(tmp_path))
    rows = [r for path in sorted(glob(f"{tmp_path}/filing_index/*.parquet")) for r in spark.read.parquet(path).collect()]
    dates = [r.filing_date for r in rows]
    assert len(dates) == 14 and dates == sorted(dates, reverse=True) and dates[-1] == dt.date(2024, 2, 1)
    rows = [r for path in sorted(glob(f"{tmp_path}/financial_facts/*.parquet")) for r in spark.read.parquet(path).collect()]
    assert [(r.metric, r.src_pos) for r in rows][:4] == [("assets", 1), ("revenue", 2), ("eps", 0), ("eps", 1)]
    assert rows[-1].fiscal_year is None


def test_look_back_window_is_a_parameter(spark, base):
    assert jobs.latest_filings(spark, base, as_of="2026-01-31", years_back=1).where("form = '10-K'").count() == 0
    assert jobs.filing_fiscal_year(spark, base, as_of="2026-01-31", years_back=1).count() == 12


def test_bucketed_facts_are_not_shuffled_by_company_again(spark, base, inputs):
    spark.conf.set(jobs.BUCKETS_CONF, "4")
    try:
        i = jobs.Inputs(spark, base)
        picks = fa.value_per_year(i.facts, "first")
        assert "Bucketed: true" in picks._jdf.queryExecution().toString() and "Exchange" not in picks._jdf.queryExecution().toString()
        assert sorted(picks.collect()) == sorted(fa.value_per_year(inputs.facts, "first").collect())
    finally:
        spark.conf.unset(jobs.BUCKETS_CONF)
