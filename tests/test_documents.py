"""What counts as a readable document, and how its values are read."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import facts as fa
from ledgerlens.operators.breakdowns import breakdown_sums
from ledgerlens.sources import documents
from tests.conftest import facts_body, fy_record, landed_tables, ts

AT = ts("2026-05-01T00:00:00")


def docs(spark, *bodies):
    rows = [(f"CIK{i:010d}.json", AT, body) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")


def test_only_a_whole_json_object_is_a_submissions_file(spark):
    good = '{"filings": {"recent": {"form": ["10-K", "4"]}}}'
    rows = documents.scan_submissions(docs(spark, good, "", "  ", good + " x", good + good, "null", "[1]", "{}")).orderBy("cik").collect()
    assert [r.n_forms for r in rows] == [2, None, None, None, None, None, None, 0]
    assert [r.error is None for r in rows] == [True, False, False, False, False, False, False, True]


def test_us_gaap_that_is_a_list_is_no_object(spark):
    (row,) = documents.scan_company_facts(docs(spark, '{"facts": {"us-gaap": [1]}}')).collect()
    assert (row.has_us_gaap, row.error) == (False, None)


def table(spark, body, fallback=False):
    as_of = F.lit("2026-06-30").cast("date")
    rows, status = fa.financial_facts_with_status(docs(spark, body), as_of, 5, fallback)
    return rows.collect(), status.select("reason").collect()[0].reason


def test_odd_values_outside_the_tracked_tags_do_no_harm(spark):
    odd = {"USD": [fy_record(2024, "text"), fy_record(2024, 10**40)]}
    rows, reason = table(spark, facts_body(1, {"Unknown": odd, "Assets": {"USD": [fy_record(2024, 5) | {"fy": "2024"}, fy_record(2023, 4) | {"fy": 2023.0}]}}))
    assert reason is None and sorted((r.fiscal_year, int(r.value)) for r in rows) == [(2023, 4), (2024, 5)]


def test_alternate_tags_are_judged_like_live_ones(spark):
    good = {"Revenues": {"USD": [fy_record(2024, 5)]}}
    assert table(spark, facts_body(1, good | {"SalesRevenueNet": {"USD": [fy_record(2024, 7, filed="2025-13-01")]}}), True)[1] == "invalid_date"
    assert table(spark, facts_body(1, good | {"SalesRevenueNet": {"USD": [fy_record(2024, None)]}}), True)[1] == "missing_value"
    assert table(spark, facts_body(1, good | {"SalesRevenueNet": {"USD": [fy_record(2024, None)]}}))[1] is None


def test_best_tag_wins_per_year_and_null_years_are_a_group(spark):
    tags = {
        "Revenues": {"USD": [fy_record(2024, 5)]},
        "SalesRevenueNet": {"USD": [fy_record(2024, 6), fy_record(2023, 7), fy_record(2022, 8) | {"fy": None}]},
    }
    rows = fa.fallback_facts(docs(spark, facts_body(1, tags)), F.lit("2026-06-30").cast("date"), 5).collect()
    assert {(r.fiscal_year, int(r.value), r.priority) for r in rows} == {(2024, 5, 0), (2023, 7, 1), (None, 8, 1)}


def test_amounts_can_be_scaled_down(spark):
    rows = [("1", "segment", dt.date(2025, 2, 1), 2024, "A", 1500)]
    frame = spark.createDataFrame(rows, "cik string, kind string, filing_date date, year int, name string, value long")
    frame = frame.withColumn("value", F.col("value").cast("decimal(28,6)"))
    assert float(breakdown_sums(frame, amount_scale=0.001).collect()[0].breakdown_total) == 1.5


def landed(spark, base):
    entries = [{"entry_no": i, "cik_str": i, "ticker": f"T{i}", "title": f"Company {i}"} for i in (1, 2, 3)]
    submissions = [{"file_name": f"CIK{i:010d}.json", "landed_at": AT, "body": '{"filings": {"recent": {}}}'} for i in (1, 2, 3)]
    facts = [{"file_name": f"CIK{i:010d}.json", "landed_at": AT, "body": "{}" if i == 3 else facts_body(i, {"Assets": {"USD": [fy_record(2024, i)]}})} for i in (1, 2, 3)]
    asked = [{"request_id": 1, "ticker": "T2", "requested_at": AT}]
    return landed_tables(spark, base, ticker_directory=entries, submission_docs=submissions, fact_docs=facts, ticker_requests=asked)


def test_odd_tags_and_units_leave_the_other_facts(spark):
    """The odd tags are made up: no published file is known to have them."""
    good = facts_body(1, {"Assets": {"shares": [fy_record(2020, 1)], "USD": [fy_record(2024, 5)]}, "Cash": {"USD": []}})
    for odd in ("[1, 2]", "7", '"text"', "null", '{"units": [3]}', '{"units": {"EUR": 4, "USD": {"a": 1}}}', '{"label": "none"}'):
        for tag in ("Unknown", "Revenues"):
            body = good.replace('"us-gaap": {', f'"us-gaap": {{"{tag}": {odd}, ')
            rows, reason = table(spark, body)
            assert reason is None and [(r.metric, r.unit, int(r.value)) for r in rows] == [("assets", "USD", 5)], (tag, odd)
            (row,) = documents.scan_company_facts(docs(spark, body)).collect()
            assert (row.has_us_gaap, row.n_tags, row.n_tracked, row.n_records) == (True, 3, 1 + (tag == "Revenues"), 2), (tag, odd)


def test_first_unit_in_document_order_without_dollars(spark):
    units = {"zloty": [fy_record(2024, 5)], "EUR": [fy_record(2024, 6)]}
    rows, _ = table(spark, facts_body(1, {"Revenues": units}))
    assert [(r.unit, int(r.value)) for r in rows] == [("zloty", 5)]


def test_single_quotes_are_no_json(spark):
    bodies = "{'facts': {}}", "{'filings': {}}"
    assert all(r.error for r in documents.scan_company_facts(docs(spark, *bodies)).collect())
    assert all(r.error for r in documents.scan_submissions(docs(spark, *bodies)).collect())
