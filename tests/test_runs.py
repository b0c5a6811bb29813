"""Batch ledgers, resume, CSV round trips and incremental refresh."""

import json

from pyspark.sql import functions as F

from ledgerlens.plans import incremental as inc
from ledgerlens.plans import jobs
from ledgerlens.session import as_of_column
from tests.conftest import facts_body, fy_record, landed_tables, ts

AS_OF = "2024-06-30"
SUB = json.dumps(
    {"filings": {"recent": {"form": ["10-K"], "filingDate": ["2024-02-01"], "primaryDocument": ["k.htm"],
                            "accessionNumber": ["0000001001-24-000001"]}}}
)


def _sub(cik, body, at="2026-03-01T00:00:00"):
    return {"file_name": f"CIK{cik:010d}.json", "landed_at": ts(at), "body": body}


def _failure_inputs(spark, base):
    good_facts = facts_body(1, {"Assets": {"USD": [fy_record(2023, 5)]}})
    bad_filed = facts_body(4, {"Assets": {"USD": [fy_record(2023, 5, filed="2024-13-01")]}})
    no_val = json.dumps({"facts": {"us-gaap": {"Assets": {"units": {"USD": [
        {"end": "2023-12-31", "filed": "2024-02-01", "fy": 2023, "fp": "FY"}]}}}}})
    directory = [
        {"entry_no": i, "cik_str": c, "ticker": t, "title": f"Co {t}, \"quoted\""}
        for i, (c, t) in enumerate([(1, "GOOD"), (2, "TRUNC"), (3, "NOFACTS"), (4, "BADDATE"), (5, "NOVAL"),
                                    (6, "SHORT"), (7, "EMPTY"), (None, "NULLCIK"), (8, "GOOD")])
    ]
    short = json.dumps({"filings": {"recent": {"form": ["10-K"], "filingDate": ["2024-02-01"],
                                                 "primaryDocument": [], "accessionNumber": ["a"]}}})
    return landed_tables(
        spark,
        base,
        ticker_directory=directory,
        submission_docs=[_sub(c, SUB) for c in (1, 3, 4, 5, 7)] + [_sub(2, SUB[:30]), _sub(6, short)],
        fact_docs=[
            _sub(1, good_facts), _sub(2, good_facts), _sub(4, bad_filed), _sub(5, no_val), _sub(6, good_facts),
            _sub(7, "{}"),
        ],
    )


def test_incremental_index_equals_full_run(spark, scratch, tmp_path):
    old = json.dumps({"filings": {"recent": {"form": ["10-Q"], "filingDate": ["2024-01-01"],
                                              "primaryDocument": ["q.htm"], "accessionNumber": ["0000001001-24-000000"]}}})
    first = landed_tables(spark, scratch + "a", submission_docs=[_sub(1, old, "2026-03-01T00:00:00")])
    both = landed_tables(
        spark,
        scratch + "b",
        submission_docs=[_sub(1, old, "2026-03-01T00:00:00"), _sub(1, SUB, "2026-04-01T00:00:00"),
                         _sub(2, SUB, "2026-04-01T00:00:00")],
    )
    state = str(tmp_path / "state")
    as_of = as_of_column(spark, AS_OF)
    inc.refresh_filing_index(spark, jobs.Inputs(spark, first).landed.submission_docs, state, as_of, 5)
    # A run that stopped before committing leaves a version without a marker.
    spark.range(1).write.parquet(f"{state}/v-00000002-stopped/table")
    stored = inc.refresh_filing_index(spark, jobs.Inputs(spark, both).landed.submission_docs, state, as_of, 5)
    again = inc.refresh_filing_index(spark, jobs.Inputs(spark, both).landed.submission_docs, state, as_of, 5)
    full = jobs.filing_index(spark, both, as_of=AS_OF)
    cols = [c for c in stored.columns if c != "landed_at"]
    assert sorted(stored.select(cols).collect()) == sorted(full.select(cols).collect())
    assert sorted(again.collect()) == sorted(stored.collect())
    assert stored.count() == 2
