"""Streaming maintenance ends equal to the batch jobs over the same tables."""

import json
import os

from ledgerlens.plans import incremental as inc
from ledgerlens.plans import jobs
from ledgerlens.session import as_of_column
from ledgerlens.sources.landed import Landed
from ledgerlens.streaming import streams
from tests.conftest import landed_tables, ts


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streams_equal_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    idx = jobs.filing_index(spark, base)
    s_idx = streams.filing_index_stream(spark, base, state_dir=str(tmp_path / "idx"))
    assert _rows(s_idx, idx.columns) == _rows(idx, idx.columns)

    rep = jobs.financial_quality_report(spark, base)
    s_rep = streams.financial_quality_stream(spark, base, state_dir=str(tmp_path / "rep"))
    assert _rows(s_rep, rep.columns) == _rows(rep, rep.columns)

    bd = jobs.segment_geo_breakdowns(spark, base)
    s_bd = streams.breakdown_stream(spark, base, state_dir=str(tmp_path / "bd"))
    assert _rows(s_bd, bd.columns) == _rows(bd, bd.columns)

    # A restart over the same landings changes nothing.
    again = streams.filing_index_stream(spark, base, state_dir=str(tmp_path / "idx"))
    assert _rows(again, idx.columns) == _rows(idx, idx.columns)


def _table(value):
    """A made-up annual report with one segment table."""
    return (
        "<div><h2>Segment Information</h2><table><tr><th></th><th>2023</th></tr>"
        f"<tr><td>Devices</td><td>{value}</td></tr></table></div>"
    )


def _submissions(company, reports):
    recent = {
        "form": ["10-K"] * reports,
        "filingDate": ["2024-02-01"] * reports,
        "primaryDocument": [f"d{i}.htm" for i in range(reports)],
        "accessionNumber": [f"0000001001-24-{i:06d}" for i in range(reports)],
    }
    return json.dumps({"filings": {"recent": recent}}), f"CIK{company:010d}.json"


def test_breakdowns_follow_landings_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inc, "MERGE_AFTER", 3)

    def doc(company, i, at, html):
        return {"doc_path": f"{company}/0000001001240000{i:02d}/d{i}.htm", "landed_at": ts(at), "content_type": "text/html", "html": html}

    def sub(company, at, reports):
        body, name = _submissions(company, reports)
        return {"file_name": name, "landed_at": ts(at), "body": body}

    batches = [
        # Documents before their filings are indexed, and another company's.
        ([sub(7, "2026-03-01", 1)], [doc(7, 0, "2026-03-01", _table(70)), doc(1, 0, "2026-03-02", _table(10))]),
        ([sub(1, "2026-03-03", 3)], []),
        # An older landing that comes late, an exact repeat, and a document without html.
        ([sub(1, "2026-03-01", 1)], [doc(1, 0, "2026-03-01", _table(9)), doc(1, 0, "2026-03-02", _table(10)), doc(1, 1, "2026-03-04", None)]),
        # A newer landing replaces the rows.
        ([], [doc(1, 0, "2026-03-05", _table(11)), doc(1, 1, "2026-03-05", _table(12))]),
        # A filing is no longer listed.
        ([sub(1, "2026-03-06", 1)], []),
    ]
    state = str(tmp_path / "state")
    subs, docs = [], []
    for n, (new_subs, new_docs) in enumerate(batches):
        subs, docs = subs + new_subs, docs + new_docs
        batch = Landed(spark, landed_tables(spark, str(tmp_path / f"batch{n}"), submission_docs=new_subs, filing_docs=new_docs))
        stored = inc.refresh_breakdowns(spark, batch.submission_docs, batch.filing_docs, state, as_of_column(spark), 5)
        whole = landed_tables(spark, str(tmp_path / f"whole{n}"), submission_docs=subs, filing_docs=docs)
        expected = jobs.segment_geo_breakdowns(spark, whole)
        assert _rows(stored, expected.columns) == _rows(expected, expected.columns), n
        missing = inc.read_stored(spark, state, "missing").withColumnRenamed("filing_url", "url").fillna("", ["error"])
        expected = jobs.missing_reports(spark, whole).fillna("", ["error"])
        assert _rows(missing, expected.columns) == _rows(expected, expected.columns), n
        if n == 3:  # only what changed was written: two filings of one company
            newest = max(d for d in os.listdir(state) if not d.endswith("-full"))
            written = spark.read.parquet(f"{state}/{newest}/breakdowns")
            assert sorted(r.value for r in written.collect()) == [11, 12]
    assert [(r.cik, int(r.value)) for r in stored.orderBy("value").collect()] == [("0000000001", 11), ("0000000007", 70)]
    assert any(d.endswith("-full") for d in os.listdir(state))
