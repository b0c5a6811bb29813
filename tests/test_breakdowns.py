"""Locating and parsing breakdown tables, and revenue reconciliation."""

import json

from ledgerlens.plans import jobs
from ledgerlens.sources.html_tables import Document, locate_document
from tests.conftest import facts_body, fy_record, landed_tables, ts

SEG = ["segment information", "operating segments", "reportable segments"]

FIXTURE_HTML = """<div><h2>Segment Information</h2><table>
<tr><td>(in millions)</td></tr>
<tr><th></th><th>2023</th><th>2022</th></tr>
<tr><td>Devices</td><td>$1,200</td><td>1,000</td></tr>
<tr><td>Services</td><td>(200)</td><td>&mdash;</td></tr>
<tr><td>X</td><td>5</td><td>5</td></tr>
<tr><td>Short</td><td>9</td></tr>
</table></div>"""


def _locate(html, keywords=SEG, label="segment_table"):
    return Document(html).locate(keywords, label)


def test_locator_cases():
    assert _locate("<div><p><b>Segment Information</b></p><table><tr><td>a</td></tr></table></div>") == (0, "segment information")
    assert _locate("<div><p>Note 5 <b>Segment Information</b></p><table><tr><td>a</td></tr></table></div>") == (None, None)
    assert _locate("<table><tr><td>x</td></tr></table><table><tr><td>Operating Segments</td></tr></table>") == (1, "segment_table")
    html = (
        "<div><h3>Reportable segments</h3><table><tr><td>r</td></tr></table></div>"
        "<div><h3>Segment information</h3><table><tr><td>s</td></tr></table></div>"
    )
    assert _locate(html) == (1, "segment information")
    html = "<div><table><tr><td>unrelated</td></tr></table><h2>Segment Information</h2><table></table></div>"
    assert _locate(html) == (0, "segment information")
    # Unclosed elements end at the document's end; stray end tags are ignored.
    assert _locate("</span><div><h2>Segment Information</h2></b><table><tr><td>a") == (0, "segment information")


def test_cell_text_and_grid():
    doc = Document("<table><tr><th>&nbsp;2023</th><td>Net <b>sales</b></td></tr></table>")
    assert doc.grid(0) == [["2023", "Netsales"]]


def test_locate_document_per_kind():
    out = {k: (loc, sec) for k, loc, sec, _, _, _ in locate_document(FIXTURE_HTML)}
    assert out == {"segment": (True, "segment information"), "geographic": (False, None)}


def _docs(spark, base, html_by_doc, revenue=None, extra_html=None):
    accs = list(html_by_doc)
    recent = {
        "form": ["10-K"] * len(accs),
        "filingDate": ["2024-02-01"] * len(accs),
        "primaryDocument": [f"d{i}.htm" for i in range(len(accs))],
        "accessionNumber": [f"0000001001-24-{i:06d}" for i in range(len(accs))],
    }
    docs = [
        {"doc_path": f"1001/00000010012400{i:04d}/d{i}.htm", "landed_at": ts("2026-03-01T00:00:00"),
         "content_type": "text/html", "html": html_by_doc[a]}
        for i, a in enumerate(accs)
    ]
    tags = {}
    if revenue is not None:
        tags["Revenues"] = {"USD": [fy_record(y, v) for y, v in revenue.items()]}
    return landed_tables(
        spark,
        base,
        submission_docs=[{"file_name": "CIK0000001001.json", "landed_at": ts("2026-03-01T00:00:00"),
                          "body": json.dumps({"filings": {"recent": recent}})}],
        filing_docs=docs + (extra_html or []),
        fact_docs=[{"file_name": "CIK0000001001.json", "landed_at": ts("2026-03-01T00:00:00"),
                    "body": facts_body(1001, tags)}],
    )


def test_breakdown_rows_from_fixture(spark, scratch):
    base = _docs(spark, scratch, {"a": FIXTURE_HTML})
    rows = jobs.segment_geo_breakdowns(spark, base, as_of="2024-06-30").collect()
    got = sorted((r.name, r.year, int(r.value), r.row_pos, r.source_section) for r in rows)
    assert got == [
        ("Devices", 2022, 1000, 2, "segment information"),
        ("Devices", 2023, 1200, 2, "segment information"),
        ("Services", 2023, -200, 3, "segment information"),
    ]
    missing = jobs.missing_reports(spark, base, as_of="2024-06-30").collect()
    assert [(m.type, m.error) for m in missing] == [("geographic", None)]


def _table(kind_heading, rows, years=(2023,)):
    head = "".join(f"<th>{y}</th>" for y in years)
    body = "".join(f"<tr><td>{n}</td>" + "".join(f"<td>{v}</td>" for v in vals) + "</tr>" for n, vals in rows)
    return f"<div><h2>{kind_heading}</h2><table><tr><th></th>{head}</tr>{body}</table></div>"


def test_reconciliation_cases(spark, scratch):
    seg = _table("Segment Information", [("Alpha", [600]), ("Beta", [370])])
    geo = _table("Geographic Information", [("Americas", [600]), ("Europe", [360])])
    base = _docs(spark, scratch, {"a": seg + geo}, revenue={2023: 1000})
    val = {r.kind: r for r in jobs.breakdown_validation(spark, base, as_of="2024-06-30").collect()}
    assert val["segment"].status == "passed" and val["segment"].bucket == "segment_checks"
    assert val["segment"].message == "FY2023: Segment validation passed (3.00% diff)"
    assert val["geographic"].status == "failed" and val["geographic"].bucket == "warnings"
    assert val["geographic"].message == "FY2023: Geographic sum differs from total revenue by 4.00%"


def test_reconciliation_options(spark, scratch):
    seg = _table("Segment Information", [("Alpha", ["600"]), ("Beta", ["400"]), ("Total", ["1,000"])])
    geo = _table("Geographic Information", [("Americas", ["0.6"]), ("Europe", ["0.4"])])
    base = _docs(spark, scratch, {"a": seg + geo}, revenue={2023: 1000})
    plain = {r.kind: r for r in jobs.breakdown_validation(spark, base, as_of="2024-06-30").collect()}
    assert plain["segment"].diff_pct == 100.0 and plain["geographic"].diff_pct == 99.9
    dropped = {r.kind: r.status for r in jobs.breakdown_validation_drop_totals(spark, base, as_of="2024-06-30").collect()}
    assert dropped["segment"] == "passed"
    scaled = {r.kind: r.status for r in jobs.breakdown_validation_scaled(spark, base, as_of="2024-06-30", amount_scale=1000).collect()}
    assert scaled["geographic"] == "passed"
    causes = {r.kind: r.cause for r in jobs.reconciliation_failure_causes(spark, base, as_of="2024-06-30").collect()}
    assert causes == {"segment": "total_row", "geographic": "scale"}


def test_uncovered_year_and_missing_document(spark, scratch):
    t1 = _table("Segment Information", [("Alpha", [600]), ("Beta", [400])], years=(2023,))
    t2 = _table("Segment Information", [("Alpha", [500]), ("Beta", [500])], years=(2022,))
    base = _docs(spark, scratch, {"a": t1, "b": t2, "c": None}, revenue={2022: 1000, 2023: 1000})
    sums = jobs.breakdown_sums(spark, base, as_of="2024-06-30").collect()
    assert sorted((r.year, int(r.breakdown_total), r.n_rows) for r in sums) == [(2022, 1000, 2), (2023, 1000, 2)]
    covered = jobs.breakdown_validation_covered_years(spark, base, as_of="2024-06-30").collect()
    assert len(covered) == 2
    missing = jobs.missing_reports(spark, base, as_of="2024-06-30").collect()
    assert sorted(m.type for m in missing) == ["error", "geographic", "geographic"]


def test_a_comment_is_no_text():
    table = "<table><tr><td>a</td></tr></table>"
    assert _locate(f"<div><p><!--segment information--></p>{table}</div>") == (None, None)
    assert _locate(f"<div><p>Segment information<!-- x --></p>{table}</div>") == (None, None)


def test_broken_markup_is_read_in_one_pass():
    import time

    start = time.monotonic()
    assert _locate("<div><h2>Segment Information</h2>" + "</b>" * 80_000 + "<table><tr><td>a") == (0, "segment information")
    assert _locate("<table><tr><td>" * 5_000 + "operating segments") == (0, "segment_table")
    assert time.monotonic() - start < 5  # it takes well under a second; a search of all open tags takes minutes
    for odd in ("<![foo[bar]]>", "<![if x]>", "<![CDATA[x]]>", "<!doctype x>", "<!>", "<![", "<?x"):
        html = f"<p>a{odd}</p><p>Segment Information</p><table><tr><td>1</td></tr></table>"
        assert locate_document(html)[0][1], odd


def test_rows_of_nested_tables_belong_to_both():
    doc = Document("<table><tr><td>a<table><tr><td> b </td><th>c</th></tr></table></td></tr></table>")
    assert doc.grid(0) == [["abc", "b", "c"], ["b", "c"]] and doc.grid(1) == [["b", "c"]]


def test_causes_start_from_stored_breakdown_rows(spark, scratch):
    """The located tables are taken apart once, not again for each sum."""
    causes = jobs.reconciliation_failure_causes(spark, landed_tables(spark, scratch))
    assert causes.count() == 0
    read = {url.split("/")[-2] for url in causes.inputFiles()}
    assert "breakdowns" in read and "located_tables" not in read
