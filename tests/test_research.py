"""Research datasets against plain Python over the same facts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import research, statements
from ledgerlens.plans import jobs

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return jobs.Inputs(spark, f"{data_root}/odd").facts


@pytest.fixture(scope="module")
def annual(facts):
    return [r for r in facts.collect() if r.fiscal_period == "FY"]


def divided(a, b):
    """Two (value, unit) pairs as a ratio."""
    return float(a[0]) / float(b[0]) if a and b and a[1] == b[1] and b[0] > 0 else None


def minus(a, b):
    return (a[0] - b[0], a[1]) if a and b and a[1] == b[1] else None


def latest(rows, day=dt.date.max):
    """Per metric, the latest value on file on a day."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.filed_date, -r.src_pos)):
        if r.filed_date <= day:
            found[r.metric] = r.value, r.unit
    return found


def near(a, b):
    return a is b is None or a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_versions_equal_a_walk_through_the_filings(facts, annual):
    figures = defaultdict(dict)
    for r in sorted(annual, key=lambda r: -r.src_pos):
        figures[r.cik, r.metric, r.end_date][r.filed_date] = r
    expected = set()
    for key, days in figures.items():
        versions = []
        for day, r in sorted(days.items()):
            if versions and (versions[-1][0].value, versions[-1][0].unit) == (r.value, r.unit):
                versions[-1][1] += 1
            else:
                versions.append([r, 0])
        for n, (r, confirmations) in enumerate(versions):
            until = versions[n + 1][0].filed_date if n + 1 < len(versions) else None
            expected.add((*key, n + 1, r.value, r.unit, r.form, r.accession_number, r.filed_date, until, confirmations))
    rows = [tuple(r) for r in research.fact_versions(facts).collect()]
    assert len(rows) == len(expected) and set(rows) == expected and any(r[3] > 1 for r in rows)


def test_valuation_equals_the_formula(facts, annual):
    ends = defaultdict(list)
    for r in annual:
        ends[r.cik, r.end_date].append(r)
    years = defaultdict(dict)
    for (cik, end), rows in ends.items():
        m = latest(rows)
        if "revenue" in m and m["revenue"][0] > 0:
            years[cik][end] = m
    expected = {}
    for cik, of in years.items():
        a, b = min(of), max(of)
        ocf, capex = of[b].get("ocf"), of[b].get("capex")
        if (b - a).days < 350 or not ocf or not capex or len({ocf[1], capex[1], of[a]["revenue"][1], of[b]["revenue"][1]}) > 1:
            continue
        growth = (float(of[b]["revenue"][0]) / float(of[a]["revenue"][0])) ** (365.25 / (b - a).days) - 1
        flow = [float(ocf[0] - abs(capex[0])) * (1 + growth) ** t for t in range(6)]
        for d in (8, 9, 10, 11, 12):
            for g in (1, 2, 3):
                x, y = d / 100, g / 100
                expected[cik, d, g] = sum(flow[t] / (1 + x) ** t for t in range(1, 6)) + flow[5] * (1 + y) / ((x - y) * (1 + x) ** 5)
    rows = {(r.cik, round(r.discount_rate * 100), round(r.terminal_growth * 100)): r.enterprise_value for r in research.dcf_sensitivity(facts).collect()}
    assert rows.keys() == expected.keys() and expected and all(near(rows[k], v) for k, v in expected.items())


def test_ranks_equal_counting(spark, facts):
    as_of = F.lit(AS_OF)
    known = {(r.cik, r.month_end): r for r in statements.known_at_month_ends(facts, as_of).collect()}
    groups = defaultdict(dict)
    for (cik, month), r in known.items():
        if (month - r.period_end).days > 548:
            continue
        m = {k: (r[k].value, r[k].unit) if r[k] else None for k in ("net_income", "assets", "operating_income", "revenue", "ocf", "liabilities", "capex", "cash")}
        capex = m["capex"] and (abs(m["capex"][0]), m["capex"][1])
        values = {
            "return_on_assets": divided(m["net_income"], m["assets"]), "operating_margin": divided(m["operating_income"], m["revenue"]),
            "accruals": divided(minus(m["net_income"], m["ocf"]), m["assets"]), "leverage": divided(m["liabilities"], m["assets"]),
            "investment": divided(capex, m["assets"]), "cash_share": divided(m["cash"], m["assets"]),
        }
        for factor, value in values.items():
            if value is not None:
                groups[month, factor][cik] = round(value, 9)
    rows = {(r.month_end, r.factor, r.cik): r for r in research.factor_ranks(facts, as_of).collect()}
    assert len(rows) == sum(map(len, groups.values())) > 0
    for (month, factor, cik), r in rows.items():
        group = groups[month, factor]
        share = sum(v <= group[cik] for v in group.values()) / len(group)
        assert abs(r.value - group[cik]) < 2e-9 and r.percentile == share
        assert r.quintile == min(q for q in range(1, 6) if q / 5 >= share)


def test_training_rows_know_only_what_was_filed(facts, annual):
    ends = defaultdict(lambda: defaultdict(list))
    for r in annual:
        ends[r.cik][r.end_date].append(r)
    expected = {}
    for cik, of in ends.items():
        seen = {end: min(r.filed_date for r in rows) for end, rows in of.items()}
        kept = [end for end in of if not any(later > end and seen[later] <= seen[end] for later in of)]
        own = {end: latest(of[end], seen[end]) for end in kept}
        for end in kept:
            m, day = own[end], seen[end]
            past = [e for e in of if 350 <= (end - e).days <= 380 and seen[e] <= day]
            before = latest(of[max(past)], day).get("revenue") if past else None
            after = [e for e in kept if 350 <= (e - end).days <= 380]
            label = divided(own[max(after)].get("revenue"), m.get("revenue")) if after else None
            growth = divided(m.get("revenue"), before)
            known_on = seen[max(after)] if after else None
            cut = dt.date(2024, 6, 30)
            split = "unlabelled" if label is None else "train" if known_on <= cut else "test" if day > cut else "purged"
            ratios = divided(m.get("operating_income"), m.get("revenue")), divided(m.get("net_income"), m.get("assets")), divided(m.get("liabilities"), m.get("assets"))
            accruals = divided(minus(m.get("net_income"), m.get("ocf")), m.get("assets"))
            revenue = m["revenue"][0] if "revenue" in m else None
            less = lambda x: None if x is None else x - 1
            expected[cik, end] = (day, revenue, known_on, split), (*ratios, less(growth), accruals, less(label))
    rows = {(r.cik, r.end_date): r for r in research.growth_training_set(facts).collect()}
    assert rows.keys() == expected.keys() and expected
    for key, (exact, close) in expected.items():
        r = rows[key]
        assert (r.observed_on, r.revenue, r.label_known_on, r.split) == exact
        assert all(map(near, (r.operating_margin, r.return_on_assets, r.liabilities_to_assets, r.revenue_growth, r.accruals, r.label), close))
    assert {r.split for r in rows.values()} == {"unlabelled", "train", "test", "purged"}
