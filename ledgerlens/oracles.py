"""DuckDB SQL that states the expected result of some jobs independently of
Spark (used by the test suite). Each statement reads the landed tables as
views named after them and lives beside the code of the job it checks."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SQL_FILES = {
    "companies": "operators/companies_table.sql",
    "resolve_tickers": "operators/resolved_tickers.sql",
    "unknown_tickers": "operators/unmatched_tickers.sql",
    "landing_manifest": "operators/landing_manifest.sql",
    "current_landings": "sources/landing_counts.sql",
    "filing_index": "operators/filing_index.sql",
    "financial_facts": "operators/financial_facts.sql",
}


# Statements that read the financial table as a view named ``financial``.
ON_FINANCIAL = {
    "balance_sheet_check": "operators/balance_check.sql",
    "financial_ratios": "operators/statement_ratios.sql",
    "point_in_time_fundamentals": "operators/known_fundamentals.sql",
    "quarterly_revenue_panel": "operators/quarterly_revenue.sql",
}
# Statements over the financial view that hold several tables, told apart by
# a leading column: (file, column, value) per job.
PICKED = {
    "first_value_per_year": ("operators/value_picks.sql", "pick", "first"),
    "latest_filed_value_per_year": ("operators/value_picks.sql", "pick", "latest_filed"),
}


def all_sql() -> dict[str, str]:
    out = {name: (_HERE / rel).read_text() for name, rel in SQL_FILES.items()}
    facts = out["financial_facts"]
    for name, rel in ON_FINANCIAL.items():
        body = (_HERE / rel).read_text()
        out[name] = f"WITH financial AS (\n{facts}\n)\nSELECT * FROM (\n{body}\n)"
    for name, (rel, col, value) in PICKED.items():
        body = (_HERE / rel).read_text()
        out[name] = (
            f"WITH financial AS (\n{facts}\n)\n"
            f"SELECT * EXCLUDE ({col}) FROM (\n{body}\n) WHERE {col} = '{value}'"
        )
    out["unbalanced_balance_sheets"] = (
        "SELECT * EXCLUDE (status, message) FROM (\n" + out["balance_sheet_check"] + "\n) WHERE status = 'failed'"
    )
    return out
