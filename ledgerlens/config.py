"""Constants and defaults shared by the operators.

Values here define the semantics of the job (the tracked XBRL tags, the
table-locating keywords, the tolerances) and are kept together so that a run
can be reproduced and audited.
"""

from __future__ import annotations

import datetime as _dt

# Look-back anchor. A run is reproducible only with a fixed anchor date, so the
# jobs default to the reporting date of the landed snapshot; pass ``as_of`` (or
# set the session conf ``spark.ledgerlens.asOf``) to move it.
DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_YEARS_BACK = 5
AS_OF_CONF = "spark.ledgerlens.asOf"

# Tolerances in percent: balance sheet, cash flow, breakdown reconciliation.
BALANCE_TOLERANCE = 1
CASHFLOW_TOLERANCE = 1
BREAKDOWN_TOLERANCE = 3

# The 12 tracked metrics and their live us-gaap tags, in metric_pos order.
FINANCIAL_METRICS = [
    ("revenue", "Revenues"),
    ("operating_income", "OperatingIncomeLoss"),
    ("net_income", "NetIncomeLoss"),
    ("eps", "EarningsPerShareBasic"),
    ("assets", "Assets"),
    ("liabilities", "Liabilities"),
    ("equity", "Equity"),
    ("ocf", "NetCashProvidedByUsedInOperatingActivities"),
    ("icf", "NetCashProvidedByUsedInInvestingActivities"),
    ("fcf", "NetCashProvidedByUsedInFinancingActivities"),
    ("capex", "CapitalExpenditures"),
    ("cash", "CashAndCashEquivalentsAtCarryingValue"),
]
METRIC_NAMES = [m for m, _ in FINANCIAL_METRICS]

# Alternate tags per metric, in priority order, live tag first. Metrics not
# listed keep only their live tag.
FALLBACK_TAGS = {
    "revenue": [
        "Revenues",
        "SalesRevenueNet",
        "OperatingRevenue",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
    ],
    "operating_income": ["OperatingIncomeLoss", "OperatingProfit"],
    "net_income": [
        "NetIncomeLoss",
        "ProfitLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
    ],
    "eps": [
        "EarningsPerShareBasic",
        "EarningsPerShareBasicAndDiluted",
        "EarningsPerShareDiluted",
    ],
    "equity": ["Equity", "StockholdersEquity"],
    "ocf": [
        "NetCashProvidedByUsedInOperatingActivities",
        "NetCashProvidedByUsedInOperatingActivitiesContinuingOperations",
    ],
    "capex": ["CapitalExpenditures", "PaymentsToAcquirePropertyPlantAndEquipment"],
    "cash": [
        "CashAndCashEquivalentsAtCarryingValue",
        "CashCashEquivalentsRestrictedCashAndRestrictedCashEquivalents",
    ],
}


def metric_tags(fallback: bool = False) -> list[tuple[str, str, int, int]]:
    """(metric, tag, metric_pos, priority) for every tag that feeds a metric."""
    out = []
    for pos, (metric, live) in enumerate(FINANCIAL_METRICS):
        tags = FALLBACK_TAGS.get(metric, [live]) if fallback else [live]
        for prio, tag in enumerate(tags):
            out.append((metric, tag, pos, prio))
    return out


# Forms kept by the filing index, and the annual-report forms.
INDEX_FORMS = ["10-K", "10-K/A", "10-Q", "10-Q/A"]
ANNUAL_FORMS = ["10-K", "10-K/A"]

# Metrics the cash-flow checks need, in report order.
REQUIRED_CODED = ["ocf", "icf", "fcf", "capex", "cash"]
REQUIRED_DOCUMENTED = ["ocf", "icf", "fcf", "cash"]

# Keywords that locate breakdown tables, in priority order, and the labels used
# when a table is found by its own text instead of a heading.
SEGMENT_KEYWORDS = ["segment information", "operating segments", "reportable segments"]
GEOGRAPHIC_KEYWORDS = [
    "geographic information",
    "geographic revenue",
    "revenue by geographic",
    "revenue by region",
]
BREAKDOWN_KINDS = [
    ("segment", SEGMENT_KEYWORDS, "segment_table"),
    ("geographic", GEOGRAPHIC_KEYWORDS, "geographic_table"),
]

# Public address prefixes of the landed documents.
ARCHIVES_PREFIX = "https://www.sec.gov/Archives/edgar/data/"
SUBMISSIONS_PREFIX = "https://data.sec.gov/submissions/CIK"
FACTS_PREFIX = "https://data.sec.gov/api/xbrl/companyfacts/CIK"

AMOUNT = "decimal(28,6)"
SUM_AMOUNT = "decimal(38,6)"
