"""ledgerlens: a Spark-native analytics engine for public-company filings.

It reads company directories, submissions (filing history) JSON, XBRL
company-facts JSON and annual-report HTML that are already landed in storage,
and builds a filing index, a tidy table of financial metrics, segment and
geographic revenue breakdowns, and balance-sheet, cash-flow and revenue
reconciliation checks for all companies at once. Every operator is a
``DataFrame -> DataFrame`` function; bad inputs become rows, never job failures.
"""

__version__ = "0.1.0"
