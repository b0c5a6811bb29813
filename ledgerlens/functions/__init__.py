"""Scalar column functions (``Column -> Column``), all JVM-side."""

from ledgerlens.functions.columns import (
    cik_from_file_name,
    filing_url,
    format_money,
    format_pct,
    is_year_cell,
    pad_cik,
    parse_amount,
    parse_iso_date,
    quoted_list,
    unpad_cik,
)
