"""Scalar building blocks shared by the operators.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_cik(c: Column | str) -> Column:
    """CIK as decimal text left-padded with zeros to 10 characters.

    Longer values are kept whole (a plain ``lpad`` would truncate them), and a
    null stays null.
    """
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(10)), "0")


def unpad_cik(c: Column | str) -> Column:
    """CIK without leading zeros, as the archive paths spell it."""
    return _col(c).try_cast("bigint").cast("string")


def cik_from_file_name(c: Column | str) -> Column:
    """The 10 CIK digits of a ``CIK##########.json`` file name, else null."""
    digits = F.regexp_extract(_col(c), r"^CIK([0-9]{10})\.json$", 1)
    return F.when(digits != "", digits)


def filing_url(cik: Column, accession: Column, document: Column) -> Column:
    """Archive URL of a filing's primary document."""
    return F.concat(
        F.lit(config.ARCHIVES_PREFIX),
        unpad_cik(cik),
        F.lit("/"),
        F.replace(accession, F.lit("-"), F.lit("")),
        F.lit("/"),
        document,
    )


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-M-d`` text to DATE; unpadded month and day are accepted and
    anything invalid (slashes, day 31 of a short month, month 13) is null."""
    return F.try_to_date(_col(c), "yyyy-M-d")


def is_year_cell(c: Column | str) -> Column:
    """A table cell that is exactly four ASCII digits."""
    return _col(c).rlike("^[0-9]{4}$")


def parse_amount(c: Column | str) -> Column:
    """Accounting amount from a table cell.

    Delete ``$ , ( )``, read the first run of ASCII digits and dots as a
    decimal number, and negate it if the cell had ``(`` or the cleaned text
    starts with ``-``. No run, or a run that is not a number, gives null.
    """
    text = _col(c)
    cleaned = F.regexp_replace(text, r"[$,()]", "")
    run = F.regexp_extract(cleaned, r"[0-9.]+", 0)
    number = F.when(run.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), run.try_cast(config.AMOUNT))
    negative = F.contains(text, F.lit("(")) | F.startswith(cleaned, F.lit("-"))
    return F.when(negative, -number).otherwise(number).cast(config.AMOUNT)


def format_money(c: Column | str) -> Column:
    """Whole amount with comma thousands separators, e.g. ``-1,234``."""
    return F.format_number(_col(c), 0)


def format_pct(c: Column | str) -> Column:
    """Percentage with two decimals and no grouping, ties to even."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.00"))


def quoted_list(c: Column | str) -> Column:
    """``['a', 'b']`` rendering of an array of strings."""
    return F.concat(
        F.lit("["),
        F.array_join(F.transform(_col(c), lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", "),
        F.lit("]"),
    )
