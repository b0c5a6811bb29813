from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import format_money, format_pct, pad_cik, parse_amount, parse_iso_date


def _eval(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_amount_cases(spark):
    cases = {
        "$1,234": Decimal("1234"),
        "(56)": Decimal("-56"),
        "(56": Decimal("-56"),
        "-7.5": Decimal("-7.5"),
        "$-5": Decimal("-5"),
        "$ -5": Decimal("5"),
        "−5": Decimal("5"),
        "12.5%": Decimal("12.5"),
        "1,234 (1)": Decimal("-1234"),
        "1,234(1)": Decimal("-12341"),
        ".5": Decimal("0.5"),
        "1.": Decimal("1"),
        "—": None,
        "$": None,
        "n.a.": None,
        "1.2.3": None,
        "": None,
    }
    got = _eval(spark, list(cases), parse_amount)
    assert got == list(cases.values())


def test_pad_cik_never_truncates(spark):
    got = _eval(spark, [1001, 12345678901, None], pad_cik, "bigint")
    assert got == ["0000001001", "12345678901", None]


def test_iso_dates_accept_unpadded_and_reject_invalid(spark):
    got = _eval(spark, ["2024-1-5", "2024-01-05", "2023-02-31", "2024/01/05", "2024-13-01"], parse_iso_date)
    assert [str(g) if g else None for g in got] == ["2024-01-05", "2024-01-05", None, None, None]


def test_message_number_formats(spark):
    money = _eval(spark, [Decimal("-1234.4"), Decimal("20"), Decimal("-20")], format_money, "decimal(28,6)")
    assert money == ["-1,234", "20", "-20"]
    pct = _eval(spark, [2.0, 131.25, 0.125, 1234.5], format_pct, "double")
    assert pct == ["2.00", "131.25", "0.12", "1234.50"]
