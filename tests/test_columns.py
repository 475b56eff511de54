from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.columns import amount_is_bad, normalise_code, parse_amount, parse_date, sanitize_text


def test_normalise_code(spark):
    rows = [("1000",), ("1000.0",), (" 1000 ",), ("10.25",), ("nan",), ("SUSP-01",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(normalise_code("c")).collect()]
    assert got == ["1000", "1000", "1000", "10.25", "", "SUSP-01", None, ""]


def test_parse_amount(spark):
    rows = [("$1,234.50",), ("(1,234.50)",), ("12d",), ("TWELVE",), ("",), ("nan",), ("1.2.3",), ("1e3",),
            ("0.125",), (None,)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(parse_amount("a").alias("v"), amount_is_bad("a").alias("bad")).collect()
    assert [r.v for r in got] == [Decimal("1234.50"), Decimal("-1234.50"), None, None, Decimal("0.00"),
                                  Decimal("0.00"), None, Decimal("1000.00"), Decimal("0.12"), Decimal("0.00")]
    assert [r.bad for r in got] == [False, False, True, True, False, False, True, False, False, False]


def test_parse_date(spark):
    rows = [("2024-01-05",), ("01/05/2024",), ("25/01/2024",), ("07-Feb-2025",), ("07-FEB-2025",),
            ("2025-02-30",), ("not-a-date",), ("2024-03-01 10:30:00",), ("",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    import datetime as dt
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 25), dt.date(2025, 2, 7),
                   dt.date(2025, 2, 7), None, None, dt.date(2024, 3, 1), None]


def test_sanitize(spark):
    # Made-up cell texts for the test, including formula-like ones.
    rows = [("=cmd|' /C calc'!A0",), ("-1,234.50",), ("+17.5",), ("@SUM(A1)",), ("  =x",), ("plain",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(sanitize_text(F.col("t"))).collect()]
    assert got == ["'=cmd|' /C calc'!A0", "-1,234.50", "+17.5", "'@SUM(A1)", "  =x", "plain", None]
