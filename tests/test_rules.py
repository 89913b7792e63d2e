"""Row rules on hand-made values, including the edge cases of each rule."""

import datetime as dt

from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.operators import rules as single


def codes(spark, values, build):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.c for r in df.select(build(F.col("v")).alias("c")).collect()]


INTEGER_PASS = ["1.234", "1.5", "1,9", "+7", " 7", ",", "-2.147.483.648", "2147483647", "0007", "-0,5"]
INTEGER_FAIL = ["1e3", "10-", "1,2,3", "2.147.483.648", ".", " ", "NF-12", "12a", "99999999999"]


def test_integer(spark):
    got = codes(spark, INTEGER_PASS + INTEGER_FAIL + [None, ""], R.integer_code)
    assert got[: len(INTEGER_PASS)] == [None] * len(INTEGER_PASS)
    assert got[len(INTEGER_PASS) : -2] == [R.NOT_INTEGER] * len(INTEGER_FAIL)
    assert got[-2:] == [None, None]


DECIMAL_PASS = ["1.234,565", ",5", "1e3", "1234.56", "9.999.999.999.999.999,99", " 5 ", "-0,001", "1E-5", "0e40", "-0,00e99"]
DECIMAL_FAIL = ["R$ 1,00", "10-", "NaN", "1_000", ",", "99.999.999.999.999.999", "9999999999999999,995", "1e1234", "1,00\u2028", "1,00\u0085"]


def test_decimal(spark):
    got = codes(spark, DECIMAL_PASS + DECIMAL_FAIL, R.decimal_code)
    assert got == [None] * len(DECIMAL_PASS) + [R.NOT_DECIMAL] * len(DECIMAL_FAIL)


def test_day_first_dates(spark):
    values = ["06/03/2025", "31/02/2025", "6/3/2025", "06/03/25", "01/01/2022", "02/01/2022",
              "01/02/2025", "31/01/2025", "29/02/2024", "29/02/2023", "06/03/12345", "2025-03-06"]
    want = [R.DATE_IN_FUTURE, R.BAD_DATE, R.BAD_DATE, R.DATE_TOO_OLD, R.DATE_TOO_OLD, None,
            R.DATE_IN_FUTURE, None, None, R.BAD_DATE, R.BAD_DATE, R.BAD_DATE]
    assert codes(spark, values, lambda v: R.date_code(v, R.DAY_FIRST)) == want


def test_date_time(spark):
    values = ["2024-03-06 10:00:00", "2024-03-06", "2024-03-06 10:00:00.5", "2024-03-06 24:00:00",
              "2024-03-06T10:00:00", "2021-12-31 23:59:59", "2024-02-30 10:00:00"]
    want = [None, R.BAD_DATE, R.BAD_DATE, R.BAD_DATE, R.BAD_DATE, R.DATE_TOO_OLD, R.BAD_DATE]
    assert codes(spark, values, lambda v: R.date_code(v, R.DATE_TIME)) == want


def test_as_of_month_end_clamp():
    assert R.add_months(dt.date(2025, 1, 31), 1) == dt.date(2025, 2, 28)
    assert R.add_months(dt.date(2024, 12, 15), 1) == dt.date(2025, 1, 15)


def test_max_length_counts_code_points(spark):
    # Accented letters and emoji count one each.
    values = ["abcdefghijkl", "abcdefghijklm", "áéíóúãõçêâôà", "😀" * 12, "😀" * 13, "  spaces    x"]
    assert codes(spark, values, lambda v: R.max_length_code(v, 12)) == [None, R.TOO_LONG, None, None, R.TOO_LONG, R.TOO_LONG]


def test_allowed_values_exact(spark):
    values = ["PF", "PJ", "pj", " PJ", "PJ ", "", None]
    assert codes(spark, values, lambda v: R.allowed_values_code(v, ["PF", "PJ"])) == [None, None] + [R.NOT_ALLOWED] * 3 + [None, None]


def test_tax_id(spark):
    rows = [
        ("12.345.678/0001-95", "PJ", None),
        ("123.456.789-09", "PF", None),
        ("abcdefghijk", "PF", None),
        ("123.456.789-09", "PJ", R.BAD_TAX_ID),
        ("12.345.678/0001-95", None, R.BAD_TAX_ID),
        ("12.345.678/0001-95", "", R.BAD_TAX_ID),
        ("12.345.678/0001-95", "PJ ", R.BAD_TAX_ID),
        ("123", "PF", R.BAD_TAX_ID),
        ("", "PF", None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t string, p string, want string")
    got = df.select(R.tax_id_code(F.col("t"), F.col("p")).alias("c"), "want").collect()
    assert [r.c for r in got] == [r.want for r in got]


def test_required_whitespace_is_a_value(spark):
    assert codes(spark, [None, "", " ", "x"], R.required_code) == [R.REQUIRED, R.REQUIRED, None, None]


GOLDEN_COLUMNS = ["invoice_id", "customer_code", "party_type", "tax_id", "status", "amount", "issue_date", "segment"]
# A made-up billing file with one fault of each kind per line.
GOLDEN = [
    ("1", "10", "PJ", "12.345.678/0001-95", "N", "1.234,56", "06/03/2024", "VAREJO"),
    ("2", "", "PF", "123.456.789-09", "C", "0,5", "02/01/2022", "ATACADO"),
    ("3", "N/D", "PJ", "123.456.789-09", "n", "R$ 1,00", "2024-03-06", "4-NOT SPECIFIED"),
    ("3", "1,9", "PF", "abcdefghijk", "P", "1.5", "01/01/2022", "0123456789"),
    ("4", "2.147.483.648", None, "12.345.678/0001-95", "X", "", "06/04/2025", ""),
    ("5", "N/D", "PF", "", "", "1e3", "05/04/2022", "não há"),
    ("6", "7", "PF", "123", "N", "10-", "06/03/25", "LOW"),
]


def golden(spark):
    rows = [("f.csv", i + 2, *r) for i, r in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "path string, line_no long, " + ", ".join(f"{c} string" for c in GOLDEN_COLUMNS))
    for c in ("item_no", "quantity", "due_date", "updated_at", "description", "state", "product_code", "city"):
        df = df.withColumn(c, F.lit("1") if c in ("item_no", "quantity") else F.lit(None).cast("string"))
    return df


def test_golden_file(spark):
    checks = (
        single.required_checks(["customer_code"])
        + single.integer_checks(["customer_code"])
        + single.tax_id_checks()
        + single.allowed_values_checks({"status": "N, C, P"})
        + single.decimal_checks()
        + single.date_checks({"issue_date": R.DAY_FIRST})
        + single.max_length_checks({"segment": 10})
    )
    got = sorted(
        (r.line_no, r.column_name, r.code) for r in single.apply_checks(golden(spark), checks).collect()
    )
    want = sorted([
        (3, "customer_code", "REQUIRED"),
        (4, "customer_code", "NOT_INTEGER"), (4, "tax_id", "BAD_TAX_ID"), (4, "status", "NOT_ALLOWED"),
        (4, "amount", "NOT_DECIMAL"), (4, "issue_date", "BAD_DATE"), (4, "segment", "TOO_LONG"),
        (5, "issue_date", "DATE_TOO_OLD"),
        (6, "customer_code", "NOT_INTEGER"), (6, "tax_id", "BAD_TAX_ID"), (6, "status", "NOT_ALLOWED"),
        (6, "issue_date", "DATE_IN_FUTURE"),
        (7, "customer_code", "NOT_INTEGER"),
        (8, "tax_id", "BAD_TAX_ID"), (8, "amount", "NOT_DECIMAL"), (8, "issue_date", "DATE_TOO_OLD"),
    ])
    assert got == want


def test_copies_of_a_line_count_once(spark):
    df = golden(spark)
    doubled = df.unionByName(df)
    assert single.union_findings(doubled).count() == single.union_findings(df).count()
