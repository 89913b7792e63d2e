"""Property tests: each rule against a plain-Python restatement of its definition."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedcheck.functions import rules as R
from feedcheck.operators import rules as single

NUMBER_TEXT = st.text(alphabet="0123456789.,+-eE $\t_xN", max_size=14)
DATE_TEXT = st.one_of(
    st.text(alphabet="0123456789/", max_size=11),
    st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(0, 3000)).map(
        lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]}"
    ),
)

_INT = re.compile(r"[\x00-\x20]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)[\x00-\x20]*")
_DEC = re.compile(r"[\x00-\x20]*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,3})?)[\x00-\x20]*")


def py_integer(v):
    if v is None or v == "":
        return None
    s = v.replace(".", "").replace(",", ".")
    if not _INT.fullmatch(s):
        return R.NOT_INTEGER
    core = s.strip("".join(chr(c) for c in range(0x21)))
    sign = -1 if core.startswith("-") else 1
    digits = core.lstrip("+-").split(".")[0] or "0"
    return None if -(2**31) <= sign * int(digits) <= 2**31 - 1 else R.NOT_INTEGER


def py_decimal(v):
    if v is None or v == "":
        return None
    s = v.replace(".", "").replace(",", ".")
    m = _DEC.fullmatch(s)
    if not m:
        return R.NOT_DECIMAL
    try:
        d = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return R.NOT_DECIMAL
    return None if abs(d) < Decimal(10) ** 16 else R.NOT_DECIMAL


def py_date(v, min_date=R.DEFAULT_MIN_DATE, as_of=R.DEFAULT_AS_OF):
    if v is None or v == "":
        return None
    m = re.fullmatch(r"([0-9]{2})/([0-9]{2})/([0-9]{1,4})", v)
    d = None
    if m:
        try:
            d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            d = None
        if m and int(m.group(3)) == 0 and 1 <= int(m.group(2)) <= 12:
            # Year 0 exists in the proleptic calendar Spark uses; it is always too old.
            last = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][int(m.group(2)) - 1]
            return R.DATE_TOO_OLD if 1 <= int(m.group(1)) <= last else R.BAD_DATE
    if d is None:
        return R.BAD_DATE
    if d <= min_date:
        return R.DATE_TOO_OLD
    return R.DATE_IN_FUTURE if d >= R.add_months(as_of, 1) else None


def spark_codes(spark, values, build):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.c for r in df.select("i", build(F.col("v")).alias("c")).orderBy("i").collect()]


@settings(max_examples=4, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=100, max_size=300))
def test_integer_matches_definition(spark, values):
    assert spark_codes(spark, values, R.integer_code) == [py_integer(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=100, max_size=300))
def test_decimal_matches_definition(spark, values):
    assert spark_codes(spark, values, R.decimal_code) == [py_decimal(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(DATE_TEXT, min_size=100, max_size=300))
def test_day_first_date_matches_definition(spark, values):
    got = spark_codes(spark, values, lambda c: R.date_code(c, R.DAY_FIRST))
    assert got == [py_date(v) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="0123456789./-a", max_size=20), st.sampled_from(["PF", "PJ", "pj", "", None])),
                min_size=50, max_size=200))
def test_tax_id_matches_definition(spark, pairs):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(pairs)], "i int, t string, p string")
    got = [r.c for r in df.select("i", R.tax_id_code(F.col("t"), F.col("p")).alias("c")).orderBy("i").collect()]

    def py(t, p):
        if t is None or t == "":
            return None
        n = len(t.replace(".", "").replace("/", "").replace("-", ""))
        return None if (n == 14 and p == "PJ") or (n == 11 and p == "PF") else R.BAD_TAX_ID

    assert got == [py(t, p) for t, p in pairs]


@settings(max_examples=3, deadline=None)
@given(st.integers(1, 16))
def test_findings_do_not_depend_on_partitioning(spark, parts):
    from tests.conftest import data_dir

    b = spark.read.parquet(data_dir("sf0.001") + "/billing_records.parquet")
    base = set(map(tuple, single.union_findings(b).collect()))
    assert set(map(tuple, single.union_findings(b.repartition(parts)).collect())) == base


FIELD = st.one_of(
    st.text(alphabet='ab ;"é', max_size=6).map(lambda s: '"' + s.replace('"', '""') + '"'),
    st.text(alphabet="ab é1", max_size=6),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6).map(";".join), min_size=50, max_size=150))
def test_field_splitter_matches_csv_module(spark, lines):
    import csv

    from feedcheck.sources.lines import split_fields

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = [list(r.f) for r in df.select("i", split_fields(F.col("t")).alias("f")).orderBy("i").collect()]
    want = [next(csv.reader([t], delimiter=";", quotechar='"', doublequote=True)) if t else [""] for t in lines]
    assert got == want
