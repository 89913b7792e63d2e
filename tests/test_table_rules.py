"""Rules over totals and other tables, and inferred types, on small made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedcheck.functions.registry import type_spec_ok
from feedcheck.functions.rules import decimal_value
from feedcheck.operators.profiling import infer_types
from feedcheck.operators.table_rules import ReferenceRule, TableRules, TotalRule


def test_totals_and_references(spark):
    rows = [("a", 2, "x", "60,00"), ("a", 3, "x", "50,00"), ("a", 4, "X", "500"), ("b", 2, "x", "99"), ("b", 3, "", "900"), ("b", 4, None, "900")]
    lines = spark.createDataFrame(rows, "path string, line_no long, customer_code string, amount string")
    known = spark.createDataFrame([("x",), ("x",), (None,)], "code string")
    amount = F.coalesce(decimal_value(F.col("amount")), F.lit(0))
    rules = TableRules().register("UNKNOWN", ReferenceRule("customer_code", known))
    rules.register("TOTAL", TotalRule("customer_code", amount, F.lit(100))).register("HUGE", TotalRule("customer_code", amount, F.lit(400)))
    found = sorted((r.path, r.line_no, r.value, r.code) for r in rules.findings(lines).collect())
    assert found == [("a", 2, "x", "TOTAL"), ("a", 4, "X", "HUGE"), ("a", 4, "X", "TOTAL"), ("a", 4, "X", "UNKNOWN")]
    assert TableRules().findings(lines).collect() == []
    with pytest.raises(ValueError):
        rules.register("TOTAL", ReferenceRule("customer_code", known))


def test_decimal_values(spark):
    texts = ["1.234,565", "R$ 1", "", None, "0", "1e3", "-,5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    values = [r[0] for r in df.select(decimal_value(F.col("t"))).collect()]
    assert values == [Decimal("1234.57"), None, None, None, Decimal("0.00"), Decimal("1000.00"), Decimal("-0.50")]


@pytest.mark.parametrize(
    "values,kind,likely",
    [
        (["1", "-20", "0", "", None], "integer", "integer"), (["1", "007"], "text", "text"), (["1"] * 19 + ["x"], "text", "integer"),
        (["1", "1.234,50", "-0,5"], "decimal", "decimal"), (["9223372036854775808"], "decimal", "decimal"), (["1.23"], "text", "text"),
        (["31/12/2020", "01/01/25"], "date", "date"), (["31/02/2020"], "text", "text"), (["2020-01-31 10:00:00"], "timestamp", "timestamp"),
        (["1\n"], "text", "text"), ([None, ""], None, None),
    ],
)
def test_types(spark, values, kind, likely):
    fields = spark.createDataFrame([("a", 0, "c", v) for v in values], "path string, position int, column_name string, value string")
    (row,) = infer_types(fields).collect()
    assert (row.type, row.likely_type) == (kind, likely)


def test_type_specs_are_exact():
    assert type_spec_ok("Texto10") and not type_spec_ok("Texto10\n") and not type_spec_ok("Texto0")
