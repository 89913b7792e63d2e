"""Configured SQL, audit columns and positional binding, on small made-up rows."""

import datetime as dt
import re

from feedcheck.operators import binding
from feedcheck.operators.filechecks import LandedFiles
from tests.test_landed import file_map, raw_lines

ROWS = [("a.csv", 2, "1.234", "7", "1,50"), ("a.csv", 3, "x9", "1.9", "R$ 2"), ("b.csv", 2, "55", "", "3")]


def lines(spark):
    return spark.createDataFrame(ROWS, "path string, line_no long, invoice_id string, item_no string, amount string")


PASS_THROUGH = (
    "SELECT CAST(REPLACE(invoice_id, '.', '') AS BIGINT) AS invoice_id, CAST(item_no AS INT) AS item_no,\r\n"
    " CAST(REPLACE(amount, ',', '.') AS DECIMAL(18,2)) AS amount, Linha FROM viewdelta"
)
USES_LINE = PASS_THROUGH.replace("Linha FROM", "Linha, Linha + 0 AS linha_ FROM")


def test_positional_names(spark):
    landed = LandedFiles(raw_lines(spark), file_map(spark))
    rbp = {(r.line_no, r.position): r.column_name for r in binding.rename_by_position(landed).collect()}
    assert rbp[(1, 0)] == "invoice_id" and rbp[(2, 15)] == "city"
    abn = binding.apply_business_names(landed).collect()
    assert {r.column_name for r in abn if r.position == 5} == {"status"}
    shl = {(r.line_no, r.position): r.value for r in binding.scan_headerless(landed).collect()}
    assert shl[(1, 5)] == "Z"
