"""Raw delivered files, made up for the test: encodings, quotes, ragged and blank lines."""

import os
import tempfile

from pyspark.sql import functions as F

from feedcheck.operators import binding, filechecks
from feedcheck.operators.filechecks import LandedFiles
from feedcheck.plans.landed import validate_landed_files
from feedcheck.streaming.intake import Intake
from feedcheck.tables import BILLING_COLUMNS

HEADER = ";".join(BILLING_COLUMNS)


def line(**over):
    base = dict(invoice_id="1", item_no="1", customer_code="0000000001", party_type="PF",
                tax_id="123.456.789-09", status="N", amount="1.234,56", quantity="3",
                issue_date="06/03/2024", due_date="06/04/2024", updated_at="2024-03-06 10:00:00",
                segment="VAREJO", product_code="P1", description="CAFE", state="SP", city="Santos")
    base.update(over)
    return ";".join(base[c] for c in BILLING_COLUMNS)


FILES = {
    # UTF-8 with a byte-order mark, CRLF endings and an upper-case extension.
    "landing/a/one.CSV": ("﻿" + HEADER + "\r\n" + line() + "\r\n" + line(invoice_id="2", status="x") + "\r\n").encode("utf-8"),
    # windows-1252 text under a UTF-8 layout; a quoted ';', a blank, a short and a long line.
    "landing/a/two.csv": (
        HEADER + "\n" + line(description='"Café; ""forte"""') + "\n\n" + "1;2;3\n" + line() + ";extra\n"
    ).encode("cp1252"),
    # Wrong extension: nothing else is checked.
    "landing/a/three.txt": (HEADER + "\n" + line(status="bad") + "\n").encode("utf-8"),
    # Header reordered and without amount; the key column invoice_id missing too.
    "landing/a/four.csv": (
        "item_no;status;customer_code;issue_date;segment\n" + "1;Q;;06/03/2024;VAREJO\n"
    ).encode("utf-8"),
    # Headerless file bound by position.
    "landing/b/five.csv": (line(status="Z") + "\n" + line() + "\n").encode("utf-8"),
}


def raw_lines(spark, files=FILES):
    rows = []
    for path, data in files.items():
        off = 0
        for part in data.split(b"\n"):
            if off < len(data):
                rows.append((path, off, bytearray(part)))
            off += len(part) + 1
    return spark.createDataFrame(rows, "path string, byte_offset long, raw binary")


def file_map(spark):
    cols = list(BILLING_COLUMNS)
    rows = [
        (p, 1 if p.startswith("landing/a") else 2, ".csv", "utf-8", p.startswith("landing/a"), cols,
         ["invoice_id", "item_no"]) for p in FILES
    ]
    return spark.createDataFrame(
        rows,
        "path string, layout_id int, extension string, encoding string, has_header boolean, "
        "header_columns array<string>, key_columns array<string>",
    )


RULES = [
    dict(layout_id=lay, column_name=c, rule_name=r, data_type=d, required=q)
    for lay in (1, 2)
    for c, r, d, q in [("invoice_id", "IsTipo", "Inteiro", True), ("status", "ValoresIn", "N, C, P", False),
                       ("amount", "IsTipo", "Float", False), ("customer_code", "IsNull", None, True)]
]


def findings(spark):
    landed = LandedFiles(raw_lines(spark), file_map(spark))
    return landed, validate_landed_files(landed, RULES)


def as_set(df):
    return {(r.path.split("/")[-1], r.line_no, r.column_name, r.value, r.code) for r in df.collect()}


def test_structure_and_rows(spark):
    _, f = findings(spark)
    got = as_set(f)
    assert ("three.txt", None, None, ".txt", "BAD_EXTENSION") in got
    assert not [g for g in got if g[0] == "three.txt" and g[4] != "BAD_EXTENSION"]
    assert ("two.csv", None, None, "windows-1252", "BAD_ENCODING") in got
    assert ("two.csv", 4, None, "3", "RAGGED_ROW") in got
    assert ("two.csv", 5, None, "17", "RAGGED_ROW") in got
    assert ("one.CSV", 3, "status", "x", "NOT_ALLOWED") in got
    assert not [g for g in got if g[0] == "one.CSV" and g[4] in ("BAD_EXTENSION", "BAD_ENCODING")]
    assert ("four.csv", None, "amount", None, "MISSING_COLUMN") in got
    assert ("four.csv", None, "invoice_id", None, "MISSING_KEY_COLUMN") in got
    assert ("four.csv", None, None, "5", "BAD_COLUMN_COUNT") in got
    assert ("four.csv", 2, "status", "Q", "NOT_ALLOWED") in got
    assert ("four.csv", 2, "customer_code", None, "REQUIRED") in got
    # Rules on columns the file lacks are skipped.
    assert not [g for g in got if g[0] == "four.csv" and g[2] in ("amount", "invoice_id") and g[1] is not None]
    assert ("five.csv", 1, "status", "Z", "NOT_ALLOWED") in got


def test_decoding_and_quotes(spark):
    landed, _ = findings(spark)
    rows = {(r.path.split("/")[-1], r.line_no): r for r in binding.conform_by_name(landed).collect()}
    assert rows[("two.csv", 2)].description == 'Café; "forte"'
    assert rows[("one.CSV", 2)].invoice_id == "1" and rows[("one.CSV", 2)].city == "Santos"
    assert rows[("four.csv", 2)].amount is None and rows[("four.csv", 2)].customer_code == ""
    assert ("two.csv", 3) not in rows  # the blank line is skipped but keeps its number


def test_encodings_detected(spark):
    landed, _ = findings(spark)
    det = {r.path.split("/")[-1]: r.detected for r in filechecks.check_encoding(landed).collect()}
    assert det["two.csv"] == "windows-1252" and det["one.CSV"] == "utf-8" and det["five.csv"] == "ascii"


def test_line_numbers_across_blocks(spark):
    from feedcheck.sources.lines import number_lines

    lines = raw_lines(spark)
    small = {(r.path, r.byte_offset): r.line_no for r in number_lines(lines, block_bytes=7).collect()}
    big = {(r.path, r.byte_offset): r.line_no for r in number_lines(lines).collect()}
    assert small == big
    for p in FILES:
        nums = sorted(v for (q, _), v in big.items() if q == p)
        assert nums == list(range(1, len(nums) + 1))


def test_intake_stream_matches_batch(spark):
    """Files land one per micro-batch; a restart and a re-sent file change nothing."""
    lines = raw_lines(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    for i, p in enumerate(FILES):
        lines.filter(F.col("path") == p).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    from feedcheck.context import FeedContext

    class Ctx:
        pass

    ctx = Ctx()
    ctx.spark, ctx.file_map, ctx.rule_rows, ctx.registry = spark, file_map(spark), RULES, None
    import datetime as dt

    ctx.as_of = dt.date(2025, 1, 1)
    intake = Intake(ctx, tempfile.mkdtemp(prefix="intake-"))
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(landing)
    intake.run(stream)
    intake.run(stream)
    # The first file is delivered again under another part name: already seen, so skipped.
    lines.filter(F.col("path") == "landing/a/one.CSV").write.parquet(os.path.join(landing, "again"))
    intake.run(spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(landing))
    _, batch = findings(spark)
    got = sorted(map(tuple, intake.findings().collect()), key=str)
    want = sorted(map(tuple, batch.collect()), key=str)
    assert got == want
    del FeedContext
