"""Raw files, made up for the test, from delivery to report and loaded tables."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedcheck import jobs
from feedcheck.context import FeedContext
from feedcheck.functions.rules import date_rule_name
from feedcheck.operators import keys
from feedcheck.plans import landed
from feedcheck.plans.batch import BatchConfig, LandedBatch
from feedcheck.tables import BILLING_COLUMNS
from tests.conftest import data_dir
from tests.test_landed import HEADER, line, raw_lines


@pytest.fixture()
def delivered(spark):
    """Three deliveries of one feed with a header: a good one with a repeated key, one with
    an empty required column, one with a wrong extension."""
    ctx = FeedContext(spark, data_dir("sf0.01"))
    specs = ctx.t.load_specs.select("client", "file_type")
    feed = ctx.resolved_layouts.filter("is_current AND has_header AND extension = '.csv'").withColumnRenamed("client_name", "client")
    feed = feed.join(specs, ["client", "file_type"]).orderBy("layout_id").first()
    names = {1: "good.csv", 2: "empty.csv", 3: "wrong.txt"}
    row = ctx.t.import_queue.first().asDict()
    row |= {"client": feed.client, "file_type": feed.file_type, "container": "landing", "folder": "made/up", "status": "NEW", "active": 1}
    ctx.t.import_queue = spark.createDataFrame(
        [row | {"queue_id": i, "stored_name": name} for i, name in names.items()], ctx.t.import_queue.schema
    )
    empty = line(**{c: "" for c in BILLING_COLUMNS if c != "item_no"})
    texts = {1: [line(), line(amount="x"), line(invoice_id="2")], 2: [line(), empty], 3: [line()]}
    files = {f"landing/made/up/{names[i]}": "\n".join([HEADER, *rows, ""]).encode() for i, rows in texts.items()}
    ctx.t.file_lines = raw_lines(spark, files)
    return ctx


def test_landed_files_are_loaded_once(spark, delivered):
    out = tempfile.mkdtemp(prefix="landed-")
    config = {"out_dir": out, "run_ts": dt.datetime(2025, 1, 2)}
    result = {r.queue_id: (r.final_status, r.rows_loaded) for r in LandedBatch(delivered, BatchConfig(run_id="a", **config)).run().collect()}
    assert result == {1: ("DONE", 3), 2: ("ERROR", 0), 3: ("ERROR", 0)}
    assert spark.read.parquet(f"{out}/warehouse/final").count() == 3
    reasons = spark.read.parquet(f"{out}/status_events").filter("status = 'ERROR'").collect()
    assert {r.file_id for r in reasons} == {2, 3} and all(r.error for r in reasons)
    assert LandedBatch(delivered, BatchConfig(run_id="b", **config)).run().count() == 0
    assert spark.read.parquet(f"{out}/warehouse/final").count() == 3


def test_report_joins_file_problems_row_rules_and_keys(delivered):
    findings = landed.validate_landed_files(delivered.landed, delivered.rule_rows)
    report = landed.landed_file_report(delivered.landed, findings).collect()
    want = Counter((r.path, r.column_name, r.rule) for r in findings.withColumn("rule", date_rule_name(F.col("code"))).collect())
    got = {(r.path.split("/")[-1], r.column_name, r.rule): r for r in report}
    repeated = got["good.csv", None, "DUPLICATE_KEY"]
    assert repeated.n_findings == 1 and repeated.samples[0].lines == "2, 3"
    assert got["wrong.txt", None, "BAD_EXTENSION"].samples[0].value == ".txt"
    assert {(r.path, r.column_name, r.rule): r.n_findings for r in report if r.rule not in ("DUPLICATE_KEY", None)} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_keys_give_the_same_rows(spark, scale):
    rows = FeedContext(spark, data_dir(scale)).billing
    plain, hot = (Counter(map(tuple, keys.duplicate_rows(rows, hot_lines=n).collect())) for n in (10**6, 2))
    assert plain == hot and plain
    assert Counter(map(tuple, keys.duplicate_rows(rows, hot_lines=1).collect())) == plain


def test_keys_of_several_layouts_are_counted_in_one_pass(spark):
    rows = FeedContext(spark, data_dir("sf0.01")).billing
    paths = [r.path for r in rows.select("path").distinct().orderBy("path").limit(3).collect()]
    key_of = dict(zip(paths, (["invoice_id"], ["state", "segment"], ["no_such_column"]), strict=True))
    files = spark.createDataFrame(list(key_of.items()), "path string, key_columns array<string>")
    lines = defaultdict(set)
    for r in rows.filter(F.col("path").isin(paths[:2])).collect():
        lines[r.path, tuple(r[c] for c in key_of[r.path])].add(r.line_no)
    got = keys.repeated_layout_keys(keys.layout_key_lines(rows, files))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "description" not in plan
    assert {(r.path, tuple(r.key_values)): (r.n_lines, r.first_line) for r in got.collect()} == {
        k: (len(n), min(n)) for k, n in lines.items() if len(n) > 1
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_usage_adds_up_to_the_findings(spark, scale):
    ctx = FeedContext(spark, data_dir(scale))
    used = jobs.rule_rows_with_files(spark, data_dir(scale)).collect()
    assert len(used) == ctx.t.layout_rules.select("layout_rule_id").distinct().count()
    layout_of = {r.path: r.layout_id for r in ctx.file_map.collect()}
    found = Counter((layout_of[r.path], r.column_name) for r in ctx.findings.collect())
    rules = defaultdict(list)
    for r in used:
        if r.n_files:
            rules[r.layout_id, r.column_name].append(r.n_findings)
    alone = {k: n[0] for k, n in rules.items() if len(n) == 1}
    assert any(alone.values()) and alone == {k: found[k] for k in alone}
    assert set(found) <= set(rules)
