"""Reports derived from validation findings, against reference SQL over the same findings."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from feedcheck import jobs
from feedcheck.context import FeedContext
from feedcheck.operators import reports
from tests.conftest import data_dir
from tests.oracle import assert_same


def findings_db(spark, ctx):
    folder = tempfile.mkdtemp(prefix="findings-")
    ctx.findings.write.parquet(os.path.join(folder, "f"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW findings AS SELECT * FROM read_parquet('{folder}/f/*.parquet')")
    return con


def test_reports_match_reference_sql(spark):
    ctx = FeedContext(spark, data_dir("sf0.01"))
    con = findings_db(spark, ctx)
    assert_same(ctx.grouped, con, reports.GROUP_FINDINGS_FROM_FINDINGS_SQL)
    assert_same(ctx.samples, con, reports.SAMPLE_FINDINGS_FROM_FINDINGS_SQL)
    assert_same(ctx.summary, con, reports.RULE_SUMMARY_FROM_FINDINGS_SQL)


def test_validate_equals_single_rules_on_default_layouts(spark):
    """Layouts 11 and 12 carry exactly the default rule set of the single-rule checks."""
    folder = data_dir("sf0.01")
    ctx = FeedContext(spark, folder)
    paths = [r.path for r in ctx.file_map.filter("layout_id in (11, 12)").select("path").collect()]
    assert paths
    v = set(map(tuple, ctx.findings.filter(F.col("path").isin(paths)).collect()))
    u = set(map(tuple, jobs.union_findings(spark, folder).filter(F.col("path").isin(paths)).collect()))
    assert v == u


def test_group_lines_are_bounded(spark):
    """One value on many lines: the count is exact, the line list keeps the first 100."""
    rows = [("p", n, "status", "x", "NOT_ALLOWED") for n in range(1, 1001)]
    f = spark.createDataFrame(rows, "path string, line_no long, column_name string, value string, code string")
    g = reports.group_findings(f.repartition(7)).collect()[0]
    assert g.n_lines == 1000 and g.first_line == 1
    assert g.lines == ", ".join(str(i) for i in range(1, 101))


def test_file_report_passing_and_failing_files(spark):
    ctx = FeedContext(spark, data_dir("sf0.01"))
    rep = reports.file_report(ctx.billing_files, ctx.summary, ctx.samples)
    per_file = {r.path: r for r in rep.filter("passed").collect()}
    failing = {r.path for r in rep.filter("not passed").collect()}
    assert not (set(per_file) & failing)
    assert all(r.n_findings == 0 and r.samples == [] for r in per_file.values())
    dates = rep.filter("rule = 'DATE'").collect()
    assert all(len(r.samples) <= 15 for r in dates)
