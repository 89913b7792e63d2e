"""A whole batch on a copy of the small tables whose required columns are filled in
(made up for the test), so that files pass the load checks and are loaded."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from feedcheck.context import FeedContext
from feedcheck.plans.batch import BatchConfig, FeedBatch
from feedcheck.tables import CATALOGUE_TABLES
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def loadable(spark):
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="loadable-")
    for t in (*CATALOGUE_TABLES, "import_queue", "file_lines"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    billing = spark.read.parquet(os.path.join(src, "billing_records.parquet"))
    filled = billing.select(
        *[
            F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("1")).otherwise(F.col(c)).alias(c)
            if c in ("invoice_id", "customer_code") else F.col(c)
            for c in billing.columns
        ]
    )
    out = os.path.join(folder, "billing_records.parquet")
    filled.coalesce(1).write.parquet(out + ".dir")
    part = [f for f in os.listdir(out + ".dir") if f.endswith(".parquet")][0]
    shutil.move(os.path.join(out + ".dir", part), out)
    return folder


def test_batch_loads_and_reruns_select_nothing(spark, loadable):
    out = tempfile.mkdtemp(prefix="batch-")
    cfg = BatchConfig(out_dir=out, run_id="r1", run_ts=dt.datetime(2025, 1, 2, 3, 0, 0))
    batch = FeedBatch(FeedContext(spark, loadable), cfg)
    res = {r.queue_id: r for r in batch.run().collect()}
    assert res, "the batch selected no file"
    loaded = [r for r in res.values() if r.rows_loaded > 0]
    assert loaded and all(r.final_status == "DONE" for r in loaded)
    assert all(r.final_status in ("DONE", "ERROR") for r in res.values())
    final = spark.read.parquet(os.path.join(out, "warehouse", "final"))
    assert final.count() == sum(r.rows_loaded for r in res.values())
    # load_ts is the run time minus three hours, as a wall-clock value.
    assert {r.load_ts for r in final.select("load_ts").distinct().collect()} == {dt.datetime(2025, 1, 2, 0, 0)}
    events = spark.read.parquet(os.path.join(out, "status_events"))
    assert {r.status for r in events.collect()} >= {"VALIDATING", "LOADING", "DONE"}

    again = FeedBatch(FeedContext(spark, loadable), BatchConfig(out_dir=out, run_id="r2", run_ts=cfg.run_ts))
    assert again.selected().count() == 0
    assert again.run().count() == 0


def test_a_failure_after_loading_leaves_each_row_once(spark, loadable, monkeypatch):
    out = tempfile.mkdtemp(prefix="batch-")
    batch = FeedBatch(FeedContext(spark, loadable), BatchConfig(out_dir=out, run_id="r1", run_ts=dt.datetime(2025, 1, 2)))
    record, failed = batch.log.record, []

    def fail_once(files, status, *more):
        if status == "DONE" and not failed:
            failed.append(status)
            raise OSError("made up for the test")
        record(files, status, *more)

    monkeypatch.setattr(batch.log, "record", fail_once)
    loaded = sum(r.rows_loaded for r in batch.run().collect())
    assert failed and spark.read.parquet(os.path.join(out, "warehouse", "final")).count() == loaded > 0


def test_a_feed_with_wrong_sql_fails_alone(spark, loadable):
    ctx = FeedContext(spark, loadable)
    specs = ctx.t.load_specs
    good = FeedBatch(ctx, BatchConfig(out_dir=tempfile.mkdtemp(prefix="batch-"), run_id="r1", run_ts=dt.datetime(2025, 1, 2)))
    want = {r.queue_id: r for r in good.run().collect()}
    loads = spark.read.parquet(f"{good.out}/loads").where("rows_loaded > 0")
    bad = loads.select("target_table").first().target_table
    wrong = F.when(F.col("target_table") == bad, F.lit("SELECT no_such_column FROM viewdelta")).otherwise(F.col("transform_sql"))
    ctx.t.load_specs = specs.withColumn("transform_sql", wrong)
    batch = FeedBatch(ctx, BatchConfig(out_dir=tempfile.mkdtemp(prefix="batch-"), run_id="r1", run_ts=dt.datetime(2025, 1, 2)))
    got = {r.queue_id: r for r in batch.run().collect()}
    ctx.t.load_specs = specs
    hit = {r.queue_id for r in spark.read.parquet(f"{batch.out}/loads").where(F.col("target_table") == bad).collect()}
    assert hit and all(got[q].final_status == "ERROR" for q in hit)
    assert {q: r for q, r in got.items() if q not in hit} == {q: r for q, r in want.items() if q not in hit}
    reasons = spark.read.parquet(f"{batch.out}/status_events").where("status = 'ERROR' and error like '%no_such_column%'")
    assert {r.file_id for r in reasons.collect()} == hit


def test_findings_are_written_under_the_run(spark, loadable):
    from feedcheck.plans.batch import write_findings

    base = tempfile.mkdtemp(prefix="findings-")
    ctx = FeedContext(spark, loadable)
    first = {r.kind: r.n_rows for r in write_findings(ctx, base, "a").collect()}
    write_findings(ctx, base, "b")
    again = {r.kind: r.n_rows for r in write_findings(ctx, base, "a").collect()}
    assert first == again and first["detail"] == ctx.findings.count()
    detail = spark.read.parquet(os.path.join(base, "detail"))
    assert detail.filter("run_id = 'a'").count() == first["detail"]
    assert detail.filter("run_id = 'b'").count() == first["detail"]
