"""Streams that are stopped and restarted while their inputs arrive file by file."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedcheck.plans.landed import validate_landed_files
from feedcheck.operators.filechecks import LandedFiles
from feedcheck.operators.queue import file_status
from feedcheck.operators.rules import union_findings
from feedcheck.streaming import matching, running, stalls
from feedcheck.streaming.intake import Intake
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.test_landed import FILES, RULES, file_map, raw_lines

QUEUE = "queue_id long, container string, folder string, stored_name string, client string, file_type string, landed_ts timestamp"
DAY = dt.datetime(2025, 1, 1)


def arrive(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def stream(spark, schema, folder):
    folder.mkdir(exist_ok=True)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(folder))


@pytest.mark.parametrize("registered_first", [True, False])
def test_files_and_registrations_match_in_any_order(spark, tmp_path, registered_first):
    rows = [(i, "in", f"f{i % 4}", "a.csv", f"client {i}", "T", DAY) for i in range(1, 7)]
    queue = spark.createDataFrame(rows, QUEUE)
    files = spark.createDataFrame([(f"in/f{i}/a.csv", n) for i in (1, 2, 9) for n in range(50)], "path string, line_no long")
    steps = [
        lambda: [arrive(queue.where(f"queue_id = {i}"), tmp_path / "queue", f"q{i}") for i in (6, 1, 3, 5, 2, 4)],
        lambda: [arrive(files.where(F.col("path").contains(f"f{i}")), tmp_path / "files", f"f{i}") for i in (1, 2, 9)],
    ]
    for step in steps if registered_first else reversed(steps):
        step()
        sides = [stream(spark, files.schema, tmp_path / "files")], stream(spark, queue.schema, tmp_path / "queue")
        found = matching.match_files(spark, *sides, str(tmp_path / "out"))
    assert {tuple(r)[:4] for r in found.collect()} == {
        ("in/f0/a.csv", "NOT_LANDED", 4, "client 4"), ("in/f1/a.csv", "MATCHED", 5, "client 5"),
        ("in/f2/a.csv", "MATCHED", 6, "client 6"), ("in/f3/a.csv", "NOT_LANDED", 3, "client 3"),
        ("in/f9/a.csv", "NOT_REGISTERED", None, None),
    }


def test_files_that_land_before_their_registration_are_validated_once(spark, tmp_path):
    lines, layouts = raw_lines(spark), file_map(spark)
    early = sorted(FILES)[:2]
    registered = [p for p in FILES if p not in early]
    ctx = SimpleNamespace(spark=spark, rule_rows=RULES, registry=None, as_of=dt.date(2025, 1, 1))
    intake = Intake(ctx, str(tmp_path / "out"), lambda: layouts.where(F.col("path").isin(registered)))
    ticks = spark.createDataFrame([(1,)], "queue_id long")

    def run():
        intake.run(stream(spark, lines.schema, tmp_path / "files"), stream(spark, ticks.schema, tmp_path / "queue"))
        return sorted(map(tuple, intake.findings().collect()), key=str)

    def expected():
        some = layouts.where(F.col("path").isin(registered))
        return sorted(map(tuple, validate_landed_files(LandedFiles(lines, some), RULES).collect()), key=str)

    arrive(lines, tmp_path / "files", "all")
    assert run() == expected()
    for path in early:  # registrations arrive one by one, and no further file does
        registered.append(path)
        arrive(ticks, tmp_path / "queue", f"q{len(registered)}")
        assert run() == expected()
    arrive(lines.where(F.col("path") == early[0]), tmp_path / "files", "again")
    assert run() == expected()


def test_streams_match_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(matching.match_landed_files(spark, folder), duck(folder), matching.MATCH_LANDED_FILES_SQL)
    assert_same(stalls.stalled_files_stream(spark, folder), duck(folder), stalls.STALLED_FILES_SQL)


def test_stalls_are_reported_once_over_restarts(spark, tmp_path):
    schema = "event_id long, run_id long, queue_id long, stored_name string, status string, event_ts timestamp"

    def event(n, queue_id, status, hours):
        return n, 1, queue_id, f"f{queue_id}", status, DAY + dt.timedelta(hours=hours)

    events = [
        event(1, 1, "VALIDATING", 0), event(2, 2, "VALIDATING", 0), event(3, 1, "LOADING", 1), event(4, 2, "LOADING", 1.5),
        event(5, 2, "DONE", 2), event(6, 1, "DONE", 9), event(7, 3, "LOADING", 9),
    ]
    expected = [set(), set(), set(), {2}, {2}, {2, 3}, {2, 3}]
    for n, (row, want) in enumerate(zip(events, expected, strict=True)):
        arrive(spark.createDataFrame([row], schema), tmp_path / "events", f"e{n}")
        found = stalls.stalled_files(spark, stream(spark, schema, tmp_path / "events"), str(tmp_path / "out"))
        assert sorted(r.event_id for r in found.collect()) == sorted(want)


def test_queue_state_streams_from_a_table_of_part_files(spark, tmp_path):
    queue = spark.read.parquet(f"{data_dir('sf0.001')}/import_queue.parquet")
    queue.repartition(3).write.parquet(f"{tmp_path}/import_queue.parquet")
    found = running.queue_status_stream_job(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, file_status(queue).collect()), key=str)


def test_rule_counts_stream_from_a_table_of_part_files(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/billing_records.parquet")
    rows.repartition(3).write.parquet(f"{tmp_path}/billing_records.parquet")
    found = running.streaming_rule_counts_job(spark, str(tmp_path))
    expected = union_findings(rows).groupBy("column_name", "code").count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
