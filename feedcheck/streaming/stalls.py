"""Files that stand still during validation or loading, found as status events stream in.

The state of a registration is its few events, in an aggregate that Spark keeps across restarts.
Each micro-batch writes only the registrations with new events, under its own number, so a
repeated batch replaces its rows and nothing is reported twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators.queue import LOADING, VALIDATING
from feedcheck.runtime import run_dir
from feedcheck.sinks.files import path_exists
from feedcheck.tables import Tables

FIELDS = ["run_id", "event_id", "queue_id", "stored_name", "status", "event_ts"]


def _not_followed(events: Column, limit: Column) -> Column:
    """The events of work in progress after which none came within ``limit``."""

    def stands(event: Column) -> Column:
        def follows(other: Column) -> Column:
            later = F.struct(other["run_id"], other["event_id"]) > F.struct(event["run_id"], event["event_id"])
            return later & (other["event_ts"] <= event["event_ts"] + limit)

        return event["status"].isin(VALIDATING, LOADING) & ~F.exists(events, follows)

    return F.filter(events, stands)


def stalled_files(spark: SparkSession, events: DataFrame, out_dir: str, limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Follow a stream of status events until caught up; return every stall so far, once.

    An event that sets a registration to validation or loading is a stall if none of its later
    events (by run, then event id) comes within ``limit`` and other events have been seen after
    that time. It stays one when the file moves on later. Called again with the same
    ``out_dir``, the job goes on where it stopped.
    """
    changes = f"{out_dir.rstrip('/')}/changes"
    wait = F.lit(limit)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.select("queue_id", F.array_max("events.event_ts").alias("latest_ts"), _not_followed(F.col("events"), wait).alias("open"))
        found.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    query = (
        events.groupBy("queue_id").agg(F.collect_set(F.struct(*FIELDS)).alias("events"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = ["event_id", "run_id", "queue_id", "stored_name", "status", F.col("event_ts").alias("since_ts")]
    if not path_exists(spark, changes):
        return spark.createDataFrame([], events.schema).select(*columns)
    written = spark.read.parquet(changes)
    latest = written.groupBy("queue_id").agg(F.max_by("open", "batch_id").alias("open"))
    seen_until = written.agg(F.max("latest_ts")).scalar()
    return latest.select(F.inline("open")).filter(F.col("event_ts") + wait < seen_until).select(*columns)


def stalled_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stalls in the status events of past runs; the stream is stopped once and taken up again."""
    t, out = Tables(spark, folder), run_dir(spark, "stalled-files")
    for _ in range(2):
        found = stalled_files(spark, t.stream("status_events"), out)
    return found


# Reference SQL (DuckDB) over status_events, used as a test oracle.

STALLED_FILES_SQL = """
SELECT e.event_id, e.run_id, e.queue_id, e.stored_name, e.status, e.event_ts AS since_ts
FROM status_events e
WHERE e.status IN ('VALIDATING', 'LOADING')
  AND (SELECT max(event_ts) FROM status_events) > e.event_ts + INTERVAL 1 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM status_events l
    WHERE l.queue_id = e.queue_id AND (l.run_id > e.run_id OR (l.run_id = e.run_id AND l.event_id > e.event_id))
      AND l.event_ts <= e.event_ts + INTERVAL 1 HOUR)
"""
