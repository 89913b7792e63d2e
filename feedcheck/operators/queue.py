"""The import queue: one row per registration of a delivered file.

A file is identified by ``container/folder/stored_name``. A stored name can be
registered many times; the highest ``queue_id`` is the latest registration. Every
"latest row" below is an aggregate (``max_by``) with map-side partial aggregation, so
a name registered very often never gathers its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW, QUEUED, VALIDATING, LOADING, DONE, ERROR = (
    "NEW",
    "QUEUED",
    "VALIDATING",
    "LOADING",
    "DONE",
    "ERROR",
)
DEFAULT_FILE_TYPE = "BILLING"
DEFAULT_BACKLOG_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def utc_timestamp(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, whatever the session time zone."""
    return F.expr(f"TIMESTAMP'{value:%Y-%m-%d %H:%M:%S}+00:00'")


def queue_path(queue: DataFrame | None = None) -> Column:
    """``container/folder/stored_name``, the file's path in the landing area."""
    return F.concat_ws("/", F.col("container"), F.col("folder"), F.col("stored_name"))


def latest_registration(queue: DataFrame, by: str = "path") -> DataFrame:
    """The highest-``queue_id`` row per ``by`` (``path`` or ``stored_name``), all columns kept."""
    q = queue.withColumn("path", queue_path()) if "path" not in queue.columns else queue
    cols = [c for c in q.columns if c != by]
    latest = q.groupBy(by).agg(F.max_by(F.struct(*cols), F.col("queue_id")).alias("r"))
    return latest.select(by, *[F.col("r")[c].alias(c) for c in cols])


def pending_files(queue: DataFrame, file_type: str = DEFAULT_FILE_TYPE) -> DataFrame:
    """Queue rows of one file type (exact text) that are NEW or QUEUED."""
    return queue.filter(F.col("status").isin(NEW, QUEUED) & (F.col("file_type") == F.lit(file_type))).select(
        "queue_id", "stored_name", "client", "status"
    )


def latest_pending_files(queue: DataFrame, file_type: str = DEFAULT_FILE_TYPE) -> DataFrame:
    """Stored names whose latest registration is NEW, active and of ``file_type``."""
    latest = latest_registration(queue, by="stored_name")
    return latest.filter(
        (F.col("status") == F.lit(NEW)) & (F.col("active") == 1) & (F.col("file_type") == F.lit(file_type))
    ).select("queue_id", "stored_name", "client", "folder", "landed_ts")


def file_status(queue: DataFrame) -> DataFrame:
    """Current state and history counts per file path."""
    q = queue.withColumn("path", queue_path())
    state = F.struct("status", "active", "last_run_ts", "pipeline_name")
    agg = q.groupBy("path").agg(
        F.max("queue_id").alias("latest_queue_id"),
        F.max_by(state, F.col("queue_id")).alias("s"),
        F.count(F.lit(1)).alias("registrations"),
        F.bool_or(F.col("status") == F.lit(ERROR)).alias("ever_failed"),
    )
    return agg.select(
        "path",
        "latest_queue_id",
        F.col("s.status").alias("status"),
        F.col("s.active").alias("active"),
        F.col("s.last_run_ts").alias("last_run_ts"),
        F.col("s.pipeline_name").alias("pipeline_name"),
        "registrations",
        F.coalesce(F.col("ever_failed"), F.lit(False)).alias("ever_failed"),
    )


def redelivered_files(queue: DataFrame) -> DataFrame:
    """Stored names registered more than once, with their registration history."""
    agg = queue.groupBy("stored_name").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min("landed_ts").alias("first_landed"),
        F.max("landed_ts").alias("last_landed"),
        F.sort_array(F.collect_list(F.struct("queue_id", "status"))).alias("h"),
        F.max_by("status", "queue_id").alias("latest_status"),
    )
    return agg.filter(F.col("registrations") > 1).select(
        "stored_name",
        "registrations",
        "first_landed",
        "last_landed",
        F.transform("h", lambda x: x["status"]).alias("statuses"),
        "latest_status",
    )


def queue_backlog(queue: DataFrame, as_of: dt.datetime = DEFAULT_BACKLOG_AS_OF) -> DataFrame:
    """Waiting, stuck and failed work per client and file type, latest registrations only.

    ``as_of`` is a UTC wall-clock time; a run is stuck when it started over a day before it.
    """
    latest = latest_registration(queue, by="stored_name")
    cutoff = utc_timestamp(as_of) - F.expr("INTERVAL 1 DAY")
    waiting = (F.col("status") == F.lit(NEW)) & (F.col("active") == 1)
    stuck = F.col("status").isin(VALIDATING, LOADING) & (F.col("last_run_ts") < cutoff)
    return latest.groupBy("client", "file_type").agg(
        F.count_if(waiting).alias("waiting"),
        F.min(F.when(waiting, F.col("landed_ts"))).alias("oldest_waiting"),
        F.count_if(F.coalesce(stuck, F.lit(False))).alias("stuck"),
        F.count_if(F.col("status") == F.lit(ERROR)).alias("failed"),
    )


# Reference SQL (DuckDB) over the table import_queue, used as test oracles.

PENDING_FILES_SQL = r"""
SELECT queue_id, stored_name, client, status
FROM import_queue
WHERE status IN ('NEW', 'QUEUED') AND file_type = 'BILLING'
"""

LATEST_PENDING_FILES_SQL = r"""
SELECT queue_id, stored_name, client, folder, landed_ts
FROM import_queue q
WHERE queue_id = (SELECT max(queue_id) FROM import_queue i WHERE i.stored_name = q.stored_name)
  AND status = 'NEW' AND active = 1 AND file_type = 'BILLING'
"""

FILE_STATUS_SQL = r"""
WITH q AS (SELECT *, container || '/' || folder || '/' || stored_name AS path FROM import_queue),
latest AS (SELECT path, max(queue_id) AS latest_queue_id, count(*) AS registrations,
                  bool_or(status = 'ERROR') AS ever_failed
           FROM q GROUP BY path)
SELECT l.path, l.latest_queue_id, q.status, q.active, q.last_run_ts, q.pipeline_name,
       l.registrations, l.ever_failed
FROM latest l JOIN q ON q.queue_id = l.latest_queue_id
"""

REDELIVERED_FILES_SQL = r"""
SELECT stored_name, count(*) AS registrations, min(landed_ts) AS first_landed,
       max(landed_ts) AS last_landed, list(status ORDER BY queue_id) AS statuses,
       arg_max(status, queue_id) AS latest_status
FROM import_queue GROUP BY stored_name HAVING count(*) > 1
"""

QUEUE_BACKLOG_SQL = r"""
WITH latest AS (
  SELECT * FROM import_queue q
  WHERE queue_id = (SELECT max(queue_id) FROM import_queue i WHERE i.stored_name = q.stored_name)
)
SELECT client, file_type,
  count(*) FILTER (WHERE status = 'NEW' AND active = 1) AS waiting,
  min(landed_ts) FILTER (WHERE status = 'NEW' AND active = 1) AS oldest_waiting,
  count(*) FILTER (WHERE status IN ('VALIDATING', 'LOADING')
                   AND last_run_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 DAY) AS stuck,
  count(*) FILTER (WHERE status = 'ERROR') AS failed
FROM latest GROUP BY client, file_type
"""
