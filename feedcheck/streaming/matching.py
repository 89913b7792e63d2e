"""Pairs landed files with their registrations while both keep arriving in any order.

Both sides become one stream of facts about a path, and its state is an aggregate of them: has a
file landed, and which registration is the latest. It does not matter which side comes first or
how long the other takes. Each micro-batch writes only the paths whose state changed, under its
own number, so a repeated batch replaces its rows and the latest row of a path is its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators.queue import queue_path
from feedcheck.runtime import run_dir
from feedcheck.sinks.files import path_exists
from feedcheck.tables import Tables

MATCHED, NOT_LANDED, NOT_REGISTERED = "MATCHED", "NOT_LANDED", "NOT_REGISTERED"
REGISTRATION = ["queue_id", "client", "file_type", "landed_ts"]


def path_states(files: list[DataFrame], registrations: DataFrame) -> DataFrame:
    """Per path: whether a file landed, and its registration with the highest ``queue_id``.

    ``files`` are streams (or tables) with a ``path`` per row, ``registrations`` is one of the
    import queue. Rows of one path are combined within each task before they are shuffled.
    """
    # Stored state needs one schema, so the path may be null whichever side a batch brings.
    path = F.nullif(queue_path(), F.lit("")).alias("path")
    known = registrations.select(path, F.lit(False).alias("landed"), F.struct(*REGISTRATION).alias("r"))
    no_registration = F.lit(None).cast(known.schema["r"].dataType).alias("r")
    facts = known
    for landed in files:
        facts = facts.unionByName(landed.select("path", F.lit(True).alias("landed"), no_registration))
    return facts.groupBy("path").agg(F.bool_or("landed").alias("landed"), F.max_by("r", F.col("r.queue_id")).alias("r"))


def match_files(spark: SparkSession, files: list[DataFrame], registrations: DataFrame, out_dir: str) -> DataFrame:
    """Follow the streams until caught up; return every path's state so far.

    Called again with the same ``out_dir``, it goes on where it stopped.
    """
    changes = f"{out_dir.rstrip('/')}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    query = (
        path_states(files, registrations)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, changes):
        return _view(path_states([], spark.createDataFrame([], registrations.schema)))
    latest = F.max_by(F.struct("landed", "r"), F.col("batch_id")).alias("s")
    return _view(spark.read.parquet(changes).groupBy("path").agg(latest).select("path", "s.*"))


def _view(states: DataFrame) -> DataFrame:
    registered = F.col("r").isNotNull()
    state = F.when(registered & F.col("landed"), MATCHED).when(registered, NOT_LANDED).otherwise(NOT_REGISTERED)
    return states.select("path", state.alias("state"), *[f"r.{c}" for c in REGISTRATION])


def match_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which delivered files lack a registration, and which registrations lack their file."""
    t, out = Tables(spark, folder), run_dir(spark, "matched-files")
    for _ in range(2):  # stop once and go on from the checkpoint
        found = match_files(spark, [t.stream("file_lines"), t.stream("billing_records")], t.stream("import_queue"), out)
    return found


# Reference SQL (DuckDB) over file_lines, billing_records and import_queue, used as a test oracle.

MATCH_LANDED_FILES_SQL = """
WITH landed AS (SELECT path FROM file_lines UNION SELECT path FROM billing_records),
q AS (SELECT *, container || '/' || folder || '/' || stored_name AS path FROM import_queue
      QUALIFY row_number() OVER (PARTITION BY container || '/' || folder || '/' || stored_name ORDER BY queue_id DESC) = 1)
SELECT coalesce(l.path, q.path) AS path,
  CASE WHEN l.path IS NULL THEN 'NOT_LANDED' WHEN q.path IS NULL THEN 'NOT_REGISTERED' ELSE 'MATCHED' END AS state,
  q.queue_id, q.client, q.file_type, q.landed_ts
FROM landed l FULL JOIN q ON l.path = q.path
"""
