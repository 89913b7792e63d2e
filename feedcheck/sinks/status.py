"""Append-only status events for queue rows, and the queue's effective state.

The import queue is an input the pipeline does not rewrite. Each processing step
appends an event (file_id = queue_id, seq, status, event_ts, pipeline, trigger, error); the
latest event per file overrides the queue's own status. This is what makes a batch
restartable: a file whose latest event is DONE or ERROR is not picked again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedcheck.sinks.files import path_exists

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
FINISHED = ("DONE", "ERROR")


class StatusLog:
    """Status events stored as a Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, pipeline: str, trigger: str):
        self.spark = spark
        self.path = path
        self.pipeline = pipeline
        self.trigger = trigger
        self._seq = 0

    def _next_seq(self) -> int:
        # Microseconds of wall time plus a counter: increasing across runs and within one.
        self._seq += 1
        return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000) * 100 + self._seq % 100

    def record(self, file_ids: DataFrame, status: str, at: dt.datetime | None = None, error: str | None = None) -> None:
        """Append one event with ``status`` for every ``queue_id`` in ``file_ids``; ``error`` says why."""
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        seq = self._next_seq()
        events = file_ids.select(
            F.col("queue_id").cast("long").alias("file_id"),
            F.lit(seq).cast("long").alias("seq"),
            F.lit(status).alias("status"),
            F.expr(f"TIMESTAMP_NTZ'{at:%Y-%m-%d %H:%M:%S.%f}'").alias("event_ts"),
            F.lit(self.pipeline).alias("pipeline"),
            F.lit(self.trigger).alias("trigger"),
            F.lit(error).cast("string").alias("error"),
        )
        events.write.mode("append").parquet(self.path)

    def events(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], EVENT_SCHEMA)

    def latest(self) -> DataFrame:
        """The latest event per file: file_id, status, event_ts."""
        e = self.events()
        return e.groupBy("file_id").agg(
            F.max_by(F.struct("status", "event_ts"), "seq").alias("s")
        ).select("file_id", F.col("s.status").alias("status"), F.col("s.event_ts").alias("event_ts"))

    def finished(self) -> DataFrame:
        """file_id of every file whose latest event is DONE or ERROR."""
        return self.latest().filter(F.col("status").isin(*FINISHED)).select("file_id")
