"""Running aggregates over streams of billing rows and queue registrations.

Both streams are stateful Structured Streaming queries with checkpoints, so a stopped
query restarts where it left off without counting anything twice:

- Rule counts: single-rule findings are de-duplicated on (path, line_no, column_name,
  code) in streaming state (a line that arrives twice counts once), then counted per
  (column_name, code). The de-duplication state holds one key per finding; on large
  streams use the RocksDB state store provider.
- Queue state: per path, the registration with the highest queue_id seen so far, plus
  registration counts; rows may arrive in any order.

Results are written by ``foreachBatch`` as a complete table (overwrite), so readers
always see one consistent version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.operators import queue as Q
from feedcheck.operators.rules import FINDING_KEY, all_default_checks, apply_checks
from feedcheck.runtime import run_dir
from feedcheck.tables import Tables


def _overwrite_sink(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def _run_complete(agg: DataFrame, checkpoint: str, target: str) -> None:
    q = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_sink(target))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def rule_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming (column_name, code, n_findings) over single-rule findings of distinct lines."""
    findings = apply_checks(stream, all_default_checks(), distinct=False)
    return (
        findings.dropDuplicates(list(FINDING_KEY))
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("n_findings"))
    )


def streaming_rule_counts(spark: SparkSession, stream: DataFrame, checkpoint: str, target: str) -> DataFrame:
    """Run the rule-count stream over a stream of billing rows until caught up."""
    _run_complete(rule_counts_stream(stream), checkpoint, target)
    return spark.read.parquet(target)


def queue_state_stream(stream: DataFrame) -> DataFrame:
    """Streaming per-path state: the latest registration's fields and history counts."""
    q = stream.withColumn("path", Q.queue_path())
    state = F.struct("status", "active", "last_run_ts", "pipeline_name")
    return q.groupBy("path").agg(
        F.max("queue_id").alias("latest_queue_id"),
        F.max_by(state, F.col("queue_id")).alias("s"),
        F.count(F.lit(1)).alias("registrations"),
        F.max(F.when(F.col("status") == F.lit(Q.ERROR), 1).otherwise(0)).alias("_failed"),
    )


def _queue_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "path",
        "latest_queue_id",
        F.col("s.status").alias("status"),
        F.col("s.active").alias("active"),
        F.col("s.last_run_ts").alias("last_run_ts"),
        F.col("s.pipeline_name").alias("pipeline_name"),
        "registrations",
        (F.col("_failed") == 1).alias("ever_failed"),
    )


def queue_status_stream(spark: SparkSession, stream: DataFrame, checkpoint: str, target: str) -> DataFrame:
    """Run the queue-state stream over a stream of queue rows until caught up."""
    _run_complete(queue_state_stream(stream), checkpoint, target)
    return _queue_state_view(spark.read.parquet(target))


def streaming_rule_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream billing_records, stop, restart on the same checkpoint, and read the counts."""
    t = Tables(spark, folder)
    base = run_dir(spark, "rule-counts")
    for _ in range(2):
        out = streaming_rule_counts(spark, t.stream("billing_records"), f"{base}/checkpoint", f"{base}/counts")
    return out


def queue_status_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream import_queue, stop, restart on the same checkpoint, and read the state."""
    t = Tables(spark, folder)
    base = run_dir(spark, "queue-state")
    for _ in range(2):
        out = queue_status_stream(spark, t.stream("import_queue"), f"{base}/checkpoint", f"{base}/state")
    return out
