"""Session-level helpers: work folders, size-checked broadcasts and SQL conf scopes."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a lookup side is left to the planner (sort-merge or AQE) instead of
# being broadcast. Lookup sides here are per-file or per-catalogue tables.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check runs a bounded ``limit(max_rows + 1).count()``, so it never scans more
    than needed. Larger sides are returned unchanged and joined by a shuffle, where
    adaptive execution can still split skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, keys: tuple[str, ...], min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer partitions than that.

    A table stored as one small file or row group scans as one task; hashing its rows
    on ``keys`` (a row identity, so the spread is even) lets every core work on them,
    and later aggregations keyed by a superset of ``keys`` need no further shuffle.
    Scans of large tables already have many splits and are returned unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables this library writes: the cluster's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is taken and registered as the checkpoint folder. On a cluster the
    setting must be given, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's tables")
    folder = tempfile.mkdtemp(prefix="feedcheck-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to this call."""
    base = shared_dir(spark)
    path = base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder in the shared folder and read it back.

    Used for intermediate results that several steps read: the lineage is cut, the work
    is not repeated, and nothing depends on executor-local cache surviving. Rows that differ in
    the columns ``by`` are stored apart, so that steps which need only some of them read no others.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if by else df.sparkSession.read.parquet(path)


@contextlib.contextmanager
def sql_conf(spark: SparkSession, **settings: str):
    """Set SQL confs for the duration of a block and restore the caller's values.

    Expressions capture ANSI mode when they are analysed, so a plan built inside the
    block keeps its behaviour after the block ends.
    """
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
