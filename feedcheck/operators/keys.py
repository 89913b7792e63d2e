"""Key checks and the keyed upsert of billing lines.

Key values are compared exactly as text: NULL groups with NULL and '' with '', and ''
differs from NULL. Counting distinct lines per key is done in two aggregations: first
(path, key, line_no), which spreads evenly, then (path, key) with map-side partial
counts, so a key held by a third of all lines never reaches one task as raw rows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.functions.rules import is_missing
from feedcheck.runtime import broadcast_if_small
from feedcheck.sinks.files import path_exists
from feedcheck.tables import BILLING_COLUMNS

DEFAULT_KEY = ("invoice_id", "item_no")
# A key on more lines than this is hot. There is at most one such key per that many lines,
# which bounds what is broadcast.
HOT_LINES = 1_000_000


def key_line_counts(rows: DataFrame, key: Sequence[str] = DEFAULT_KEY, scope: Sequence[str] = ("path",)) -> DataFrame:
    """Distinct lines per (scope, key): columns scope..., key..., n_lines."""
    per_line = rows.select(*scope, *key, "line_no").distinct()
    return per_line.groupBy(*scope, *key).agg(F.count(F.lit(1)).alias("n_lines"))


def duplicate_keys(rows: DataFrame, key: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Per path, key values found on more than one distinct line, with that count."""
    return key_line_counts(rows, key).filter(F.col("n_lines") > 1)


def duplicate_rows(rows: DataFrame, key: Sequence[str] = DEFAULT_KEY, hot_lines: int = HOT_LINES) -> DataFrame:
    """Every distinct line whose key repeats within its path; ``key_lines`` is the count.

    Lines are shuffled by key to meet their count, except those of hot keys: their counts
    are sent to the lines, so that no task receives all lines of one key.
    """
    lines = rows.select("path", *key, "line_no").distinct()
    names = [f"_{c}" for c in ("path", *key)]
    dups = duplicate_keys(rows, key).toDF(*names, "key_lines")
    hot = F.broadcast(dups.filter(F.col("key_lines") > hot_lines))
    same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("path", *key)])
    cold = lines.join(hot, same, "left_anti").join(dups.filter(F.col("key_lines") <= hot_lines), same)
    return lines.join(hot, same).unionByName(cold).select("path", "line_no", *key, "key_lines")


def layout_key_lines(rows: DataFrame, files: DataFrame, per_file: Callable = broadcast_if_small) -> DataFrame:
    """Distinct lines with the values of their own layout's key columns: path, key_columns,
    key_values, line_no.

    All layouts are served by one pass over ``rows``. ``files`` holds path and key_columns;
    files whose key names a column outside the billing columns are left out.
    """
    files = files.select("path", "key_columns").distinct()
    # Column names of the catalogue, so bounded; only these are read from the rows.
    named = {r.c for r in files.select(F.explode("key_columns").alias("c")).distinct().collect()}
    used = [c for c in BILLING_COLUMNS if c in named]
    names = F.array(*[F.lit(c) for c in used]).cast("array<string>")
    fields = F.array(*[F.col(c) for c in used]).cast("array<string>")
    own = files.filter(F.size(F.array_except("key_columns", names)) == 0)
    own = own.withColumn("_at", F.transform("key_columns", lambda c: F.array_position(names, c).cast("int")))
    values = F.transform("_at", lambda at: F.element_at(fields, at)).alias("key_values")
    return rows.select("path", "line_no", *used).join(per_file(own), "path").select("path", "key_columns", values, "line_no").distinct()


def repeated_layout_keys(key_lines: DataFrame) -> DataFrame:
    """Key values found on more than one of the ``layout_key_lines``, with ``n_lines`` and
    ``first_line``."""
    counts = key_lines.groupBy("path", "key_columns", "key_values").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line")
    )
    return counts.filter(F.col("n_lines") > 1)


def cross_file_duplicate_keys(rows: DataFrame, files: DataFrame, key: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """Keys delivered in two or more distinct files of the same feed (client, file_type).

    Lines with a missing key part are left out; ``paths`` is sorted ascending.
    """
    present = rows
    for c in key:
        present = present.filter(~is_missing(F.col(c)))
    tagged = present.select("path", *key).join(broadcast_if_small(files.select("path", "client", "file_type")), "path")
    per_file = tagged.select("client", "file_type", *key, "path").distinct()
    return (
        per_file.groupBy("client", "file_type", *key)
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("n_files") >= 2)
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per key: the ``keep`` columns of the row with the greatest ``order`` tuple."""
    pick = F.max_by(F.struct(*[c for c in keep if c not in key]), F.struct(*order)).alias("r")
    out = rows.groupBy(*key).agg(pick)
    return out.select(*key, *[F.col("r")[c].alias(c) for c in keep if c not in key])


MERGE_KEY = ("client", "file_type", "invoice_id", "item_no")
MERGE_ORDER = ("queue_id", "line_no")
MERGE_VALUES = ("amount", "status", "customer_code")


def merge_source(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Billing lines tied to their feed and latest registration, complete keys only."""
    tagged = rows.join(broadcast_if_small(files.select("path", "client", "file_type", "queue_id")), "path")
    for c in ("invoice_id", "item_no"):
        tagged = tagged.filter(~is_missing(F.col(c)))
    keep = [*MERGE_KEY, "path", "line_no", *MERGE_VALUES, "queue_id"]
    return latest_per_key(tagged.select(*keep), MERGE_KEY, MERGE_ORDER, keep)


def upsert(spark, source: DataFrame, target_path: str, staging_path: str) -> DataFrame:
    """Merge ``source`` into the Parquet table at ``target_path``, latest delivery winning.

    The table is partitioned by feed and read with its own types, so that names made of
    digits stay text. Only feeds present in ``source`` are read and
    rewritten (dynamic partition overwrite). The merged feeds are first written to
    ``staging_path`` so the target is never read and overwritten by one job.
    Merging the same source twice leaves the table unchanged.
    """
    keep = [*MERGE_KEY, "path", "line_no", *MERGE_VALUES, "queue_id"]
    combined = source.select(*keep)
    if path_exists(spark, target_path):
        existing = spark.read.schema(combined.schema).parquet(target_path).select(*keep)
        feeds = source.select("client", "file_type").distinct()
        existing = existing.join(F.broadcast(feeds), ["client", "file_type"], "left_semi")
        combined = combined.unionByName(existing)
    merged = latest_per_key(combined, MERGE_KEY, MERGE_ORDER, keep)
    merged.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(merged.schema).parquet(staging_path)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("client", "file_type")
        .parquet(target_path)
    )
    return spark.read.schema(merged.schema).parquet(target_path)


# Reference SQL (DuckDB) over billing_records, used as test oracles. IS NOT DISTINCT
# FROM makes NULL keys group and match together.

DUPLICATE_KEYS_SQL = r"""
SELECT path, invoice_id, item_no, count(DISTINCT line_no) AS n_lines
FROM billing_records GROUP BY path, invoice_id, item_no
HAVING count(DISTINCT line_no) > 1
"""

DUPLICATE_ROWS_SQL = r"""
WITH k AS (
  SELECT path, invoice_id, item_no, count(DISTINCT line_no) AS n
  FROM billing_records GROUP BY path, invoice_id, item_no HAVING count(DISTINCT line_no) > 1
), l AS (SELECT DISTINCT path, line_no, invoice_id, item_no FROM billing_records)
SELECT l.path, l.line_no, l.invoice_id, l.item_no, k.n AS key_lines
FROM l JOIN k ON l.path = k.path AND l.invoice_id IS NOT DISTINCT FROM k.invoice_id
              AND l.item_no IS NOT DISTINCT FROM k.item_no
"""
