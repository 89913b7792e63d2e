"""Approximate profiles against exact answers computed on the same rows."""

import bisect

from pyspark.sql import functions as F

from feedcheck import jobs
from feedcheck.operators.profiling import LENGTH_COLUMNS
from tests.conftest import data_dir


def test_distinct_bad_values_within_five_percent(spark):
    folder = data_dir("sf0.01")
    f = jobs.union_findings(spark, folder)
    exact = {(r.column_name, r.code): (r.d, r.n) for r in
             f.groupBy("column_name", "code").agg(F.countDistinct("value").alias("d"), F.count("*").alias("n")).collect()}
    for r in jobs.approx_distinct_bad_values(spark, folder).collect():
        d, n = exact[(r.column_name, r.code)]
        assert r.n_findings == n
        assert abs(r.distinct_values - d) <= 0.05 * d


def test_top_bad_values_cover_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    f = jobs.union_findings(spark, folder).filter(F.col("value").isNotNull())
    counts = f.groupBy("column_name", "value").count().collect()
    totals = {r.column_name: r.n for r in f.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    top = {(r.column_name, r.value): r.est_count for r in jobs.approx_top_bad_values(spark, folder).collect()}
    for r in counts:
        if r["count"] > 0.01 * totals[r.column_name] and sum(
            1 for c in counts if c.column_name == r.column_name and c["count"] > 0.01 * totals[r.column_name]
        ) <= 10:
            assert top[(r.column_name, r.value)] == r["count"]


def test_length_quantile_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    b = spark.read.parquet(f"{folder}/billing_records.parquet").select("path", "line_no", *LENGTH_COLUMNS).distinct()
    rows = b.collect()
    for r in jobs.approx_length_quantiles(spark, folder).collect():
        lens = sorted(len(x[r.column_name]) for x in rows if x[r.column_name] not in (None, ""))
        n = len(lens)
        assert r.n == n and r.max_len == lens[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(lens, v), bisect.bisect_right(lens, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
