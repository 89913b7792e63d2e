"""Splitting of delivered lines into fields."""

from pyspark.sql import functions as F

from feedcheck.operators.filechecks import LandedFiles, check_extension
from feedcheck.sources.lines import split_fields


def test_long_quoted_fields_split(spark):
    inner = ('x;""y' * 20_000)[:100_000].rstrip('"') + "é"
    line = f'1;"{inner}";end'
    row = spark.createDataFrame([(line,)], "t string").select(split_fields(F.col("t")).alias("f")).first()
    assert row.f == ["1", inner.replace('""', '"'), "end"]


def test_extension_check_reads_paths_only(spark, tmp_path):
    spark.createDataFrame([("a.txt", 0, b"x;y")], "path string, byte_offset long, raw binary").write.parquet(str(tmp_path / "lines"))
    files = spark.createDataFrame([("a.txt", ".csv", True)], "path string, extension string, has_header boolean")
    found = check_extension(LandedFiles(spark.read.parquet(str(tmp_path / "lines")), files))
    assert [r.value for r in found.collect()] == [".txt"]
    assert "raw:binary" not in found._jdf.queryExecution().executedPlan().toString()
