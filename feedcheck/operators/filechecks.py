"""Checks on delivered text files before any row rule: extension, encoding, header, keys.

Every check runs over a whole landing area in one job. Per-file facts (encoding,
header fields) come from aggregates keyed by path, joined back to the lines only when
lines are needed. Files are tied to their current layout through the queue
(``catalog.file_layouts``); files without a layout give no rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.runtime import BROADCAST_MAX_ROWS, broadcast_if_small, materialize
from feedcheck.sources import lines as L

BAD_EXTENSION = "BAD_EXTENSION"
BAD_ENCODING = "BAD_ENCODING"
MISSING_COLUMN = "MISSING_COLUMN"
MISSING_KEY_COLUMN = "MISSING_KEY_COLUMN"
BAD_COLUMN_COUNT = "BAD_COLUMN_COUNT"
RAGGED_ROW = "RAGGED_ROW"


def suffix(path: Column) -> Column:
    """The path from its last '.' on, as delivered ('' when there is none)."""
    return F.when(F.instr(path, ".") > 0, F.concat(F.lit("."), F.substring_index(path, ".", -1))).otherwise(
        F.lit("")
    )


class LandedFiles:
    """The raw lines of a landing area tied to layouts; each shared fact is made on first use.

    ``file_map`` is ``catalog.file_layouts`` (one row per registered path with a layout).
    """

    def __init__(self, lines: DataFrame, file_map: DataFrame):
        self.lines = lines
        self.file_map = file_map

    def with_layouts(self, file_map: DataFrame) -> LandedFiles:
        """The same lines, encodings and fields tied to other layouts."""
        other = LandedFiles(self.lines, file_map)
        other.encodings, other.parsed = self.encodings, self.parsed
        return other

    @cached_property
    def delivered(self) -> DataFrame:
        """Layouts of the files that have lines; needs only the lines' paths."""
        return self.file_map.join(self.lines.select("path").distinct(), "path", "left_semi")

    @cached_property
    def _small(self) -> bool:
        """One size check for every per-file table of the run (none has more rows)."""
        return self.delivered.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    @cached_property
    def encodings(self) -> DataFrame:
        """Detected encoding per file, written once."""
        return materialize(L.file_encodings(self.lines), "encodings")

    @cached_property
    def files(self) -> DataFrame:
        """Layouts with each file's detected encoding."""
        return self.per_file(self.file_map.join(self.encodings.select("path", "detected"), "path"))

    @cached_property
    def parsed(self) -> DataFrame:
        """All lines numbered and split, written once."""
        return materialize(L.parsed_lines(self.lines, self.encodings), "parsed-lines")

    @cached_property
    def first_lines(self) -> DataFrame:
        """``path`` and ``header``, the fields of each file's first line."""
        first = self.lines.filter(F.col("byte_offset") == 0).join(self.per_file(self.encodings.select("path", "utf8")), "path")
        return first.select("path", L.split_fields(L.decode_line(F.col("raw"), F.col("utf8"), F.lit(True))).alias("header"))

    def per_file(self, df: DataFrame) -> DataFrame:
        """``df`` (at most one row per file of the run) marked for broadcast when the
        run's file list is small enough."""
        return F.broadcast(df) if self._small else df

    def extension_ok(self) -> DataFrame:
        """path, value (suffix), extension_ok."""
        s = suffix(F.col("path"))
        return self.delivered.select("path", s.alias("value"), (F.lower(s) == F.col("extension")).alias("extension_ok"))

    def headers(self) -> DataFrame:
        """Per file of a header layout: the first line's fields as ``header``."""
        columns = ["path", "layout_id", "header_columns", "key_columns", "header", "extension"]
        return self.per_file(self.delivered.filter("has_header").join(self.first_lines, "path").select(*columns))

    def data_lines(self, has_header: bool) -> DataFrame:
        """Non-blank data lines of files whose layout has (or lacks) a header."""
        files = self.files.filter(F.col("has_header") == F.lit(has_header)).select(
            "path", "layout_id", "header_columns", "extension"
        )
        d = self.parsed.filter(~F.col("blank")).join(files, "path")
        return d.filter(F.col("line_no") > 1) if has_header else d


def check_extension(landed: LandedFiles) -> DataFrame:
    """Files whose suffix, lower-cased, is not the layout's extension."""
    return landed.extension_ok().filter(~F.col("extension_ok")).select(
        "path", "value", F.lit(BAD_EXTENSION).alias("code")
    )


def check_encoding(landed: LandedFiles) -> DataFrame:
    """Detected against expected encoding per file; ASCII satisfies either."""
    ok = (F.col("detected") == F.col("encoding")) | (F.col("detected") == F.lit("ascii"))
    return landed.files.select("path", "detected", F.col("encoding").alias("expected"), ok.alias("ok"))


def check_missing_columns(landed: LandedFiles) -> DataFrame:
    """Layout columns not exactly equal to any header field."""
    h = landed.headers()
    return h.select("path", F.explode(F.array_except("header_columns", "header")).alias("column_name")).select(
        "path", "column_name", F.lit(MISSING_COLUMN).alias("code")
    )


def check_key_columns(landed: LandedFiles) -> DataFrame:
    """Key columns the header does not carry; such files get no duplicate-key check."""
    h = landed.headers()
    return h.select("path", F.explode(F.array_except("key_columns", "header")).alias("column_name")).select(
        "path", "column_name", F.lit(MISSING_KEY_COLUMN).alias("code")
    )


def check_column_count(landed: LandedFiles) -> DataFrame:
    """BAD_COLUMN_COUNT for a header of the wrong width; RAGGED_ROW per data line whose
    width differs from the header's (or, without a header, the layout's)."""
    h = landed.headers().select(
        "path",
        F.size("header").cast("int").alias("n_header"),
        F.size("header_columns").cast("int").alias("n_layout"),
    )
    bad_header = h.filter(F.col("n_header") != F.col("n_layout")).select(
        "path",
        F.lit(None).cast("long").alias("line_no"),
        F.lit(BAD_COLUMN_COUNT).alias("code"),
        F.col("n_header").alias("n_fields"),
        F.col("n_layout").alias("expected"),
    )
    with_header = landed.data_lines(True).join(h.select("path", F.col("n_header").alias("expected")), "path")
    without = landed.data_lines(False).withColumn("expected", F.size("header_columns").cast("int"))
    ragged = with_header.select("path", "line_no", "n_fields", "expected").unionByName(
        without.select("path", "line_no", "n_fields", "expected")
    )
    ragged = ragged.filter(F.col("n_fields") != F.col("expected")).select(
        "path", "line_no", F.lit(RAGGED_ROW).alias("code"), "n_fields", "expected"
    )
    return bad_header.unionByName(ragged)


def scan_numbered(lines: DataFrame) -> DataFrame:
    """Every physical line with its 1-based number within its file."""
    return L.number_lines(lines.select("path", "byte_offset")).select("path", "byte_offset", "line_no")


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, bytes, longest line, BOM and CRLF use."""
    raw = F.col("raw")
    n = F.length(raw)
    ends_cr = F.substring(raw, -1, 1) == F.unhex(F.lit("0D"))
    blank = (n == 0) | ((n == 1) & ends_cr)
    bom = (F.col("byte_offset") == 0) & (F.substring(raw, 1, 3) == F.unhex(F.lit(L.BOM)))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("blank_lines"),
        (F.sum(n) + F.count(F.lit(1))).cast("long").alias("total_bytes"),
        F.max(n).cast("int").alias("max_line_bytes"),
        F.coalesce(F.bool_or(bom), F.lit(False)).alias("has_bom"),
        F.coalesce(F.bool_or(ends_cr), F.lit(False)).alias("uses_crlf"),
    )


def group_files_by_header(lines: DataFrame) -> DataFrame:
    """Files grouped by their exact decoded first line."""
    enc = L.file_encodings(lines)
    first = lines.filter(F.col("byte_offset") == 0).join(broadcast_if_small(enc.select("path", "utf8")), "path")
    text = L.decode_line(F.col("raw"), F.col("utf8"), F.lit(True))
    return (
        first.select("path", text.alias("header"))
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
    )


# Reference SQL (DuckDB) over file_lines, used as test oracles.

SCAN_NUMBERED_SQL = r"""
SELECT path, byte_offset, row_number() OVER (PARTITION BY path ORDER BY byte_offset) AS line_no
FROM file_lines
"""

FILE_LINE_STATS_SQL = r"""
SELECT path, count(*) AS n_lines,
  count(*) FILTER (WHERE octet_length(raw) = 0 OR raw = '\x0D'::BLOB) AS blank_lines,
  sum(octet_length(raw)) + count(*) AS total_bytes,
  CAST(max(octet_length(raw)) AS INTEGER) AS max_line_bytes,
  coalesce(bool_or(byte_offset = 0 AND substr(hex(raw), 1, 6) = 'EFBBBF'), false) AS has_bom,
  coalesce(bool_or(right(hex(raw), 2) = '0D'), false) AS uses_crlf
FROM file_lines GROUP BY path
"""
