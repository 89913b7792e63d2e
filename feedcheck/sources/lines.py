"""Delivered text files as lines: numbering, decoding and field splitting.

Input is a table of raw lines (path, byte_offset, raw bytes without the line feed), as
produced by a line-splitting reader. Everything here is built-in Spark expressions:

- Line numbers are ranks of ``byte_offset`` within a path. Files can be huge and very
  uneven, so lines are ranked within fixed byte blocks of a file, and the counts of the
  earlier blocks (a small table) are added as an offset. No task ever holds a whole file.
- Encoding is decided per file: UTF-8 when every line is valid UTF-8, else windows-1252
  (Latin-1 decoding plus the 0x80-0x9F code points of windows-1252).
- Fields split on ';' with double quotes enclosing fields and '""' as an escaped quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.runtime import broadcast_if_small

# Lines are ranked within blocks of this many bytes of a file.
LINE_BLOCK_BYTES = 32 * 1024 * 1024

BOM = "EFBBBF"


def _cp1252_high() -> tuple[str, str]:
    """The 0x80-0x9F bytes as Latin-1 characters and as windows-1252 characters.

    The five bytes windows-1252 leaves undefined keep their Latin-1 meaning.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_LATIN1_HIGH, _CP1252_HIGH = _cp1252_high()

# One field after a ';' (one is prepended to the line): a quoted field that ends at a
# separator or the end of the line, or else everything up to the next ';'.
# Possessive repeats keep the matcher from recursing, however long the field is.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*+)'


def number_lines(lines: DataFrame, block_bytes: int = LINE_BLOCK_BYTES) -> DataFrame:
    """Add ``line_no``: 1 plus the number of lines of the same path at a smaller offset."""
    blocked = lines.withColumn("_blk", F.floor(F.col("byte_offset") / F.lit(block_bytes)))
    counts = blocked.groupBy("path", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("path", "_blk").orderBy("byte_offset")
    ranked = blocked.withColumn("_rank", F.row_number().over(within))
    out = ranked.join(broadcast_if_small(offsets), ["path", "_blk"])
    return out.withColumn("line_no", (F.col("_off") + F.col("_rank")).cast("long")).drop("_blk", "_rank", "_off")


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per path: ``utf8`` (every line valid UTF-8) and the detected class.

    ``detected`` is 'unknown' if any byte is 0x00, else 'ascii' if every byte is below
    0x80, else 'utf-8' if every line is valid UTF-8, else 'windows-1252'.
    """
    latin = F.decode(F.col("raw"), "ISO-8859-1")
    per = lines.groupBy("path").agg(
        F.bool_and(F.is_valid_utf8(F.col("raw"))).alias("utf8"),
        F.bool_or(F.instr(latin, "\u0000") > 0).alias("has_nul"),
        F.bool_or(latin.rlike("[^\\x00-\\x7F]")).alias("non_ascii"),
    )
    detected = (
        F.when(F.col("has_nul"), F.lit("unknown"))
        .when(~F.col("non_ascii"), F.lit("ascii"))
        .when(F.col("utf8"), F.lit("utf-8"))
        .otherwise(F.lit("windows-1252"))
    )
    return per.select("path", "utf8", detected.alias("detected"))


def decode_line(raw: Column, utf8: Column, first: Column) -> Column:
    """Text of one line: BOM dropped from a file's first line, trailing CR removed."""
    has_bom = first & (F.substring(raw, 1, 3) == F.unhex(F.lit(BOM)))
    body = F.when(has_bom, F.substring(raw, F.lit(4), F.length(raw))).otherwise(raw)
    text = F.when(utf8, F.decode(body, "UTF-8")).otherwise(
        F.translate(F.decode(body, "ISO-8859-1"), _LATIN1_HIGH, _CP1252_HIGH)
    )
    return F.regexp_replace(text, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Fields of a ';' line, quotes removed and '""' turned into '"'."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw_fields, unquote)


def decoded_lines(lines: DataFrame, encodings: DataFrame | None = None) -> DataFrame:
    """Numbered, decoded lines: path, byte_offset, line_no, text, blank."""
    enc = encodings if encodings is not None else file_encodings(lines)
    numbered = number_lines(lines)
    j = numbered.join(broadcast_if_small(enc.select("path", "utf8")), "path")
    text = decode_line(F.col("raw"), F.col("utf8"), F.col("byte_offset") == 0)
    return j.select("path", "byte_offset", "line_no", text.alias("text")).withColumn(
        "blank", F.col("text") == F.lit("")
    )


def parsed_lines(lines: DataFrame, encodings: DataFrame | None = None) -> DataFrame:
    """Decoded lines with their fields: path, line_no, blank, fields, n_fields."""
    d = decoded_lines(lines, encodings)
    fields = split_fields(F.col("text"))
    return d.select("path", "line_no", "blank", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields").cast("int")
    )
