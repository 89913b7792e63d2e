"""Delivered text files read in parallel splits: physical lines, and records with line breaks.

Spark cuts large text files into splits and reports where each begins. Lines are counted per
split, and the counts of earlier splits (a small table) give every line its place in the file.

A quoted field may hold line breaks, so a line begins a record only if no quote is open before
it, which depends on all earlier lines. Each task joins the lines that it reads in a row, for
both cases: a quote is open before the first of them, or none is. How such a run changes that
state is a function of two values. These functions, one small row per run, are combined over the
runs of a file and tell which case holds. So lines stay where they are read, only records that
go on in another run are shuffled, and the result does not depend on where files are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedcheck.runtime import broadcast_if_small, materialize
from feedcheck.sources import lines as L

# A line made of whole fields: quoted ones (with what may follow the closing quote) or plain ones.
_WHOLE_FIELD = rb'(?:"[^"]*+(?:""[^"]*+)*+"[^;]*+|(?!")[^;]*+)'
_WHOLE_LINE = re.compile(_WHOLE_FIELD + rb"(?:;" + _WHOLE_FIELD + rb")*+\Z")

SPLIT = ["path", "split"]

_STATE = {"record_if_closed": pa.int64(), "record_if_open": pa.int64(), "open_if_closed": pa.bool_(), "open_if_open": pa.bool_()}
_PIECE = pa.schema({"path": pa.string(), "run": pa.int64(), "line_no": pa.int64(), "raw": pa.binary(), **_STATE})


def _relative(path: Column, folder: str) -> Column:
    """The file's path below ``folder``, its percent codes decoded."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    root = folder.split(":", 1)[-1].strip("/") + "/"
    return F.substring(plain, F.instr(plain, root) + len(root), F.length(plain))


def _read_text(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """The lines of the text files below ``folder``, with their split and their order in it."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(folder)
    return text.select(
        _relative(F.col("_metadata.file_path"), folder).alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("_file_bytes"), F.monotonically_increasing_id().alias("_at"),
        F.col("value").cast("binary").alias("raw"),
    )


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every physical line of the text files below ``folder``.

    Returns ``path`` (relative to ``folder``), ``line_no`` from 1, ``byte_offset`` where the line
    begins, ``raw`` (its bytes without the line feed; a carriage return stays) and ``split``, the
    offset at which its split begins. A byte-order mark is dropped. The lines are written once to
    the shared folder, so that their numbers stay the same however often they are read. Empty
    files have no lines.
    """
    return _numbered(materialize(_read_text(spark, folder, glob), "text-lines"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Give the lines of ``_read_text`` their place in the file."""
    size = F.length("raw") + 1
    splits = lines.groupBy(*SPLIT).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(size).alias("_bytes"), F.min("_at").alias("_first"), F.max("_file_bytes").alias("_whole")
    )
    file = Window.partitionBy("path")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.when(F.sum("_bytes").over(file) < F.col("_whole"), 3).otherwise(0)  # the dropped byte-order mark
    splits = splits.select(
        *SPLIT, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines"),
        (F.coalesce(F.sum("_bytes").over(before), F.lit(0)) + mark).alias("_start"), mark.alias("_mark"),
    )
    splits = materialize(splits, "text-splits")
    # The lines of a split are numbered without a gap, in the order in which they were read.
    found = lines.join(broadcast_if_small(splits), SPLIT).withColumn("line_no", F.col("_lines") + F.col("_at") - F.col("_first") + 1)
    earlier = Window.partitionBy(*SPLIT).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.sum(size).over(earlier), F.lit(0))
    first = F.col("line_no") == 1
    return found.select("path", "line_no", F.when(first, 0).otherwise(offset).cast("long").alias("byte_offset"), "raw", "split")


def _with_state(runs: DataFrame) -> DataFrame:
    """Add ``_fixed_after`` and ``_flips_after``: the steps of a file up to each run combined.

    A step sets whether a quote is open (``_fixed`` not null), turns that round (``_flips``) or
    keeps it. Of a row of steps, the last one that sets it and the turns since then matter.
    """
    until = Window.partitionBy("path").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    last_set = F.when(F.col("_fixed").isNotNull(), F.struct(F.col("_fixed").alias("to"), F.col("_turns").alias("turns")))
    odd = F.pmod(F.col("_turns") - F.coalesce("_set.turns", F.lit(0)), F.lit(2)) == 1
    return (
        runs.withColumn("_turns", F.sum(F.when(F.col("_fixed").isNull() & F.col("_flips"), 1).otherwise(0)).over(until))
        .withColumn("_set", F.last(last_set, ignorenulls=True).over(until))
        .withColumn("_fixed_after", F.when(F.col("_set").isNotNull(), F.col("_set.to") != odd))
        .withColumn("_flips_after", F.col("_set").isNull() & odd)
        .drop("_turns", "_set")
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines to pieces of records, in both cases: no quote is open before their run, or one is.

    A run is a row of lines of one file, named after its first. Of each piece, ``record`` is the
    line at which its record begins (null: before the run) and ``open`` whether a quote is open
    after it. Lines are joined if they belong together in both cases; pieces end with their batch.
    """
    path = expected = None
    for batch in batches:
        pieces = []
        for file, line_no, raw in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if file != path or line_no != expected:
                path, run = file, line_no
                record_if_closed = record_if_open = None
                if_closed, if_open = False, line_no > 1
            expected = line_no + 1
            goes_on = if_closed and if_open and pieces
            if not if_closed:
                record_if_closed = line_no
            if not if_open:
                record_if_open = line_no
            if b'"' in raw:
                after = not _WHOLE_LINE.match(raw), not _WHOLE_LINE.match(b'"' + raw)
                if_closed, if_open = after[if_closed], after[if_open]
            if goes_on:
                pieces[-1][3].append(raw)
                pieces[-1][6:] = if_closed, if_open
            else:
                pieces.append([path, run, line_no, [raw], record_if_closed, record_if_open, if_closed, if_open])
        if pieces:
            columns = [list(column) for column in zip(*pieces, strict=True)]
            columns[3] = [b"\n".join(raws) for raws in columns[3]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types, strict=True)], schema=_PIECE)


def read_records(lines: DataFrame) -> DataFrame:
    """Join the lines of ``read_lines`` to records: ``path``, ``line_no`` and ``raw``.

    A record ends at the first line break outside quotes; ``line_no`` is its first physical line
    and ``raw`` its bytes, inner line feeds included. Quotes count as in the usual csv dialect: a
    field is quoted if it begins with a quote, a doubled quote stands for one, and quotes inside
    plain fields are text. A quote left open makes the rest of the file one record.
    """
    # Lines mostly come in order, which makes this sort cheap; a join by shuffle would mix them.
    ordered = lines.select("path", "line_no", "raw").sortWithinPartitions("path", "line_no")
    schema = "path string, run long, line_no long, raw binary, record_if_closed long, record_if_open long, open_if_closed boolean, open_if_open boolean"
    pieces = materialize(ordered.mapInArrow(_join_lines, schema), "record-pieces")

    runs = pieces.groupBy("path", "run").agg(F.max_by(F.struct(*_STATE), "line_no").alias("_last")).select("path", "run", "_last.*")
    runs = runs.withColumns({
        "_fixed": F.when(F.col("open_if_closed") == F.col("open_if_open"), F.col("open_if_closed")),
        "_flips": F.col("open_if_closed") & ~F.col("open_if_open"),
    })
    file = Window.partitionBy("path").orderBy("run")
    runs = _with_state(runs).withColumn("_open", F.coalesce(F.lag(F.coalesce("_fixed_after", "_flips_after")).over(file), F.lit(False)))
    record = F.when(F.col("_open"), F.col("record_if_open")).otherwise(F.col("record_if_closed"))
    carried = F.last(record, ignorenulls=True).over(file.rowsBetween(Window.unboundedPreceding, -1))
    runs = materialize(runs.select("path", "run", "_open", carried.alias("_carried")), "run-states")

    open_after = F.when(F.col("_open"), F.col("open_if_open")).otherwise(F.col("open_if_closed"))
    placed = pieces.join(broadcast_if_small(runs), ["path", "run"]).withColumn("_record", F.coalesce(record, "_carried"))
    whole = (F.col("_record") == F.col("line_no")) & ~open_after
    # Only records that go on in another piece meet their other pieces.
    cut = placed.where(~whole).groupBy("path", F.col("_record").alias("line_no")).agg(_joined("line_no", "raw"))
    return placed.where(whole).select("path", "line_no", "raw").unionByName(cut)


def _joined(order: str, raw: str) -> Column:
    """The pieces of a record in order, with the line feeds between them."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(order), F.col(raw).cast("string").alias("text"))))
    return F.array_join(parts["text"], "\n").cast("binary").alias(raw)


def read_rows(spark: SparkSession, folder: str, columns: tuple[str, ...], glob: str = "*") -> DataFrame:
    """Data records of the header-first ';' files below ``folder`` as ``path, line_no`` and ``columns``.

    Each file's first record names its fields, in any order. Fields of other names are left out;
    empty fields and columns that a file lacks are null. Encodings are detected per file. Blank
    lines give no row.
    """
    found = read_records(_numbered(_read_text(spark, folder, glob)))
    encodings = broadcast_if_small(materialize(L.file_encodings(found).select("path", "utf8"), "encodings"))
    text = L.decode_line(F.col("raw"), F.col("utf8"), F.col("line_no") == 1)
    records = found.join(encodings, "path").select("path", "line_no", text.alias("text"))
    names = records.where("line_no = 1").select("path", L.split_fields(F.col("text")).alias("_names"))
    places = names.select("path", *[F.array_position("_names", c).cast("int").alias(f"_{c}") for c in columns])
    data = records.where("line_no > 1 AND text <> ''").select("path", "line_no", L.split_fields(F.col("text")).alias("_fields"))
    field = {c: F.when(F.col(f"_{c}") > 0, F.nullif(F.get("_fields", F.col(f"_{c}") - 1), F.lit(""))) for c in columns}
    return data.join(broadcast_if_small(places), "path").select("path", "line_no", *[f.alias(c) for c, f in field.items()])
