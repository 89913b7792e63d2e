"""SentencePiece encoding and decoding, with giant texts cut into chunks.

The true encoding of a text is its only sequence of pieces in which every neighbouring pair
stands as the model would encode it. Chunks overlap, and a chunk's boundary states are the
pieces (position and id) in an overlap. Its transfer matrix from entry to exit states has
weight 0 between states on its own path and minus infinity elsewhere. Max-plus products of
such matrices are associative; a state survives a boundary if its weight is 0 on both sides,
that is, if both chunks hold it. Each chunk then cuts its own path at the states chosen.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.llm.encoding import piece_encoder, text_slices
from feedcheck.runtime import materialize

CHUNK = 50_000
OVERLAP = 400


@functools.cache
def piece_model(path: str):
    """Model, code points covered by each piece, and the piece that is a single space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    sizes = [len(p) for p in pieces]
    for i, piece in enumerate(pieces):
        if model.is_byte(i):  # the bytes that follow a character's first one cover nothing
            sizes[i] = int(not 0x80 <= int(piece[3:5], 16) < 0xC0)
    return model, np.array(sizes), model.piece_to_id("▁")


def begins(ids: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """Where each piece of a chunk begins in its text; all bytes of a character begin with it."""
    return start - 1 + np.cumsum(sizes[ids]) - np.maximum(sizes[ids], 1)


def states(ids: np.ndarray, sizes: np.ndarray, start: int, low: int, high: int) -> list[int]:
    """Pieces of an encoded chunk that begin in [low, high), as position * 2**20 + id.

    ``start`` is the chunk's place in its text. The space that the model adds in front, and
    the pieces that could owe their form to it or lack their whole left side, are left out.
    """
    at = begins(ids, sizes, start)
    inside = (at >= max(low, start + 1)) & (at < high) & (sizes[ids] > 0)
    return ((at[inside] << 20) | ids[inside]).tolist()


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Piece ids of every whole text, one row per chunk.

    Returns ``doc_id``, ``chunk`` from 0, ``start`` (ids of the document before it),
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit), ``first_char`` and ``n_chars``.
    Joined in order, a document's ids are those that the model gives for the whole text.
    Only texts of more than ``chunk`` code points are cut; their chunks are dealt over all
    tasks. If two chunks share no state the text is encoded whole. Null and empty texts give
    one row without ids. ``doc_id`` must be unique.
    """
    size = F.char_length(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", "text", size.cast("long").alias("n_chars"))
    kind = dict(docs.dtypes)["doc_id"]

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_encoder(model_file)
        sizes = piece_model(model_file)[1]
        for batch in batches:
            names = batch.schema.names
            for part in text_slices(batch, "text"):
                row = {name: part.column(name).to_pylist() for name in names}
                found = coder(row["text"])
                out = {"doc_id": row["doc_id"], "chunk": row.get("chunk", [0] * len(found)), "n_chars": row["n_chars"], "ids": found, "entry": [], "exit": []}
                for number, ids in zip(out["chunk"], found, strict=True):
                    ids, start = np.frombuffer(ids, "<u4").astype(np.int64), number * chunk
                    whole = "chunk" not in row
                    out["entry"].append([] if whole else states(ids, sizes, start, start, start + overlap))
                    out["exit"].append([] if whole else states(ids, sizes, start, start + chunk, start + chunk + overlap))
                types = (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out.values(), types, strict=True)], names=list(out))

    schema = f"doc_id {kind}, chunk long, n_chars long, ids binary, entry array<long>, exit array<long>"
    plain = rows.where(F.col("n_chars") <= chunk).mapInArrow(ids_of, schema)
    starts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n_chars") - 1) / chunk)))
    cut = rows.where(F.col("n_chars") > chunk).select("doc_id", "n_chars", "text", starts.alias("chunk"))
    cut = cut.select("doc_id", "n_chars", "chunk", F.expr(f"substring(text, cast(chunk * {chunk} + 1 as int), {chunk + overlap})").alias("text"))
    parts = materialize(cut.repartition("doc_id", "chunk").mapInArrow(ids_of, schema), "chunks")

    before = parts.select("doc_id", (F.col("chunk") + 1).alias("chunk"), F.col("exit").alias("left"))
    borders = parts.select("doc_id", "chunk", "entry").join(before, ["doc_id", "chunk"])
    borders = materialize(borders.select("doc_id", "chunk", F.array_min(F.array_intersect("entry", "left")).alias("state")), "borders")
    broken = borders.where("state is null").select("doc_id").distinct()
    starting = borders.select("doc_id", "chunk", F.col("state").alias("from_state"))
    ending = borders.select("doc_id", (F.col("chunk") - 1).alias("chunk"), F.col("state").alias("to_state"))
    fine = parts.join(broken, "doc_id", "left_anti").join(starting, ["doc_id", "chunk"], "left").join(ending, ["doc_id", "chunk"], "left")

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = piece_model(model_file)[1]
        for batch in batches:
            ids_out, first_out, chars_out = [], [], []
            for number, chars, ids, start, end in zip(*(batch.column(c).to_pylist() for c in ("chunk", "n_chars", "ids", "from_state", "to_state")), strict=True):
                ids = np.frombuffer(ids, "<u4")
                begin = begins(ids, sizes, number * chunk)
                first = 0 if start is None else start >> 20
                last = chars if end is None else end >> 20
                low = 0 if start is None else int(np.searchsorted(begin, first))
                high = len(ids) if end is None else int(np.searchsorted(begin, last))
                ids_out.append(ids[low:high].tobytes())
                first_out.append(first)
                chars_out.append(last - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("chunk"), pa.array(ids_out, pa.binary()), pa.array(first_out, pa.int64()), pa.array(chars_out, pa.int64())],
                names=["doc_id", "chunk", "ids", "first_char", "n_chars"],
            )

    cut_ids = fine.select("doc_id", "chunk", "n_chars", "ids", "from_state", "to_state").mapInArrow(
        backtrace, f"doc_id {kind}, chunk long, ids binary, first_char long, n_chars long"
    )
    cut_ids = cut_ids.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))
    order = Window.partitionBy("doc_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    cut_ids = cut_ids.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
    whole = rows.where(F.col("n_chars") > chunk).join(broken, "doc_id", "left_semi").mapInArrow(ids_of, schema)
    plain = plain.unionByName(whole).withColumn("n_tokens", F.expr("octet_length(ids) div 4")).withColumn("first_char", F.lit(0).cast("long"))
    names = ["doc_id", "chunk", "start", "n_tokens", "ids", "first_char", "n_chars"]
    return plain.withColumn("start", F.lit(0).cast("long")).select(names).unionByName(cut_ids.select(names))


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, the exact text of each chunk of :func:`encode`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _, space = piece_model(model_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [np.frombuffer(i, "<u4").tolist() for i in part.column("ids").to_pylist()]
                # The model drops one space in front; a later chunk's own must stay.
                ids = [[space, *i] if c else i for i, c in zip(ids, part.column("first_char").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.decode(ids, num_threads=1), pa.string())], names=[*part.schema.names, "text"])

    return tokens.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in tokens.dtypes) + ", text string")
