"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcheck.llm import html_text, language_id, lexical_search, licenses, near_duplicates, packing, pieces, quality, token_store, top_k, warc
from feedcheck.runtime import run_dir

END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component and representative of each document under near-duplicate links."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document by chunk, with a check of the decoded text.

    ``exact`` tells whether decoding gives back the chunk's own characters.
    """
    docs, model = _table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    sums = decoded.select(
        "doc_id", "chunk", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "first_char", "n_chars",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    part = F.expr("substring(text, cast(first_char + 1 as int), cast(n_chars as int))")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sums, "doc_id")
    return own.select(*sums.columns, (F.crc32(part.cast("binary")) == F.col("text_crc32")).alias("exact"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 4,096 tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 4096, END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding."""
    vectors = top_k.quantised(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted documents, and the verdict."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where("quality = 1").select("doc_id"))
    return quality.score(docs, model)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read them back."""
    store = run_dir(spark, "tokens")
    index = token_store.write_tokens(_table(spark, folder, "documents"), store, tokenizer("byte_bpe_50k.json"), END_ID)
    read = token_store.read_tokens(token_store.with_corpus_start(index), store)
    return read.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages and read the archives back: each page's payload and record."""
    store = run_dir(spark, "archive")
    pages = _table(spark, folder, "pages").select("page_id", "url", F.col("html").alias("payload"))
    warc.write_warc(pages, store, dt.datetime(2025, 1, 1))
    return warc.read_warc(spark, store).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by its terms."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
