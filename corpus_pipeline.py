"""From raw documents to packed training windows, stage by stage.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies STAGES in order. Each
stage is written once to the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedcheck.llm import language_id, near_duplicates, packing, quality
from feedcheck.llm.jobs import END_ID, tokenizer
from feedcheck.runtime import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like the trusted ones among them (quality 1 in ``labels``)."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    model = quality.train(docs, trusted)
    return docs.join(quality.score(docs, model).where("accepted").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fit a language learned from the labelled ones."""
    found = language_id.identify(docs, language_id.train(docs))
    return docs.join(found.where("accepted").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows of 4,096 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), 4096, END_ID)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed windows of the documents that pass every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
