"""From raw documents to packed training batches, in five stages.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and read
back as the next stage's ``docs``. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality
from farebox.settings import fresh_work_dir

#: Least similarity, in percent, of documents of which the training data keeps one.
NEAR_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs, f"digests_{uuid.uuid4().hex}")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, least_percent=NEAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the training mix, once for each epoch that takes them."""
    return mixing.take_mix(docs, jobs.domain_of_source(), jobs.MIX_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The padded batch and slot of every document of the mix."""
    return packing.pack_batches(packing.token_lengths(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``."""
    docs = jobs.documents(spark, root)
    for _, stage in STAGES:
        path = fresh_work_dir(spark, "corpus_pipeline")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
