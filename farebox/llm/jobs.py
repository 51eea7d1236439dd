"""Runnable corpus jobs: ``job(spark, root)`` reads the tables below ``root`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (exact_dedup, fill_in_middle, language, mixing, near_dedup, packing, quality,
                         repeated_passages, secret_scan, token_counts, token_files, toxicity)
from farebox.settings import broadcast_if_small, fresh_work_dir
from farebox.sources.tables import read_table

#: Tokens that a training sequence holds.
CONTEXT_TOKENS = 2048
#: Weights of the training mix: curated text over bulk text, and languages roughly by their speakers.
MIX_WEIGHTS = {"domain": {"bulk": 1.0, "curated": 2.0},
               "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.5}}


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, root, "documents")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = token_counts.count_tokens(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token id files and list the documents that the files hold."""
    path = fresh_work_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, root), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_token_files(spark, path)


def domain_of_source() -> Column:
    """The largest source is the bulk domain; the named feeds are curated."""
    return F.when(F.col("source") == "src0", "bulk").otherwise("curated")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents, by epoch, of a training mix that favours curated sources over bulk text."""
    return mixing.mix_sources(documents(spark, root), domain_of_source(), MIX_WEIGHTS)


def secrets_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    base = [r.kind for r in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(documents(spark, root))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(number, base), F.sha2(listed(of_base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def exact_copies(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Which documents are copies of another one, by a digest index; a new index unless one is named."""
    index = index or f"digests_{uuid.uuid4().hex}"
    return (exact_dedup.find_copies(documents(spark, root), index)
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and the quality rules that it breaks."""
    base = F.array(*[F.lit(t.name) for t in quality.BASE_THRESHOLDS])
    return quality.check_quality(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken", base).alias("base_failed"), (F.size("broken") == 0).alias("kept"), "broken")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_dedup.find_near_duplicates(documents(spark, root))


def _fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 2 of 4."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").filter(_fold(4) != 2)
    index = toxicity.learn_toxicity(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 1 of 3."""
    docs = documents(spark, root)
    known = language.learn_dictionaries(docs.filter(_fold(3) != 1))
    return language.predict_language(docs, known).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """The padded training batch that every document goes to."""
    return packing.pack_batches(packing.token_lengths(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken")))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    pieces = fill_in_middle.assemble(documents(spark, root), seed="7:")
    return fill_in_middle.verify(pieces).withColumnRenamed("n_lines", "n")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what stays."""
    return repeated_passages.remove_repeated(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
