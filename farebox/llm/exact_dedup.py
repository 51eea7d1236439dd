"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and sorted by digest. A new
batch is reduced to its own distinct digests, a sort-merge anti-join with the index leaves the unseen
ones, and these are appended. The index side of that join is not shuffled, so a small batch costs little
network traffic however large the index has grown. The number of buckets follows the number of texts that
the index is to hold, so that each task has about as much to do at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import SPACE, published, text_of
from farebox.settings import fresh_work_dir

#: Fewest buckets of an index, and how many texts a bucket is planned for (about 40 bytes each).
LEAST_BUCKETS = 64
TEXTS_PER_BUCKET = 1_000_000


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; NULL is the empty text."""
    return F.regexp_replace(text_of(text), SPACE, " ")


def digest(text: str = "text") -> Column:
    """SHA-256 of the normalised text."""
    return F.unhex(F.sha2(normalised(text).cast("binary"), 256))


def bucket_count(spark: SparkSession, index: str) -> int:
    """The number of buckets of table ``index``."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {index}")
    return int(details.filter("col_name = 'Num Buckets'").first().data_type)


def append_unseen(firsts: DataFrame, index: str, expected_texts: int) -> None:
    """Append the rows of ``firsts`` (``digest``, ``keep_id``) whose digest table ``index`` lacks.

    The table is created on first use, in the shared work folder, with buckets for ``expected_texts``.
    """
    spark = firsts.sparkSession
    if not spark.catalog.tableExists(index):
        planned = max(LEAST_BUCKETS, -(-expected_texts // TEXTS_PER_BUCKET))
        path = fresh_work_dir(spark, "digest_index")
        (firsts.limit(0).write.option("path", path).bucketBy(planned, "digest").sortBy("digest")
         .saveAsTable(index))
    seen = spark.table(index).select("digest")
    buckets = bucket_count(spark, index)
    # One task per bucket, so that a batch adds one file to each.
    bucket = F.pmod(F.hash("digest"), F.lit(buckets))
    (firsts.join(seen.hint("merge"), "digest", "left_anti").repartitionById(buckets, bucket)
     .write.mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))


def find_copies(docs: DataFrame, index: str, expected_texts: int | None = None) -> DataFrame:
    """Compare a batch with the texts in ``index`` and with itself, and append its new texts.

    Returns per row: ``doc_id``, ``keep_id`` (of the document that stays for this text), ``group_size``
    (rows of the batch with this text), ``kept``, ``digest`` and ``copies`` (rows of the batch with this
    text and id). Of a text new to the index the row with the smallest ``doc_id`` stays; a NULL id counts
    as larger than any other. For a text that an earlier batch brought, the document recorded then
    stays, so running a batch again gives the same result. Of repeated rows with the same id, one stays.
    NULL and empty texts equal each other. Other columns are ignored.

    A new index is laid out for ``expected_texts`` texts over its lifetime; without a number, for as many as
    the batch has rows. It works beyond that number too, with more texts in each bucket.
    """
    copies = published(docs.select("doc_id", digest().alias("digest"))
                       .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")), "digests")
    groups = copies.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                          F.sum("copies").alias("group_size"))
    append_unseen(groups.select("digest", "keep_id"), index, expected_texts or copies.count())
    decided = published(groups.drop("keep_id").join(docs.sparkSession.table(index), "digest"),
                        "digest_groups")
    nth = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return (copies.join(decided, "digest").withColumn("nth", nth)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
                    "digest", "copies"))


def drop_copies(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    kept = published(find_copies(docs, index).filter("kept")
                     .select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"),
                             F.col("copies").alias("__copies")), "kept_digests")
    same = (F.col("doc_id").eqNullSafe(F.col("__id"))) & (digest() == F.col("__digest"))
    out = docs.join(kept.filter("__copies = 1"), same, "left_semi")
    repeated = kept.filter("__copies > 1")
    if repeated.isEmpty():
        return out
    return out.unionByName(docs.join(repeated, same).dropDuplicates(["__id", "__digest"])
                           .drop("__id", "__digest", "__copies"))
