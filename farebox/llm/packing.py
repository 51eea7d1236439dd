"""Packing documents into padded batches whose bucket lengths waste the fewest tokens.

Documents of similar length share a bucket and are padded to its length. The corpus-wide histogram of
lengths decides, by dynamic programming, which bucket lengths need the least padding. Inside a bucket,
documents are numbered without gathering the bucket in one place and cut into batches of at most a
given number of tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import published, slices, texts_as_bytes

#: Histogram steps per doubling of the length: at most 64 * 64 steps for any corpus.
STEPS_PER_DOUBLING = 64

#: How the byte-level vocabularies cut a text before merging: contractions, words, numbers, marks, spaces.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Very long white space up to the character before the next word: one piece to that pattern.
LONG_SPACE = re.compile(r"([^\S\x1C-\x1F]{10000,}(?=[^\S\x1C-\x1F]|\Z))")


class TokenCounter:
    """Counts the tokens of whole texts with a byte-level vocabulary of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode, self._encode_space = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pattern in (WORD_PATTERN, r"\s+"))

    def count(self, text: str) -> int:
        """Tokens of a text; very long white space, which the word pattern can't match, is cut out first."""
        parts = LONG_SPACE.split(text)
        return (sum(len(self._encode(part)) for part in parts[::2])
                + sum(len(self._encode_space(space)) for space in parts[1::2]))


def _lengths(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(ranks)
    for batch in (part for whole in batches for part in slices(whole)):
        sizes = [counter.count(t.decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())],
                                         names=["doc_id", "n_tokens"])


def token_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; NULL is empty.

    ``ranks`` is the path of a byte-level vocabulary, a file of base64 tokens with their ranks.
    """
    return (texts_as_bytes(docs.withColumn("doc_id", F.col("doc_id").cast("long")))
            .mapInArrow(partial(_lengths, ranks=ranks), "doc_id long, n_tokens long"))


def padded_length(length: str):
    """The histogram step a length falls in: exact up to 64, then at most 1/64 longer."""
    n = F.greatest(F.col(length), F.lit(1))
    step = F.greatest(F.pow(2.0, F.floor(F.log2(n.cast("double")))) / STEPS_PER_DOUBLING, F.lit(1.0))
    return (F.ceil(n / step) * step).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` bucket lengths that pad the histogram least.

    ``lengths`` ascends. Dynamic programming over (bucket, last length in it): the padding of a bucket
    that ends at length ``j`` and begins after ``i`` is ``lengths[j]`` times its documents minus their
    tokens.
    """
    n = len(lengths)
    docs = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = best.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (docs[j] - docs[:j]) - (tokens[j] - tokens[:j])
            i = int(np.argmin(cost))
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i
        cuts.append(cut)
        best = new
    chosen, j = [], n
    for cut in reversed(cuts):
        if cut[j] != j:
            chosen.append(int(lengths[j - 1]))
            j = int(cut[j])
    return sorted(chosen)


def pack_batches(sizes: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every row of ``sizes`` (``doc_id``, ``n_tokens``) to a padded batch.

    Returns ``doc_id``, ``n_tokens``, ``bucket_length``, ``batch`` (numbered from 0 in each bucket) and
    ``slot`` (the row in the batch). A batch holds as many documents as fit ``batch_tokens`` when padded
    to the bucket's length, and at least one, so a document longer than the budget has a batch of its
    own. Empty documents take the shortest bucket. Every row is packed once, repeated rows and rows with
    a NULL id included; an empty table gives no rows.
    """
    sizes = published(sizes.select("doc_id", "n_tokens",
                                   padded_length("n_tokens").alias("step")), "packing_lengths")
    histogram = sizes.groupBy("step").count().orderBy("step").toPandas()
    ends = bucket_lengths(histogram["step"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64),
                          buckets)
    fits = F.array(*[F.lit(e).cast("long") for e in ends]) if ends else F.array().cast("array<long>")
    # Documents of a bucket are spread over cells by a hash; a cell is numbered on its own and begins
    # where the cells before it end.
    cells = max(1, int(histogram["count"].sum()) // 100_000) * 64
    placed = sizes.select(
        "doc_id", "n_tokens",
        F.element_at(F.filter(fits, lambda e: e >= F.col("step")), 1).alias("bucket_length"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(cells)).alias("cell"))
    counts = placed.groupBy("bucket_length", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("bucket_length").orderBy("cell")
    firsts = counts.select("bucket_length", "cell",
                           (F.sum("n").over(before) - F.col("n")).alias("first"))
    in_cell = Window.partitionBy("bucket_length", "cell").orderBy("doc_id", "n_tokens")
    number = F.row_number().over(in_cell) - 1
    capacity = F.greatest(F.lit(batch_tokens) / F.col("bucket_length"), F.lit(1)).cast("long")
    return (placed.withColumn("nth", number).join(firsts, ["bucket_length", "cell"])
            .select("doc_id", "n_tokens", "bucket_length",
                    F.floor((F.col("first") + F.col("nth")) / capacity).alias("batch"),
                    ((F.col("first") + F.col("nth")) % capacity).alias("slot")))
