"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over telling terms: words and word beginnings that labelled toxic texts hold
far more often than other labelled texts. A bounded set of labelled examples is kept in an inverted
index whose postings are cut into blocks of examples. The largest weight per term and block bounds the
cosine similarity of all examples in a block, so blocks are searched from the highest bound down and the
search ends, with the exact nearest examples, when no block left can hold a nearer one.

The neighbours vote with their similarity, against a prior of the share of toxic texts without any
telling term, so weak evidence gives a score near that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import lists, published, slices, text_bytes
from farebox.llm.shingles import NOT_ALPHANUMERIC, mix, word_hashes

#: Bounds of the model: labelled texts that it learns from, and those of them kept as examples, by a hash.
MOST_LABELLED = 500_000
MOST_EXAMPLES = 4_000
#: A telling term is this many times as frequent in toxic texts, with this chi-squared at least.
LEAST_LIFT, LEAST_CHI_SQUARED = 3.0, 30.0
#: Bytes of a word's beginning that count as a term of their own.
BEGINNING = 4
BLOCK, NEIGHBOURS = 64, 15
#: Total similarity at which the neighbours' votes weigh as much as the prior.
PRIOR_WEIGHT = 0.25


def _terms(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes and the row of each: every word and every word's beginning."""
    data, offsets = text_bytes(texts)
    words, counts = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    begins, _ = word_hashes(data, offsets, NOT_ALPHANUMERIC, BEGINNING)
    rows = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate([words, mix(begins)]), np.concatenate([rows, rows])


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a slice each term occurs."""
    for batch in (part for whole in batches for part in slices(whole)):
        terms, rows = _terms(batch.column("text"))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.lexsort((rows, terms))
        terms, rows = terms[order], rows[order]
        once = np.ones(len(terms), bool)
        once[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
        names, at = np.unique(terms[once], return_inverse=True)
        both = np.bincount(at, minlength=len(names))
        of_toxic = np.bincount(at, toxic[rows[once]], len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(of_toxic), pa.array(both - of_toxic)],
            names=["term", "toxic", "other"])


def _weights(texts: pa.BinaryArray, terms: np.ndarray, idf: np.ndarray):
    """Rows, term numbers and TF-IDF weights of the telling terms; each row's vector has length 1."""
    found, rows = _terms(texts)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = terms[at] == found
    pairs, counts = np.unique(rows[known] * len(terms) + at[known], return_counts=True)
    row, term = pairs // len(terms), pairs % len(terms)
    weights = (1 + np.log(counts)) * idf[term]
    norms = np.sqrt(np.bincount(row, weights ** 2, len(texts)))
    return row, term, weights / norms[row]


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples by term: postings ordered by block, and the largest weight per block."""

    terms: np.ndarray
    idf: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray
    prior: float

    @classmethod
    def build(cls, terms, idf, prior, examples: list) -> ExampleIndex:
        """``examples`` are rows with ``doc_id``, ``toxic``, ``terms`` and ``weights``, similar ones
        side by side."""
        blocks = max(1, -(-len(examples) // BLOCK))
        sizes = [len(e["terms"]) for e in examples]
        example = np.repeat(np.arange(len(examples)), sizes)
        term = np.array([t for e in examples for t in e["terms"]], np.int64)
        weight = np.array([w for e in examples for w in e["weights"]], np.float64)
        cell = term * blocks + example // BLOCK
        order = np.argsort(cell, kind="stable")
        most = np.zeros(len(terms) * blocks)
        np.maximum.at(most, cell, weight)
        starts = np.searchsorted(cell[order], np.arange(len(terms) * blocks + 1))
        return cls(terms, idf, np.array([e["doc_id"] for e in examples], np.int64),
                   np.array([e["toxic"] for e in examples], np.float64), starts, example[order],
                   weight[order], most.reshape(len(terms), blocks), prior)

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples nearest to a vector by exact cosine similarity, and their similarities."""
        bounds = weight @ self.block_max[term]
        best = np.zeros(0, np.int64)
        near = np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(near) == NEIGHBOURS and bounds[block] < near[-1]):
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(term * self.block_max.shape[1] + block, weight):
                held = slice(self.starts[t], self.starts[t + 1])
                scores[self.examples[held] - block * BLOCK] += w * self.weights[held]
            hit = np.flatnonzero(scores)
            best, near = np.append(best, hit + block * BLOCK), np.append(near, scores[hit])
            order = np.lexsort((best, -near))[:NEIGHBOURS]
            best, near = best[order], near[order]
        return best, near


def _vectors(batches: Iterator[pa.RecordBatch], terms, idf) -> Iterator[pa.RecordBatch]:
    """The vectors of labelled texts."""
    for batch in (part for whole in batches for part in slices(whole)):
        row, term, weight = _weights(batch.column("text"), terms, idf)
        sizes = np.bincount(row, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), lists(term, sizes, pa.int64()),
             lists(weight, sizes, pa.float64())], names=["doc_id", "toxic", "terms", "weights"])


def learn_toxicity(labelled: DataFrame) -> ExampleIndex:
    """An index of labelled examples from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Beyond ``MOST_LABELLED`` labelled texts it learns from about as many, the same ones in every run. All their
    telling terms are kept, and at most ``MOST_EXAMPLES`` texts with one as examples.
    """
    texts = (labelled.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                     F.col("toxic").cast("int").alias("toxic")))
    drawn = MOST_LABELLED / max(texts.count(), 1)
    if drawn < 1:
        texts = texts.filter(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("learn")), 1) < int(drawn * (1 << 63)))
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n, p = sum(totals.values()), totals.get(1, 0)
    a, b = F.col("toxic").cast("double"), F.col("other").cast("double")
    chosen = (texts.mapInArrow(_term_labels, "term long, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .withColumn("chi", F.try_divide(n * F.pow(a * (n - p) - b * p, 2),
                                              F.lit(float(p) * (n - p)) * (a + b) * (n - a - b)))
              .filter((F.coalesce("chi", F.lit(0.0)) >= LEAST_CHI_SQUARED)
                      & (a * (n - p) >= LEAST_LIFT * b * p))
              .toPandas())
    hashes = chosen["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    terms = hashes[order]
    idf = np.log((1 + n) / (1 + (chosen["toxic"] + chosen["other"]).to_numpy(np.float64)))[order]
    if not len(terms):
        return ExampleIndex.build(np.zeros(1, np.uint64), np.zeros(1), p / n if n else 0.0, [])
    vectors = published(texts.mapInArrow(partial(_vectors, terms=terms, idf=idf),
                                         "doc_id long, toxic int, terms array<long>, weights array<double>"),
                        "toxicity_vectors")
    plain = vectors.filter(F.size("terms") == 0).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    (toxic, without), = plain.collect()
    examples = (vectors.filter(F.size("terms") > 0).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(MOST_EXAMPLES).collect())
    heaviest = [e["terms"][int(np.argmax(e["weights"]))] for e in examples]
    similar = [examples[i] for i in np.lexsort((np.arange(len(examples)), heaviest))]
    return ExampleIndex.build(terms, idf, ((toxic or 0) + p / n) / (without + 1), similar)


def _scores(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    index: ExampleIndex = model.value
    for batch in (part for whole in batches for part in slices(whole)):
        row, term, weight = _weights(batch.column("text"), index.terms, index.idf)
        scores = np.full(batch.num_rows, index.prior)
        evidence: list[list[int]] = [[] for _ in range(batch.num_rows)]
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
        for i in np.unique(row):
            own = slice(ends[i], ends[i + 1])
            best, near = index.nearest(term[own], weight[own])
            scores[i] = ((near @ index.toxic[best] + PRIOR_WEIGHT * index.prior)
                         / (near.sum() + PRIOR_WEIGHT))
            evidence[i] = index.doc_ids[best].tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.clip(scores, 0, 1)),
             pa.array(evidence, pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (nearest examples first) of every row of ``docs``.

    A text without a telling term, an empty and a NULL text get the prior and no evidence. Equally near
    examples count in a fixed order. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(index)
    return texts.mapInArrow(partial(_scores, model=model),
                            "doc_id long, score double, evidence array<long>")
