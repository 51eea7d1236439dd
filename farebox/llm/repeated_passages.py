"""Removing long passages that an earlier document already has, through a compacted de Bruijn graph.

The edges of the graph are k-mers: runs of ``EDGE`` words. Storing every k-mer of a corpus would cost more than
the corpus, so a passage keeps one edge for many places: of the k-mers inside each window of ``width`` words,
the one with the lowest hash. Equal windows choose equal edges, wherever they stand. Consecutive windows
with the same edge form a path, which is identified by its edge and by all of its words.

Most paths do not branch: all documents that have the edge go on alike, so a single row stands for dozens
of windows and is settled by grouping and joining paths. Where documents with the same edge differ, as at
both ends of a copied passage, one source document of each distinct path is read again, and the windows at
these coordinates are compared one by one. No row is made per copy of a window, and no group is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import lists, published, slices, text_bytes, text_of
from farebox.llm.shingles import SPACES, mix
from farebox.settings import broadcast_if_small

#: Words of a window, words of an edge, and most windows of a path, which a 64-bit mask can mark.
WIDTH = 50
EDGE = 15
PATH = 62

#: Numbers from here on stand for documents without an id; ids are smaller.
UNNAMED = 1 << 62

_U = np.uint64
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = _U(0xD1342543DE82EF95)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


class Words:
    """The words of a batch of texts, with fast hashes of any run of them."""

    def __init__(self, texts: pa.BinaryArray):
        data, offsets = text_bytes(texts)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~SPACES[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        # A text's first word begins anew even where the text before it ends with a word.
        begins[offsets[:-1]] = inside[offsets[:-1]]
        starts = np.flatnonzero(begins)
        #: Words before each text.
        self.before = np.searchsorted(starts, offsets)
        at = np.flatnonzero(inside)
        place = at - starts[np.cumsum(begins[at]) - 1] if len(at) else at
        codes = _BYTE_CODES[data[at]] * _powers(_BASE, int(place.max(initial=0)) + 1)[place]
        hashes = np.add.reduceat(codes, np.searchsorted(at, starts)) if len(starts) else np.zeros(0, np.uint64)
        self._inverse = _powers(_INVERSE, len(starts) + 1)
        weighted = mix(hashes) * _powers(_BASE, len(starts))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])

    def runs(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the words ``begin`` to ``end`` of each pair, which depends on nothing else."""
        return mix((self._sums[end] - self._sums[begin]) * self._inverse[begin] + (end - begin).astype(np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The lowest of every ``span`` consecutive values, by doubling."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _paths(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The paths of every text: first window, number of windows, edge and hash of all words."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = Words(batch.column("text"))
        n = int(words.before[-1])
        counts = np.diff(words.before)
        begin, size, edge, path = (np.zeros(0, np.int64),) * 4
        if n >= width:
            at = np.arange(n - EDGE + 1)
            edges = _lowest(words.runs(at, at + EDGE), width - EDGE + 1)
            text = np.repeat(np.arange(len(counts)), counts)
            inside = text[:len(edges)] == text[width - 1:]
            changes = np.ones(len(edges), bool)
            changes[1:] = (edges[1:] != edges[:-1]) | (text[1:len(edges)] != text[:len(edges) - 1])
            first = np.flatnonzero(changes)
            # Long paths, as in a text that repeats one word, are cut into several.
            nth = np.arange(len(edges)) - np.repeat(first, np.diff(np.append(first, len(edges))))
            begin = np.flatnonzero(inside & (nth % PATH == 0))
            last = np.append(np.flatnonzero(nth % PATH == 0), len(edges))
            end = last[np.searchsorted(last, begin, side="right")]
            # Windows that reach into the next text are none.
            end = np.minimum(end, words.before[text[begin] + 1] - width + 1)
            size, edge = end - begin, edges[begin].view(np.int64)
            path = words.runs(begin, end + width - 1).view(np.int64)
        per_text = np.diff(np.searchsorted(begin, words.before))
        own = begin - np.repeat(words.before[:-1], per_text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("text_hash"), lists(own, per_text, pa.int64()),
             lists(size, per_text, pa.int64()), lists(edge, per_text, pa.int64()), lists(path, per_text, pa.int64())],
            names=["node", "text_hash", "start", "size", "edge", "path"])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Every window of the listed paths of each text: edge, path, place in the path and hash."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = Words(batch.column("text"))
        owner = np.repeat(words.before[:-1], np.diff(batch.column("start").offsets.to_numpy()))
        start, size, edge, path = (batch.column(c).flatten().to_numpy() for c in ("start", "size", "edge", "path"))
        of = np.repeat(np.arange(len(size)), size)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
        at = (owner + start)[of] + nth
        node = np.repeat(batch.column("node").to_numpy(), np.diff(batch.column("start").offsets.to_numpy()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[of]), pa.array(edge[of]), pa.array(path[of]), pa.array(nth, pa.int64()),
             pa.array(words.runs(at, at + width).view(np.int64))],
            names=["node", "edge", "path", "nth", "window"])


def _with_lists(texts: DataFrame, rows: DataFrame, keep_all: bool) -> DataFrame:
    """``texts`` with the columns of ``rows``, gathered per document; the others too with ``keep_all``.

    When the documents concerned are few enough to broadcast their keys, only their texts are shuffled.
    """
    keys = ["node", "text_hash"]
    listed = [c for c in rows.columns if c not in keys]
    gathered = published(rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*listed))).alias("of"))
                         .select(*keys, *[F.col(f"of.{c}").alias(c) for c in listed]), "passages_by_document")
    named = broadcast_if_small(gathered.select(*keys))
    found = texts.join(named, keys, "left_semi").join(gathered, keys)
    if not keep_all:
        return found
    none = [F.array().cast(gathered.schema[c].dataType).alias(c) for c in listed]
    return found.unionByName(texts.join(named, keys, "left_anti").select(*texts.columns, *none))


def _texts(docs: DataFrame) -> DataFrame:
    """The texts with the number that stands for their document, and a hash that tells texts of one id apart."""
    text_hash = F.xxhash64(text_of())
    node = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(text_hash, 2) + F.lit(UNNAMED))
    return docs.select(node.alias("node"), text_hash.alias("text_hash"), text_of().cast("binary").alias("text"))


def _branches(texts: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """For paths that share their edge with others: which of their windows an earlier document has.

    ``paths`` has the source coordinates of each distinct path. ``earlier`` has a bit for each window.
    """
    several = paths.groupBy("edge").agg(F.count("*").alias("paths")).filter("paths > 1").select("edge")
    sources = paths.join(several, "edge", "left_semi").select("source.*", "size", "edge", "path")
    windows = published(_with_lists(texts, sources, keep_all=False)
                        .mapInArrow(partial(_windows, width=width),
                                    "node long, edge long, path long, nth long, window long"), "passage_windows")
    shared = (windows.groupBy("edge", "window").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .filter("first < last").select("edge", "window", "first"))
    return (windows.join(shared, ["edge", "window"]).filter("node > first").groupBy("edge", "path")
            .agg(F.expr("bit_or(shiftleft(1L, CAST(nth AS INT)))").alias("earlier")))


def find_repeated(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where documents repeat ``width`` or more consecutive words of an earlier document.

    Returns ``node`` and ``text_hash`` (of the document), ``start`` (a word's place, from 0), ``windows`` (a bit
    for each repeated window that starts there or up to 61 words later) and ``source``, the first document
    with the path. Documents are ordered by ``doc_id``.
    """
    texts = _texts(docs)
    found = published(texts.mapInArrow(partial(_paths, width=width), "node long, text_hash long, start array<long>, "
                                       "size array<long>, edge array<long>, path array<long>"), "passage_paths")
    rows = found.select("node", "text_hash", F.inline(F.arrays_zip("start", "size", "edge", "path")))
    common = (rows.groupBy("edge").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .filter("first < last").select("edge"))
    repeated = published(rows.join(common, "edge", "left_semi"), "repeated_paths")
    paths = published(repeated.groupBy("edge", "path").agg(
        F.min(F.struct("node", "text_hash", "start")).alias("source"), F.any_value("size").alias("size"),
        F.max("node").alias("last")), "distinct_paths")
    known = (paths.join(_branches(texts, paths, width), ["edge", "path"], "left")
             .select("edge", "path", F.col("source.node").alias("source"), "last", F.coalesce("earlier", F.lit(0))
                     .alias("earlier")).filter("source < last OR earlier <> 0").drop("last"))
    every = F.expr("shiftleft(1L, CAST(size AS INT)) - 1")
    windows = F.when(F.col("node") > F.col("source"), every).otherwise(F.col("earlier"))
    return (repeated.join(known, ["edge", "path"]).withColumn("windows", windows).filter("windows <> 0")
            .select("node", "text_hash", "start", "windows", "source"))


def _keep(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words in its repeated windows."""
    for batch in (part for whole in batches for part in slices(whole)):
        counts, removed, texts = [], [], []
        for text, starts, masks in zip(*(batch.column(c).to_pylist() for c in ("text", "start", "windows"))):
            words = text.split()
            counts.append(len(words))
            if starts:
                bits = (np.array(masks)[:, None] >> np.arange(PATH)) & 1
                path, nth = np.nonzero(bits)
                at = np.array(starts)[path] + nth
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + width, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
            names=["node", "n_words", "n_removed", "text"])


def remove_repeated(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every text without the passages of ``width`` or more words that an earlier document already has.

    A word goes if it lies in ``width`` consecutive words that also stand in a document with a smaller
    ``doc_id``. All documents are judged as they are given, not by what is left of them. Words are separated
    by ASCII white space and compared as they are.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words that stay, joined by one space) of
    every row. A NULL text has no words. Rows that share an id are one document and take nothing from each
    other. Documents without an id come after all others, in an order that follows from their texts. Ids
    are below 2**62. Other columns are ignored.
    """
    found = find_repeated(docs, width).select("node", "text_hash", "start", "windows")
    node = F.when(F.col("node") < UNNAMED, F.col("node")).alias("doc_id")
    return (_with_lists(_texts(docs), found, keep_all=True)
            .mapInArrow(partial(_keep, width=width), "node long, n_words long, n_removed long, text string")
            .select(node, "n_words", "n_removed", "text"))
