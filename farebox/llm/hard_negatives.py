"""Hard negatives for contrastive training, from exact integer similarities.

Vectors are turned into whole numbers and packed into tiles, a few hundred or thousand rows each. Every
tile of anchors is multiplied with every tile of candidates by Strassen's recursion over int64 matrices,
padded with zeros, so all scores are exact and equal on every machine.

The best positives of an anchor, and the best negatives in the window below each positive, are kept in
heaps of fixed size. A task merges the heaps of all its tiles; Spark then merges those of the tasks. The
anchors are a stated query set: no task holds more than one tile of each side and the heaps of a few
thousand anchors, and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import published

#: A component x counts as floor(SCALE * x), and no further from 0 than MOST, so that scores of up to 5,000
#: components and their multiples by 100 fit 64 bits.
SCALE = 256
MOST = 1 << 22
#: Most rows of an anchor tile and of a candidate tile, and the anchors whose heaps a task holds at most.
ANCHOR_ROWS = 256
CANDIDATE_ROWS = 2048
HELD_ANCHORS = 1 << 14
#: Matrices whose shortest side is at most this long are multiplied directly.
LEAF = 48

_NONE = np.iinfo(np.int64).min
_TILE = "ids binary, labels binary, numbers binary"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, with seven instead of eight products of their quarters."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _product(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (i, j), c = (s // 2 for s in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :c], b[:j, c:], b[j:, :c], b[j:, c:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; in floating point where every partial sum is a whole number that it holds exactly."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _matrix(lists: pa.ListArray, fill: float) -> np.ndarray:
    """A list column as rows of equal width, short or NULL lists filled up with ``fill``."""
    sizes = np.diff(lists.offsets.to_numpy())
    sizes = np.where(lists.is_null().to_numpy(zero_copy_only=False), 0, sizes)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), int(sizes.max(initial=0))), fill, values.dtype if len(values) else None)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _tiles(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Whole-number tiles of the rows that can take part, each sorted by ``vec_id``."""
    for batch in batches:
        vectors = _matrix(batch.column("vector"), 0.0).astype(np.float64)
        ids = batch.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        order = order[np.isfinite(vectors[order]).all(axis=1)]
        for start in range(0, len(order), rows):
            at = order[start:start + rows]
            numbers = np.clip(np.floor(vectors[at] * SCALE), -MOST, MOST).astype(np.int64)
            columns = [ids[at], batch.column("label").to_numpy()[at], numbers]
            names = ["ids", "labels", "numbers"]
            for name in ("positives", "positive_scores"):
                if name in batch.schema.names:
                    columns.append(_matrix(batch.column(name).take(pa.array(at)), _NONE).astype(np.int64))
                    names.append(name)
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes()], pa.binary()) for c in columns], names=names)


def _rows(flat: np.ndarray, n: int) -> np.ndarray:
    """A flat array as ``n`` rows, which may have no columns."""
    return flat.reshape(n, len(flat) // n)


def _first(eligible: np.ndarray, k: int, *sorted_by_row: np.ndarray) -> list[np.ndarray]:
    """Of each row's eligible places the first ``k``, as columns filled up with ``_NONE``."""
    nth = np.cumsum(eligible, axis=1)
    row, place = np.nonzero(eligible & (nth <= k))
    out = []
    for values in sorted_by_row:
        top = np.full((len(eligible), k), _NONE)
        top[row, nth[row, place] - 1] = values[row, place]
        out.append(top)
    return out


def _merge(one: list[np.ndarray], other: list[np.ndarray]) -> list[np.ndarray]:
    """Two heaps (scores and ids, best first along the last axis) as one of the same size."""
    scores, ids = (np.concatenate(pair, axis=-1) for pair in zip(one, other))
    order = np.lexsort((ids, -np.maximum(scores, _NONE + 1)), axis=-1)[..., :one[0].shape[-1]]
    return [np.take_along_axis(x, order, axis=-1) for x in (scores, ids)]


def _best_positives(anchors: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray, k: int) -> list[np.ndarray]:
    """The best other rows of the anchors' own labels."""
    return _first(same & (ids != anchors["ids"][:, None]), k, scores, ids)


def _best_negatives(anchors: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray, k: int,
                    least: int, most: int) -> list[np.ndarray]:
    """The best rows of other labels in the window below each positive."""
    found = []
    for score in anchors["positive_scores"].T[:, :, None]:
        known = score != _NONE
        score = np.where(known, score, 0)
        inside = (scores * 100 >= score * least) & (scores * 100 <= score * most)
        found.append(_first(~same & known & inside, k, scores, ids))
    return [np.stack(x, axis=1) for x in zip(*found)]


def _scored(batches: Iterator[pa.RecordBatch], best: Callable) -> Iterator[pa.RecordBatch]:
    """Multiplies pairs of tiles; yields each anchor's heap over all candidates that the task has met."""
    heaps: dict[bytes, tuple[dict, list[np.ndarray]]] = {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for anchors, (scores, ids) in heaps.values():
            at = np.nonzero(scores != _NONE)
            columns = [anchors["ids"][at[0]], scores[at], ids[at]]
            names = ["anchor_id", "score", "id"]
            if "positives" in anchors:
                columns += [at[1], *(anchors[c][at[0], at[1]] for c in ("positives", "positive_scores"))]
                names += ["positive", "positive_id", "positive_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
        heaps.clear()

    for batch in batches:
        for row in range(batch.num_rows):
            pair = {c: np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in batch.schema.names}
            key = pair["anchor_ids"].tobytes()
            anchors = {c.removeprefix("anchor_"): v for c, v in pair.items() if c.startswith("anchor_")}
            for c in {"numbers", "positives", "positive_scores"} & anchors.keys():
                anchors[c] = _rows(anchors[c], len(anchors["ids"]))
            ids, labels, numbers = pair["ids"], pair["labels"], _rows(pair["numbers"], len(pair["ids"]))
            width = max(anchors["numbers"].shape[1], numbers.shape[1])
            left, right = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors["numbers"], numbers))
            scores = strassen(left, np.ascontiguousarray(right.T))
            # Candidates are in ascending order of id, which a stable sort keeps among equal scores.
            order = np.argsort(-scores, axis=1, kind="stable")
            heap = best(anchors, np.take_along_axis(scores, order, axis=1), ids[order],
                        labels[order] == anchors["labels"][:, None])
            if key in heaps:
                heap = _merge(heaps[key][1], heap)
            elif len(heaps) * ANCHOR_ROWS >= HELD_ANCHORS:
                yield from emptied()
            heaps[key] = ({c: v for c, v in anchors.items() if c != "numbers"}, heap)
    yield from emptied()


def _packed(vectors: DataFrame, rows: int, kind: str = _TILE) -> DataFrame:
    """``vectors`` (``vec_id``, ``label``, ``vector`` ...) as a written table of tiles."""
    return published(vectors.mapInArrow(partial(_tiles, rows=rows), kind), "vector_tiles")


def _heaps(anchors: DataFrame, candidates: DataFrame, best: Callable, kind: str) -> DataFrame:
    """The anchors' heaps over all candidates, one for each task that has met the anchor.

    The anchors are a stated query set, compared in blocks: a row of the product is a pair of tiles.
    """
    return (anchors.select([F.col(c).alias(f"anchor_{c}") for c in anchors.columns]).crossJoin(candidates)
            .mapInArrow(partial(_scored, best=best), f"anchor_id long, score long, id long{kind}"))


def _merged(heaps: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of all tasks' heaps for the same ``keys``, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of every anchor among all ``vectors`` (``vec_id``, ``label``, ``embedding``).

    ``is_anchor`` marks the anchors. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. For each positive, its negatives are the ``negatives`` best rows of other
    labels that score at least ``least_percent`` and at most ``most_percent`` of what the positive scores.
    Equal scores are ordered by ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. A row without an id or label takes no part, nor does one whose vector is NULL or has
    a component that is NULL or not finite. Shorter vectors count as ending in zeros, and components beyond
    16,384 as 16,384. Repeated rows each count as a candidate; an id is an anchor once, with the greatest of
    its vectors. An anchor without positives, and an empty table, give no rows. Other columns are ignored.
    """
    number = lambda x: F.coalesce(x.cast("double"), F.lit(float("nan")))
    usable = (vectors.withColumn("__anchor", is_anchor)
              .filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                      F.transform("embedding", number).alias("vector"), "__anchor"))
    candidates = _packed(usable.drop("__anchor"), CANDIDATE_ROWS)
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    # Rebalanced, because the few anchors of each part of the table would leave their tiles almost empty.
    anchors = published(usable.filter(F.col("__anchor") & finite).groupBy("vec_id")
                        .agg(F.max(F.struct("label", "vector")).alias("one"))
                        .select("vec_id", "one.*").hint("rebalance"), "anchors")

    same = _heaps(_packed(anchors, ANCHOR_ROWS), candidates, partial(_best_positives, k=positives), "")
    listed = (_merged(same, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("best"))
              .select("vec_id", F.col("best.id").alias("positives"), F.col("best.score").alias("positive_scores")))
    with_positives = published(anchors.join(listed, "vec_id").hint("rebalance"), "anchors")

    other = _heaps(_packed(with_positives, ANCHOR_ROWS, _TILE + ", positives binary, positive_scores binary"),
                   candidates, partial(_best_negatives, k=negatives, least=least_percent, most=most_percent),
                   ", positive long, positive_id long, positive_score long")
    return _merged(other, ["anchor_id", "positive"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
