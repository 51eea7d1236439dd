"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union of links.

Documents with the same set of word shingles form a class, and only classes are compared, so a text
copied a million times costs as much as one. Signatures are cut into bands; classes that agree in a
whole band share a bucket. In a bucket every class is paired with one centre, the class that shares the
most buckets with others: copies of a text with few edits resemble it most, so the centre is the member
most similar to the rest. The number of pairs grows with the bucket, not with its square. Every pair is
then verified on the full shingle sets.

Two classes can be similar although neither resembles a centre, as in a family of copies of copies. So the
members of buckets that still hold several components are searched once more. Similar sets always have one
of their rarest shingles in common, so only classes that share such a shingle are compared. Pages that share
a template but little else have rare shingles of their own and meet no other page. The comparisons are
spread over tasks in blocks. Short sketches of the sets rule out most pairs, and never a similar one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm import shingles
from farebox.llm.common import lists, published, slices, text_bytes, texts_as_bytes
from farebox.llm.components import connected_components
from farebox.settings import broadcast_if_small

#: Words per shingle, and the least similarity of a link in percent.
WIDTH = 5
LEAST_PERCENT = 85
#: Signature places (a prime), bands and places per band. Two sets with similarity 0.85 share no band
#: with a probability of (1 - 0.85 ** 6) ** 40, about 6 in a billion; at 0.8 it is about 5 in a million.
PLACES, BANDS, ROWS = 241, 40, 6
#: 64-bit words of a sketch, and about how many classes are compared with as many others at a time.
SKETCH_WORDS = 32
BLOCK = 512
#: Counters that tell rare shingles from frequent ones; a power of two. Shingles share counters by their hash.
COUNTERS = 1 << 20


def _features(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Set size, set digests and band keys of each text."""
    for batch in (part for whole in batches for part in slices(whole)):
        hashes, sizes = shingles.shingle_sets(*text_bytes(batch.column("text")), width)
        signs = shingles.signatures(hashes, sizes, PLACES)
        first, second = shingles.set_digests(hashes, sizes)
        keys = np.zeros((len(sizes), BANDS), np.uint64)
        for row in range(ROWS):
            keys = shingles.mix(keys * np.uint64(3) + signs[:, row:BANDS * ROWS:ROWS])
        keys = shingles.mix(keys + np.arange(BANDS, dtype=np.uint64))
        some = sizes > 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first.view(np.int64)),
             pa.array(second.view(np.int64)),
             lists(keys[some].reshape(-1).view(np.int64), some * BANDS, pa.int64())],
            names=["doc_id", "n_shingles", "digest_1", "digest_2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text and its sketch."""
    for batch in (part for whole in batches for part in slices(whole)):
        hashes, sizes = shingles.shingle_sets(*text_bytes(batch.column("text")), width)
        first, _ = shingles.set_digests(hashes, sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(first.view(np.int64)),
             lists(hashes.view(np.int64), sizes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array([sketch.tobytes() for sketch in shingles.sketches(hashes, sizes, SKETCH_WORDS)], pa.binary())],
            names=["doc_id", "digest_1", "shingles", "n_shingles", "sketch"])


#: Numbers from here on stand for documents without an id; ids are smaller.
UNNAMED = 1 << 62


def _node():
    """The number that stands for a document: its id or, without one, a number from its text."""
    return F.coalesce("doc_id", F.shiftrightunsigned("digest_1", 2) + F.lit(UNNAMED))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``centre`` of every class that shares a bucket and is not its centre."""
    rows = classes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    placed = published(rows.join(shared, "bucket"), "shared_buckets")
    centrality = placed.groupBy("node").agg(F.sum("members").alias("centrality"))
    centres = (placed.join(centrality, "node").groupBy("bucket")
               .agg(F.max(F.struct("centrality", "node")).alias("centre"))
               .select("bucket", F.col("centre.node").alias("centre")))
    return placed.join(centres, "bucket").filter("node <> centre").select("bucket", "node", "centre")


def _pairs(one: str, other: str) -> list[Column]:
    """Two nodes as a pair ``a``, ``b``, the smaller one first."""
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _shingle_sets(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``node``, ``shingles``, ``n_shingles`` and ``sketch`` of every class in ``pairs``."""
    nodes = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = texts_as_bytes(docs)
    compared = (texts.join(broadcast_if_small(published(nodes, "compared")), "doc_id", "left_semi")
                .unionByName(texts.filter("doc_id IS NULL")))
    return (compared.mapInArrow(partial(_sets, width=width), "doc_id long, digest_1 long, shingles array<long>, "
                                                             "n_shingles long, sketch binary")
            .select(_node().alias("node"), "shingles", "n_shingles", "sketch"))


def _links(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("t")), "b"))
    common = F.size(F.array_intersect("s", "t"))
    return (both.select("a", "b", common.alias("common"), (F.size("s") + F.size("t")).alias("sizes"))
            .filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * least_percent)
            .select("a", "b"))


def _rarest(batches: Iterator[pa.RecordBatch], counts: Broadcast, least_percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each class, as many as a similar class must share one of.

    Shingles are ordered by their counter, then by hash, alike in every class. Sets ``x`` and ``y`` of
    similarity ``t`` share ``t * (|x| + |y|) / (1 + t)`` shingles or more. The first of these in the order lies
    among the first ``|x| - 2 * t * |x| / (1 + t) + 1`` of the smaller set (``few``) and among the first
    ``|y| - t * |y| + 1`` of the larger one.
    """
    for batch in batches:
        shingle_lists = batch.column("shingles")
        hashes = shingle_lists.flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(shingle_lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((hashes, counts.value[hashes & (COUNTERS - 1)], owner))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        smaller = sizes + (-2 * least_percent * sizes) // (100 + least_percent) + 1
        larger = sizes + (-least_percent * sizes) // 100 + 1
        first = place < larger[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[order][first]), batch.column("node").take(pa.array(owner[first])),
             pa.array((place < smaller[owner])[first])], names=["shingle", "node", "few"])


def _rare_groups(buckets: DataFrame, components: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """``shingle``, ``node`` and ``few`` of the classes that share a rare shingle.

    Only classes of buckets with several components are searched. Centres have been compared with their
    whole bucket. Of shingles that the same classes share, one is kept.
    """
    placed = buckets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a <> b")
    nodes = published(buckets.join(several, "bucket", "left_semi").select("node").distinct(), "open_classes")
    searched = sets.join(broadcast_if_small(nodes), "node", "left_semi").select("node", "shingles")
    counted = (searched.select(F.explode(F.transform("shingles", lambda s: s.bitwiseAND(COUNTERS - 1))).alias("counter"))
               .groupBy("counter").count().toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted.column("counter").to_numpy()] = counted.column("count").to_numpy()
    rare = published(searched.mapInArrow(
        partial(_rarest, counts=sets.sparkSession.sparkContext.broadcast(counts), least_percent=least_percent),
        "shingle long, node long, few boolean"), "rare_shingles")
    member = F.xxhash64("node", "few")
    shared = (rare.groupBy("shingle").agg(F.count("*").alias("n"), F.max("few").alias("few"), F.bit_xor(member).alias("x"),
                                          F.bit_xor(F.xxhash64(member)).alias("y"))
              .filter("n > 1 AND few").groupBy("n", "x", "y").agg(F.min("shingle").alias("shingle")).select("shingle"))
    return published(rare.join(shared, "shingle"), "rare_groups")


def _blocks(groups: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """The classes of groups that hold several components, dealt to blocks for comparison.

    Of two classes in different components, one lies outside the group's largest component, and one has the
    shared shingle among its ``few`` rarest. So two comparisons find every pair: the outside classes with
    ``few`` against all, and the other outside classes against those of the largest component with ``few``.
    In each, the first are ``left`` and cut into rows, the second into columns; a block is one row and one
    column.
    """
    placed = published(groups.join(components, "node", "left")
                       .withColumn("component", F.coalesce("component", "node")), "placed")
    few = F.sum(F.col("few").cast("long"))
    inside = F.col("largest")
    several = (placed.groupBy("shingle", "component").agg(F.count("*").alias("n"), few.alias("few"))
               .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("few").alias("few"),
                                       F.max(F.struct("n", "component", "few")).alias("largest"))
               .filter(F.col("n") > inside["n"])
               .select("shingle", inside["component"].alias("largest"),
                       F.array(F.col("few") - inside["few"],
                               F.col("n") - inside["n"] - F.col("few") + inside["few"]).alias("lefts"),
                       F.array("n", inside["few"]).alias("others"))
               .filter("lefts[0] > 0 OR (lefts[1] > 0 AND others[1] > 0)"))
    outside = F.col("component") != F.col("largest")

    def dealt(nth: int, left: Column, other: Column) -> Column:
        """The places of a class in one of the two comparisons."""
        rows, columns = (F.ceil(F.col(side)[nth] / BLOCK) for side in ("lefts", "others"))
        place = lambda row, column, is_left: F.struct(F.lit(nth).alias("nth"), row.alias("row"), column.alias("column"),
                                                      F.lit(is_left).alias("left"))
        upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
        none = F.array().cast("array<struct<nth:int,row:bigint,column:bigint,left:boolean>>")
        at = lambda n: F.pmod(F.xxhash64("node"), n)
        some = (rows > 0) & (columns > 0)
        return F.concat(F.when(some & left, F.transform(upto(columns), lambda c: place(at(rows), c, True))).otherwise(none),
                        F.when(some & other, F.transform(upto(rows), lambda r: place(r, at(columns), False))).otherwise(none))

    places = F.concat(dealt(0, outside & F.col("few"), F.lit(True)), dealt(1, outside & ~F.col("few"), ~outside & F.col("few")))
    return (placed.join(broadcast_if_small(published(several, "open_groups")), "shingle")
            .withColumn("place", F.explode(places))
            .select(F.xxhash64("shingle", "place.nth", "place.row", "place.column").alias("block"), "place.left",
                    "node", "component")
            .join(sets.select("node", "n_shingles", "sketch"), "node"))


def _compare(batches: Iterator[pa.RecordBatch], least_percent: int,
             closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of each block, sorted by ``block``, that may be similar enough by their sketches."""
    block, held = None, []
    for batch in batches:
        keys = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end and held and keys[start] != block:
                yield from _compare_block(held, least_percent, closest)
                held = []
            if start < end:
                block = keys[start]
                held.append(batch.slice(start, end - start))
    if held:
        yield from _compare_block(held, least_percent, closest)


def _compare_block(held: list[pa.RecordBatch], least_percent: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of a left class and one of another component; with ``closest`` the likeliest of each left class.

    Sets with sizes of sum ``s`` that differ in ``d`` shingles have the similarity ``(s - d) / (s + d)``. Their
    sketches differ in ``d`` bits at most.
    """
    column = lambda name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in held])
    left, node, component, size = map(column, ("left", "node", "component", "n_shingles"))
    sketch = np.concatenate([text_bytes(b.column("sketch"))[0] for b in held]).view(np.uint64).reshape(-1, SKETCH_WORDS)
    others = np.flatnonzero(~left)
    one, other = [], []
    for i in np.flatnonzero(left):
        rest = others[component[others] != component[i]]
        apart = np.maximum(np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype=np.int64),
                           np.abs(size[rest] - size[i]))
        sizes = size[rest] + size[i]
        near = np.flatnonzero(apart * (100 + least_percent) <= sizes * (100 - least_percent))
        if closest and len(near):
            near = near[[np.argmin(apart[near] / sizes[near])]]
        one.append(np.full(len(near), node[i]))
        other.append(node[rest[near]])
    if sum(map(len, one)):
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(one)), pa.array(np.concatenate(other))],
                                         names=["one", "other"])


def _components(docs: DataFrame, classes: DataFrame, width: int, least_percent: int) -> DataFrame:
    """``node`` and ``component`` of the classes that are linked with another one.

    After the pairs with centres, every class outside the largest component of its group is compared with its
    likeliest partner, as long as that links anything. Each such pass at least halves the components that it
    can link, so that few pairs remain for the last pass, which takes all.
    """
    buckets = published(_shared_buckets(classes), "near_buckets")
    pairs = published(buckets.select(*_pairs("node", "centre")).distinct(), "near_pairs")
    sets = published(_shingle_sets(docs, pairs, width), "shingle_sets")
    links = published(_links(pairs, sets, least_percent), "near_links")
    components = connected_components(links)
    groups = _rare_groups(buckets, components, sets, least_percent)
    closest = True
    while True:
        blocks = _blocks(groups, components, sets)
        pairs = published(blocks.repartition("block").sortWithinPartitions("block")
                          .mapInArrow(partial(_compare, least_percent=least_percent, closest=closest),
                                      "one long, other long")
                          .select(*_pairs("one", "other")).distinct(), "near_pairs")
        if pairs.isEmpty():
            return components
        more = published(_links(pairs, sets, least_percent), "near_links")
        linked = not more.isEmpty()
        if linked:
            links = links.unionByName(more)
            components = connected_components(links)
        if not closest:
            return components
        closest = linked


def find_near_duplicates(docs: DataFrame, width: int = WIDTH,
                         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    ``least_percent`` or more; A-Z count as a-z and words are separated by ASCII white space.
    ``component_id`` is the smallest id that links lead to, and the document with that id is ``kept``.

    A NULL text or one without words is linked with nothing. Rows with the same id are one document.
    Rows with a NULL id cannot be told apart and are always kept; their ``component_id`` is NULL unless
    they are linked with a document that has an id. Ids are below 2**62. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    features = published(
        texts_as_bytes(docs).mapInArrow(
            partial(_features, width=width),
            "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>")
        .withColumn("node", _node()), "near_features")
    digests = ["digest_1", "digest_2", "n_shingles"]
    classes = published(features.filter("n_shingles > 0").groupBy(*digests)
                        .agg(F.min("node").alias("node"), F.any_value("bands").alias("bands")),
                        "near_classes")
    components = _components(docs, classes, width, least_percent)
    members = published(classes.join(components, "node", "left")
                        .select(*digests, F.coalesce("component", "node").alias("component")),
                        "near_components")
    component = F.coalesce("component", "doc_id")
    return (features.select("doc_id", *digests).join(members, digests, "left")
            .select("doc_id", "n_shingles", F.when(component < UNNAMED, component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH,
                         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, with all its columns."""
    dropped = published(find_near_duplicates(docs, width, least_percent).filter("NOT kept")
                        .select("doc_id").distinct(), "near_dropped")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
