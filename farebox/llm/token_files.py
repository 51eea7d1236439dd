"""Token ids of a corpus in compact files, in ascending document order.

Ids are replaced by their rank by corpus frequency, so the common ones are small numbers. A rank takes
one to four whole bytes. How many is kept apart, in control bytes of two bits per rank, so a reader gets
all lengths by looking the control bytes up in a table and gathers the data bytes with a few array
operations instead of a loop.

The files are Parquet. A row is a block of whole documents: their ids and lengths, the control bytes and
the data bytes. ``part`` and ``before`` order the blocks: parts hold ascending ranges of documents, and
``before`` is the number of token ids of the same part before the block. The folder ``ranks`` beside
the blocks holds the token id of every rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import as_strings, published, slices, texts_as_bytes
from farebox.llm.encoding import piece_encoder

#: Bytes of text that are encoded together; more of them share the work on pieces that recur.
ENCODED_BYTES = 1 << 23
#: Token ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 19

_BLOCKS = ("part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
           "control binary, data binary")

#: For each control byte, the byte lengths of its four ranks.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    width = 2 if ranks.max(initial=0) < 1 << 16 else 4
    used = np.ones((len(ranks), width), bool)
    size = np.zeros(len(ranks), np.uint8)
    for k in range(1, width):
        used[:, k] = ranks >= 1 << 8 * k
        size += used[:, k]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.tobytes(), ranks.astype(f"<u{width}").view(np.uint8)[used.reshape(-1)].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers behind ``pack``'s bytes."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    held = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = held[at].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=1))):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= held[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


_ENCODED = "doc_id long, n_ids long, ids binary, seen array<long>, counts array<long>"


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str,
             end_id: int) -> Iterator[pa.RecordBatch]:
    """The token ids of each text and its end id, in two bytes each if all are that small, else in four.

    A task's last row holds no document but how often the task has ``seen`` each token id.
    """
    encoder = piece_encoder(tokenizer)
    end, total = np.array([end_id], "<u4"), np.zeros(0, np.int64)
    names = ["doc_id", "n_ids", "ids", "seen", "counts"]
    numbers = pa.list_(pa.int64())
    for batch in (part for whole in batches for part in slices(whole, ENCODED_BYTES)):
        ids = [np.concatenate([i, end]) for i in encoder.encode(as_strings(batch.column("text")))]
        counts = np.bincount(np.concatenate(ids), minlength=len(total))
        counts[:len(total)] += total
        total = counts
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
             pa.array([(i.astype("<u2") if i.max() < 1 << 16 else i).tobytes() for i in ids], pa.binary()),
             *[pa.nulls(len(ids), numbers)] * 2], names=names)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [*[pa.nulls(1, pa.int64())] * 2, pa.nulls(1, pa.binary()),
         pa.array([seen], numbers), pa.array([total[seen]], numbers)], names=names)


def _document_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The token ids of each document of an encoded batch."""
    for ids, n in zip(batch.column("ids").to_pylist(), batch.column("n_ids").to_pylist()):
        yield np.frombuffer(ids, f"<u{len(ids) // n}")


def _blocks(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Gathers a part's encoded documents, in order, into blocks of ranks."""
    rank_of = np.zeros(int(ranks.value.max()) + 1, np.uint32)
    rank_of[ranks.value] = np.arange(len(ranks.value), dtype=np.uint32)
    part, before = TaskContext.get().partitionId(), 0
    doc_ids: list = []
    documents: list[np.ndarray] = []
    held = 0

    def block() -> pa.RecordBatch:
        lengths = [len(ids) for ids in documents]
        control, data = pack(rank_of[np.concatenate(documents)])
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([before]), pa.array([sum(lengths)]),
             pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
             pa.array([control], pa.binary()), pa.array([data], pa.binary())],
            names=["part", "before", "n_ids", "doc_ids", "lengths", "control", "data"])

    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _document_ids(batch)):
            doc_ids.append(doc_id)
            documents.append(ids)
            held += len(ids)
            if held >= BLOCK_IDS:
                yield block()
                before, held = before + held, 0
                doc_ids, documents = [], []
    if documents:
        yield block()


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every text and write the ids below ``path``, in ascending ``doc_id`` order.

    ``end_id`` closes every document. A NULL text is an empty document; documents with a NULL id come
    first, and rows that share an id follow each other in the order of their lengths and ids. An empty table
    gives no blocks. Other columns are ignored.

    Every text is encoded once. Its ids are kept, in two bytes each if they fit, until they are ranked.
    """
    spark = docs.sparkSession
    rows = published(texts_as_bytes(docs).mapInArrow(partial(_encoded, tokenizer=tokenizer, end_id=end_id), _ENCODED),
                     "encoded_documents", "zstd")
    encoded = rows.filter("seen IS NULL").drop("seen", "counts")
    counts = rows.filter("seen IS NOT NULL").select(F.inline(F.arrays_zip(F.col("seen").alias("id"), F.col("counts").alias("n"))))
    by_rank = (counts.groupBy("id").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy(np.int64))
    (spark.createDataFrame(enumerate(by_rank.tolist()), "rank long, id long")
     .coalesce(1).write.parquet(f"{path}/ranks"))
    ranks = spark.sparkContext.broadcast(by_rank)
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_ids", "ids")
     .mapInArrow(partial(_blocks, ranks=ranks), _BLOCKS)
     .write.parquet(f"{path}/blocks", compression="zstd"))


def _documents(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Decodes blocks; one row per document with its place, length and checksum."""
    for batch in batches:
        for block in batch.to_pylist():
            ids = ranks.value[unpack(block["control"], block["data"], block["n_ids"])].astype("<u4")
            lengths = np.array(block["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            sums = [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]),
                 pa.array(lengths), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the CRC-32 of the document's
    ids, its end id included, as little-endian unsigned 32-bit integers.
    """
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy(np.int64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
             .select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("base")))
    placed = (blocks.join(F.broadcast(parts), "part")
              .withColumn("start", F.col("base") + F.col("before"))
              .select("start", "n_ids", "doc_ids", "lengths", "control", "data"))
    return placed.mapInArrow(partial(_documents, ranks=spark.sparkContext.broadcast(by_rank)),
                             "doc_id long, start long, n_tokens long, ids_crc32 long")
