"""What several corpus operators share: reading texts in tasks, and small published tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.settings import fresh_work_dir

#: ASCII white space, and a word: a run of anything else (Java regular expressions).
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a task turns into arrays at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 21


def text_of(name: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def texts_as_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes, for tasks that read whole batches as arrays."""
    return docs.select("doc_id", text_of().cast("binary").alias("text"))


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose texts hold at most ``max_bytes`` together, or one row each."""
    sizes = np.diff(text_offsets(batch.column("text")))
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def text_offsets(texts: pa.BinaryArray) -> np.ndarray:
    """Where each text begins in the column's data buffer, and where the last one ends."""
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    return raw.astype(np.int64)


def text_bytes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array and the offsets of each text in it."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return (np.frombuffer(data, np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0])),
            offsets - offsets[0])


def as_strings(texts: pa.BinaryArray) -> pa.StringArray:
    """UTF-8 bytes as strings, with the replacement character for bytes that are no UTF-8."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A flat array as a list column with the given list sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def published(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new shared folder and read back, so that later steps never repeat its work."""
    spark: SparkSession = df.sparkSession
    path = fresh_work_dir(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
