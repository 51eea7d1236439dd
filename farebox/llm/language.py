"""Language identification by compression.

A text compresses best with a dictionary of its own language. One Zstandard raw-content dictionary per
language is cut from a bounded sample of labelled texts, in lower case. A new text is compressed piece by piece with
every dictionary, and the language with the smallest total wins. If the runner-up comes too close, the
prediction is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import published, slices, text_of
from farebox.settings import broadcast_if_small

#: Sampled texts per language, characters taken of each, and the bytes a dictionary may have.
SAMPLE_TEXTS = 400
SAMPLE_CHARACTERS = 600
DICTIONARY_BYTES = 16 * 1024
#: Dictionaries that a task holds ready at a time.
GROUP = 256
#: Bytes compressed at a time, so that a long text is judged by all of its parts.
PIECE_BYTES = 2048
#: A prediction is rejected if the second-best language needs less than this share more bytes.
LEAST_MARGIN = 0.01


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A raw-content dictionary per language of ``labelled`` (``text``, ``lang``).

    Takes ``SAMPLE_TEXTS`` distinct texts per language in the order of their hashes. Each gives the dictionary an
    equal share, from a place anywhere in the text that its hash tells. So the sample is the same in every run
    and its size does not depend on the corpus. Only texts whose hash is low enough to be among the first ones are compared, about
    ``4 * SAMPLE_TEXTS`` per language, so a common language costs no more than a rare one.
    """
    texts = (labelled.filter("lang IS NOT NULL AND length(text) > 0")
             .select("lang", F.xxhash64("text").alias("hash"), "text"))
    drawn = F.least(F.lit(1.0), 4 * SAMPLE_TEXTS / F.greatest(F.approx_count_distinct("hash"), F.lit(1)))
    highest = published(texts.groupBy("lang").agg((drawn * (1 << 62)).cast("long").alias("highest")), "languages")
    draw = F.shiftrightunsigned("hash", 2)
    begin = F.pmod("hash", F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("draw", "hash")
    sample = (texts.join(broadcast_if_small(highest), "lang").filter(draw <= F.col("highest"))
              .select("lang", "hash", draw.alias("draw"),
                      F.lower(F.substring("text", begin, F.lit(SAMPLE_CHARACTERS))).alias("text"))
              .groupBy("lang", "hash", "draw").agg(F.min("text").alias("text"))
              .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE_TEXTS)
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("nth", F.col("text").cast("binary").alias("text"))))
                                   .alias("texts")))
    share = F.floor(F.lit(DICTIONARY_BYTES) / F.size("texts")).cast("int") - 1
    shares = sample.select("lang", F.transform("texts", lambda t: F.substring(t["text"], F.lit(1), share)).alias("shares"))
    return {r["lang"]: b"\n".join(r["shares"]) for r in shares.orderBy("lang").collect()}


def _packers(contents: list[bytes]) -> list[Callable[[bytes], bytes]]:
    """A function for each dictionary that compresses with it."""
    import zstandard

    packers = []
    for content in contents:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Matches of three bytes count: languages differ in syllables more than in long strings.
        how = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=PIECE_BYTES, dict_size=len(content), min_match=3,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False)
        known.precompute_compress(compression_params=how)
        packers.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how).compress)
    return packers


def _sizes(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes],
           least_margin: float) -> Iterator[pa.RecordBatch]:
    names = np.array([*dictionaries, "und"], object)
    contents = list(dictionaries.values())
    packers = _packers(contents[:GROUP])
    for batch in (part for whole in batches for part in slices(whole)):
        written = np.array(batch.column("has_letter").to_pylist(), bool) & bool(contents)
        # The two smallest sizes so far, and the language of the smallest.
        ranked = np.full((batch.num_rows, 2), np.inf)
        best = np.full(batch.num_rows, -1)
        for start in range(0, len(contents), GROUP):
            if len(contents) > GROUP:
                packers = _packers(contents[start:start + GROUP])
            for row in np.flatnonzero(written):
                text = batch.column("text")[int(row)].as_py()
                pieces = [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
                sizes = np.array([*ranked[row], *(sum(len(pack(piece)) for piece in pieces) for pack in packers)])
                order = np.argsort(sizes, kind="stable")[:2]
                if order[0] > 1:
                    best[row] = start + order[0] - 2
                ranked[row] = sizes[order]
        margin = np.zeros(batch.num_rows)
        margin[written] = 1 - ranked[written, 0] / ranked[written, 1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names[best], pa.string()),
             pa.array(margin), pa.array(written & (margin < least_margin))],
            names=["doc_id", "lang_pred", "score", "rejected"])


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes],
                     least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every row of ``docs``.

    ``score`` is the share of bytes that the best dictionary saves over the second best, from 0 to 1.
    ``rejected`` marks predictions whose score is below ``least_margin``; the best guess is given all the
    same. A NULL text, one without a letter, and every text if no language was learned, is ``und`` with
    score 0. Equal sizes go to the language first by name. Other columns are ignored.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.rlike(text_of(), F.lit(r"\p{L}")).alias("has_letter"),
                       F.lower(text_of()).cast("binary").alias("text"))
    return read.mapInArrow(partial(_sizes, dictionaries=dictionaries, least_margin=least_margin),
                           "doc_id long, lang_pred string, score double, rejected boolean")
