"""Token counts of whole texts without encoding every text.

A tokenizer normalises a text, cuts it into pre-tokens and then cuts each pre-token into pieces on its own. So
the pieces of each distinct pre-token are counted once, and a document's tokens are the sum over its
pre-tokens of frequency times pieces. No token id is ever stored.

The most frequent pre-tokens of a sample, a table of bounded size, are looked up while the texts are read. Only
the others leave the task, with their frequencies, and meet their number of pieces in a join. The sample
decides which way a pre-token takes, never how it counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import published, slices, text_of

#: Most pre-tokens in the table that every task holds, and the most characters that one in it may have.
FREQUENT = 200_000
FREQUENT_CHARACTERS = 48
#: About how many texts are sampled to choose them.
SAMPLED_TEXTS = 20_000
#: White-space delimited words that a worker process remembers at most.
KEPT_WORDS = 400_000

#: Marks a word with a pre-token that is not in the table, above any number of pieces.
_OPEN = 1 << 40


class PreTokens:
    """Cuts words into pre-tokens as a tokenizer does, and counts the pieces of a pre-token."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self._encoder = Tokenizer.from_file(tokenizer)
        self._encoder.no_truncation()
        self._encoder.no_padding()
        self._special = [t.content for t in self._encoder.get_added_tokens_decoder().values()]

    def cut(self, words: list[str]) -> list[list[str] | int]:
        """The pre-tokens of each word.

        A word that holds a special token's string or unusual white space gets its number of tokens
        instead, from the tokenizer.
        """
        plain = [len(w.split()) == 1 and w == w.strip() and not any(s in w for s in self._special) for w in words]
        out = [[] if p else len(self._encoder.encode(w, add_special_tokens=False)) for w, p in zip(words, plain)]
        cut = [pre_tokens for pre_tokens, p in zip(out, plain) if p]
        text = " ".join(w for w, p in zip(words, plain) if p)
        if self._encoder.normalizer:
            text = self._encoder.normalizer.normalize_str(text)
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") == 32)
        found = self._encoder.pre_tokenizer.pre_tokenize_str(text)
        for at, (pre_token, _) in zip(np.searchsorted(spaces, [begin for _, (begin, _) in found]).tolist(), found):
            cut[at].append(pre_token)
        return out

    def pieces(self, pre_token: str) -> int:
        """Into how many tokens a pre-token is cut."""
        return len(self._encoder.model.tokenize(pre_token))


@lru_cache(maxsize=1)
def pre_tokens_of(tokenizer: str) -> PreTokens:
    """The pre-tokens of this worker process."""
    return PreTokens(tokenizer)


def _sampled(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """How often the texts hold each pre-token."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = Counter(w for text in batch.column("text").to_pylist() for w in text.split())
        found = Counter()
        for cut, n in zip(pre_tokens_of(tokenizer).cut([w.decode("utf-8", "replace") for w in words]), words.values()):
            for pre_token in cut if isinstance(cut, list) else ():
                found[pre_token] += n
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                         names=["pre_token", "n"])


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """The number of pieces of each pre-token."""
    for batch in batches:
        pieces = map(pre_tokens_of(tokenizer).pieces, batch.column("pre_token").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("pre_token"), pa.array(pieces, pa.int64())],
                                         names=["pre_token", "pieces"])


_COUNTED = ("doc_id long, n_bytes long, digest long, known long, rare array<string>, times array<long>")


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str, frequent) -> Iterator[pa.RecordBatch]:
    """Each text's tokens in frequent pre-tokens, and its other pre-tokens with their frequencies."""
    table = frequent.value
    sizes: dict[bytes, int] = {}
    rare: dict[bytes, list[str]] = {}
    for batch in (part for whole in batches for part in slices(whole)):
        texts = [text.split() for text in batch.column("text").to_pylist()]
        new = list(set().union(*texts).difference(sizes))
        if len(sizes) + len(new) > KEPT_WORDS:
            sizes, rare = {}, {}
            new = list(set().union(*texts))
        for word, cut in zip(new, pre_tokens_of(tokenizer).cut([w.decode("utf-8", "replace") for w in new])):
            if isinstance(cut, int):
                sizes[word] = cut
                continue
            unknown = [p for p in cut if p not in table]
            sizes[word] = sum(table[p] for p in cut if p in table) + (_OPEN if unknown else 0)
            if unknown:
                rare[word] = unknown
        known, others = [], []
        for words in texts:
            total = sum(map(sizes.__getitem__, words))
            known.append(total % _OPEN)
            others.append(Counter(p for w in words if w in rare for p in rare[w]) if total >= _OPEN else {})
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "n_bytes", "digest")), pa.array(known, pa.int64()),
             pa.array([list(o) for o in others], pa.list_(pa.string())),
             pa.array([list(o.values()) for o in others], pa.list_(pa.int64()))],
            names=["doc_id", "n_bytes", "digest", "known", "rare", "times"])


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer file that drops white space. No special tokens are added;
    special strings inside a text count as the tokenizer's defaults have it. A NULL or empty text has no
    tokens. Repeated rows and rows with a NULL ``doc_id`` are counted each on its own; other columns are
    ignored.
    """
    text = text_of()
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))
    pieces = partial(_pieces, tokenizer=tokenizer)
    most = (rows.select("text").sample(min(1.0, SAMPLED_TEXTS / max(docs.count(), 1)), seed=0)
            .mapInArrow(partial(_sampled, tokenizer=tokenizer), "pre_token string, n long")
            .filter(F.length("pre_token") <= FREQUENT_CHARACTERS).groupBy("pre_token").agg(F.sum("n").alias("n"))
            .filter("n > 1").orderBy(F.desc("n"), "pre_token").limit(frequent).select("pre_token"))
    table = {r["pre_token"]: r["pieces"] for r in most.mapInArrow(pieces, "pre_token string, pieces long").collect()}

    counted = published(rows.mapInArrow(
        partial(_counted, tokenizer=tokenizer, frequent=docs.sparkSession.sparkContext.broadcast(table)), _COUNTED),
        "counted_pre_tokens", "zstd")
    rare = (counted.select("doc_id", "digest", F.posexplode(F.arrays_zip("rare", "times")).alias("nth", "of"))
            .select("doc_id", "digest", "nth", F.col("of.rare").alias("pre_token"), F.col("of.times").alias("times")))
    distinct = published(rare.select("pre_token").distinct().mapInArrow(pieces, "pre_token string, pieces long"),
                         "pre_token_pieces")
    # Repeated rows of the table bring their pre-tokens as often as they occur.
    sums = (rare.join(distinct, "pre_token").groupBy(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
            .agg((F.sum(F.col("times") * F.col("pieces")) / F.sum((F.col("nth") == 0).cast("long")))
                 .cast("long").alias("others")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("digest") == F.col("__digest"))
    return counted.select("doc_id", "n_bytes", "digest", "known").join(sums, same, "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens"))
