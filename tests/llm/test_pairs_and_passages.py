"""Hard negatives, fill-in-the-middle texts and repeated passages against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import fill_in_middle, hard_negatives, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("m, k, n", [(1, 1, 1), (49, 50, 51), (130, 99, 201), (3, 400, 3)])
def test_recursive_products_are_exact(m, k, n):
    draw = np.random.default_rng(m)
    for most in (5, 1 << 26):  # small numbers take the floating-point leaf, large ones the integer leaf
        a, b = draw.integers(-most, most, (m, k)), draw.integers(-most, most, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, every, positives=5, negatives=10):
    usable = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v, _ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for i, label, v in usable:
        if i % every == 0:
            scored = sorted((-int(v @ w), j, other) for j, other, w in usable)
            best = [(-s, j) for s, j, other in scored if other == label and j != i][:positives]
            for p, positive in best:
                found = [(-s, j) for s, j, other in scored if other != label and 30 * p <= -100 * s <= 90 * p]
                yield from ((i, positive, rank, j, p, s) for rank, (s, j) in enumerate(found[:negatives], 1))


def test_hard_negatives_equal_a_plain_search(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), [draw.choice([-.1, 0., .25, .5]) for _ in range(6)], "clash")
            for i in range(400)]
    rows += [(400, 1, None, ""), (410, 1, [None] * 6, ""), (420, 2, [float("inf")] * 6, ""),
             (430, 2, [float("nan")] * 6, ""), (440, 9, [.5] * 6, "")]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 20))


def test_hard_negatives_of_an_empty_table_and_of_vectors_of_two_lengths(spark):
    anchor = F.col("vec_id") == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), anchor).count() == 0
    rows = [(0, 1, [1., 1.], ""), (1, 1, [1.], ""), (2, 2, [.5, 0., 7.], "")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), anchor).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]


def plain_middle(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, _, order = (int(draw[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text, text
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = order % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), out, text


@pytest.mark.parametrize("piece_bytes", [7, 1 << 16])
def test_middles_move_and_come_back(spark, piece_bytes):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["ab ", "é", "\n", "\n\n", "word\n", "\r"]) for _ in range(draw.randint(0, 60)))
             for _ in range(80)]
    rows = [*enumerate([*texts, None, "", "\n", "no <P> here", "x" * 300]), (3, texts[3]), (4, "same id"), (None, "a\nb")]
    pieces = fill_in_middle.assemble(spark.createDataFrame(rows, "doc_id long, text string"), "7:", piece_bytes=piece_bytes)
    expected = [plain_middle(*r) for r in rows]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (Counter(map(tuple, fill_in_middle.verify(pieces).collect()))
            == Counter((*r[:5], sha(r[5]), sha(r[6])) for r in expected))
    assert (Counter(map(tuple, fill_in_middle.join_texts(pieces).collect()))
            == Counter((r[0], r[2], r[5]) for r in expected))


def test_an_empty_table_has_no_pieces(spark):
    pieces = fill_in_middle.assemble(spark.createDataFrame([], "doc_id long, text string"))
    assert fill_in_middle.verify(pieces).count() == fill_in_middle.join_texts(pieces).count() == 0


def plain_removal(rows, width):
    words = {i: WORD.findall(t or "") for i, t in rows}
    windows = {i: [tuple(w[k:k + width]) for k in range(len(w) - width + 1)] for i, w in words.items()}
    first = {}
    for i in sorted(windows, reverse=True):
        first.update(dict.fromkeys(windows[i], i))
    for i, w in words.items():
        gone = {k + j for k, window in enumerate(windows[i]) if first[window] < i for j in range(width)}
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


def passages():
    """Made-up texts that share passages at odd places, repeat themselves, or are copies with few changes."""
    draw = random.Random(3)
    sources = [[f"w{draw.randint(0, 200)}" for _ in range(300)] for _ in range(4)]
    for i in range(150):
        words = []
        for _ in range(draw.randint(1, 4)):
            start = draw.randint(0, 250)
            words += draw.choice(sources)[start:start + draw.randint(20, 150)]
            words += [f"own{draw.randint(0, 9)}" for _ in range(draw.choice([0, 0, 1, 20]))]
        if i % 13 == 0:
            words = ["same"] * draw.randint(40, 300) + words[:20]
        if i % 17 == 0:
            words = sources[0][:]
            words[draw.randint(0, 299)] = "changed"
        yield i, draw.choice([" ", "\n", " \t "]).join(words)
    yield from [(200, None), (201, ""), (202, " "), (203, " ".join(sources[1][:49])), (204, " ".join(sources[1][:50]))]


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_repeated_passages_equal_a_plain_search(spark, monkeypatch, broadcast_rows):
    small = repeated_passages.broadcast_if_small
    monkeypatch.setattr(repeated_passages, "broadcast_if_small", lambda df: small(df, broadcast_rows))
    rows = list(passages())
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    expected = sorted(plain_removal(rows, 50))
    assert sorted(map(tuple, found.collect())) == expected
    assert 0 < sum(r[2] for r in expected) < sum(r[1] for r in expected)


def test_rows_without_an_id_and_rows_that_share_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, text + " more"), (None, text), (2, "new " + text)]
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (Counter((r.doc_id, r.n_removed, r.text == "") for r in found)
            == Counter({(1, 0, False): 3, (None, 60, True): 1, (2, 60, False): 1}))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated(empty).count() == 0
