"""Fill-in-the-middle training texts, assembled by a secondary sort.

Every text is cut at two line ends into prefix, middle and suffix, and leaves its task as pieces of a few
whole lines each, keyed by the document and the piece's place in the output. A shuffle by document that
sorts by place puts the pieces in output order, so a text is never gathered whole: whoever reads the pieces
takes them one at a time. Sorting the same partitions once more, by the order that the markers tell, restores
the source text without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import text_of

#: What begins the prefix, the suffix and the middle of an output text.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of sections in each form, and their order in the source text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SOURCE_ORDER = (PREFIX, MIDDLE, SUFFIX)

#: Most bytes of a piece.
PIECE_BYTES = 1 << 16
#: Rows that a task hands on at a time, and the bytes after which it does so earlier.
BATCH_ROWS, BATCH_BYTES = 4096, 1 << 22

_DOCUMENT = ["doc_id", "text_hash"]
_PIECES = ("doc_id long, text_hash long, place long, form string, n_lines long, prefix_chars long, "
           "middle_chars long, piece binary")
_SORTED = "section int, " + _PIECES + ", copies long, output_sha256 string"


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size; ``schema`` is in Spark's notation."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes))
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield _batch(held, fields)
            held, size = [], 0
    if held:
        yield _batch(held, fields)


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, as tuples."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def _line_starts(text: bytes, lines: list[int]) -> list[int]:
    """Where the given lines of ``text`` begin; ``lines`` ascend, and the one after the last begins at the end."""
    out, at, done = [], 0, 0
    for line in lines:
        while done < line:
            at = text.find(b"\n", at) + 1 or len(text)
            done += 1
        out.append(at)
    return out


def _cut(text: bytes, seed: str, form_percent: int, spm_percent: int) -> tuple:
    """The form of a text, its number of lines, and its sections in output order as (marker, bytes)."""
    n = text.count(b"\n") + (not text.endswith(b"\n") and text != b"")
    draw = hashlib.sha256(seed.encode()).digest()
    first, second, formed, order = (int.from_bytes(draw[i:i + 4], "big") for i in (0, 4, 8, 12))
    if not text or any(mark in text for mark in SOURCE_ORDER) or formed % 100 >= form_percent:
        return "plain", n, None, None, [(b"", text)]
    begin, end = _line_starts(text, sorted((first % (n + 1), second % (n + 1))))
    sections = {PREFIX: text[:begin], MIDDLE: text[begin:end], SUFFIX: text[end:]}
    form = "spm" if order % 100 < spm_percent else "psm"
    return (form, n, _characters(sections[PREFIX]), _characters(sections[MIDDLE]),
            [(mark, sections[mark]) for mark in FORMS[form]])


def _cut_all(batches: Iterator[pa.RecordBatch], seed: str, form_percent: int, spm_percent: int,
             piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """The output pieces of every text; each section begins a piece."""
    def rows() -> Iterator[tuple]:
        for doc_id, text_hash, text in _rows(batches):
            form, *figures, sections = _cut(text, f"{seed}{'' if doc_id is None else doc_id}", form_percent, spm_percent)
            place = 0
            for mark, section in sections:
                at = 0
                while at < len(section) or not at:
                    end = min(at + piece_bytes, len(section))
                    if end < len(section):
                        end = section.rfind(b"\n", at, end) + 1 or end
                    yield doc_id, text_hash, place, form, *figures, (b"" if at else mark) + section[at:end]
                    at, place = end or 1, place + 1
    return _batches(rows(), _PIECES)


def assemble(docs: DataFrame, seed: str = "", form_percent: int = 100, spm_percent: int = 50,
             piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The fill-in-the-middle version of every text of ``docs``, as pieces in output order.

    A text is cut into lines. Two draws from ``seed`` and ``doc_id`` say after how many lines its prefix and
    its middle end. ``form_percent`` of the texts are rearranged, of these ``spm_percent`` with the suffix
    first; the rest is ``plain``, as are empty texts and those that hold a marker. A piece has at most
    ``piece_bytes`` and ends with a line unless a single line is longer.

    Returns ``doc_id``, ``text_hash``, ``place``, ``form``, ``n_lines``, ``prefix_chars``, ``middle_chars``
    and ``piece``. All pieces of a document lie in one partition, sorted by ``place``; joined, they are the
    output text. A NULL text is an empty one, a NULL id draws as an empty one. Repeated rows give
    repeated pieces, side by side. Other columns are ignored.
    """
    text = text_of()
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"),
                        text.cast("binary").alias("text"))
            .mapInArrow(partial(_cut_all, seed=seed, form_percent=form_percent, spm_percent=spm_percent,
                                piece_bytes=piece_bytes), _PIECES)
            .repartition(*_DOCUMENT).sortWithinPartitions(*_DOCUMENT, "place"))


def _documents(rows: Iterator[tuple], key: Callable[[tuple], tuple]) -> Iterator[tuple[bool, tuple]]:
    """Rows with a flag that tells the first one of each document."""
    before = None
    for row in rows:
        yield key(row) != before, row
        before = key(row)


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests each output text; yields its pieces without markers, each with its section in the source.

    The section follows from the markers in the output alone: no rearranged text holds one of its own. A
    last row of each document, after all sections, carries its figures.
    """
    def rows() -> Iterator[tuple]:
        digest, last, copies, section = None, None, 1, 0

        def closed() -> tuple:
            return (len(SOURCE_ORDER), *last[:-1], None, copies, digest.hexdigest())

        for is_new, row in _documents(_rows(batches), lambda r: r[:2]):
            if is_new:
                if last:
                    yield closed()
                digest, copies, section = hashlib.sha256(), 1, 0
            elif row[2] == last[2]:
                # A repeated row of the table: the same piece again.
                copies += row[2] == 0
                continue
            *_, form, _, _, _, piece = row
            digest.update(piece)
            if form != "plain" and piece[:3] in SOURCE_ORDER:
                section, piece = SOURCE_ORDER.index(piece[:3]), piece[3:]
            yield section, *row[:-1], piece, None, None
            last = row
        if last:
            yield closed()
    return _batches(rows(), _SORTED)


_DIGESTS = ("doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, "
            "output_sha256 string, restored_sha256 string")


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document from its pieces in source order and the closing row."""
    def rows() -> Iterator[tuple]:
        digest = None
        for is_new, row in _documents(_rows(batches), lambda r: r[1:3]):
            if is_new:
                digest = hashlib.sha256()
            section, doc_id, _, _, form, n, prefix, middle, piece, copies, output = row
            if section < len(SOURCE_ORDER):
                digest.update(piece)
                continue
            for _ in range(copies):
                yield doc_id, n, form, prefix, middle, output, digest.hexdigest()
    return _batches(rows(), _DIGESTS)


def verify(pieces: DataFrame) -> DataFrame:
    """Digests of every text that ``assemble`` made and of the source text restored from it.

    Returns ``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256`` and
    ``restored_sha256``, once per row of the source table. The pieces stay in their partitions and are only
    sorted anew.
    """
    return (pieces.mapInArrow(_digest_output, _SORTED)
            .sortWithinPartitions(*_DOCUMENT, "section", "place")
            .mapInArrow(_digest_restored, _DIGESTS))


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The output text of every document."""
    def rows() -> Iterator[tuple]:
        held, last, copies = [], None, 1
        for is_new, row in _documents(_rows(batches), lambda r: r[:2]):
            if is_new:
                for _ in range(copies if last else 0):
                    yield last[0], last[3], b"".join(held).decode("utf-8", "replace")
                held, copies = [], 1
            elif row[2] == last[2]:
                copies += row[2] == 0
                continue
            held.append(row[-1])
            last = row
        for _ in range(copies if last else 0):
            yield last[0], last[3], b"".join(held).decode("utf-8", "replace")
    return _batches(rows(), "doc_id long, form string, text string")


def join_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and ``text``: the texts that ``assemble`` made, for a training set."""
    return pieces.mapInArrow(_join, "doc_id long, form string, text string")
