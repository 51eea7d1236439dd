"""Fast, exact encoding of whole texts with a byte-level tokenizer.

The tokenizer cuts a text before every space that follows or precedes a visible character, so the
pieces that begin at such spaces can be encoded on their own. Pieces recur, so their ids are kept and each
worker process encodes a frequent one once. A new piece is cut further, into the words and signs that the
tokenizer's model encodes one by one: many new pieces are known words with other signs around them.
A text with other spaces, or with a special token's string, is encoded whole, and so is every text if the
tokenizer normalises texts or cuts them by another rule.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Most pieces in each of the two generations kept, and the longest piece that is kept.
KEPT_PIECES = 500_000
KEPT_CHARACTERS = 64

#: A space after white space and before more of it or the end: part of a run that is encoded whole (RE2).
_WHITE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_OPEN_SPACE = rf"{_WHITE} (?:{_WHITE}|\z)"

#: Letters and signs of common scripts. Pieces with any other character are cut by the tokenizer itself.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԣא-תء-ي가-힣"
SIGNS = r"!-/:-@\[-`{-~¡-©«¬®-±´¶-¸»¿×÷‐-‧‰-‾€"
_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[{SIGNS}]+|[\t-\r ]+(?!\S)|[\t-\r ]+")

#: The character that stands for each byte in the vocabulary: itself if visible, else one from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTES = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids, from the ids of pieces met before."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._encoder = Tokenizer.from_file(tokenizer)
        self._encoder.no_truncation()
        self._encoder.no_padding()
        self._model = self._encoder.model
        cutter = self._encoder.pre_tokenizer
        self._by_pieces = (isinstance(cutter, ByteLevel) and cutter.use_regex and not cutter.add_prefix_space
                           and self._encoder.normalizer is None)
        largest = max(self._encoder.get_vocab().values(), default=0)
        self._as_bytes = [i.to_bytes(4, "little") for i in range(largest + 1)]
        self._special = [t.content for t in self._encoder.get_added_tokens_decoder().values()]

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        tokens = self._model.tokenize(codecs.charmap_decode(word.encode(), "strict", _BYTES)[0])
        return b"".join([self._as_bytes[t.id] for t in tokens])

    def _word_ids(self, word: str) -> bytes:
        ids = self._kept.get(word)
        if ids is None:
            ids = self._encode_word(word)
            self._keep(word, ids)
        return ids

    def _learn(self, piece: str) -> bytes:
        """The ids of a new piece, from those of its words."""
        words = _WORDS.findall(piece)
        return b"".join(map(self._word_ids, words)) if "".join(words) == piece else self._ids(piece)

    def _keep(self, piece: str, ids: bytes) -> None:
        if len(piece) <= KEPT_CHARACTERS:
            self._kept[piece] = ids

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece.

        A full generation of pieces becomes the older one, from which those that still occur come back.
        """
        ids = list(map(self._kept.get, pieces))
        new = [i for i, known in enumerate(ids) if known is None]
        if len(self._kept) + len(new) > KEPT_PIECES:
            self._older, self._kept = self._kept, {}
        for i in new:
            piece = pieces[i]
            ids[i] = self._older.get(piece)
            if ids[i] is None:
                ids[i] = self._learn(piece)
            self._keep(piece, ids[i])
        return ids

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """All ids of each text, without added special tokens."""
        if not self._by_pieces:
            return [np.frombuffer(self._ids(text), "<u4") for text in texts.to_pylist()]
        whole = pc.match_substring_regex(texts, _OPEN_SPACE)
        for special in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        apart = {i: np.frombuffer(self._ids(texts[i].as_py()), "<u4") for i in pc.indices_nonzero(whole).to_pylist()}
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = cut.offsets.to_numpy()
        pieces = cut.flatten().dictionary_encode()
        # The first piece of a text follows no space.
        first = pieces.take(pa.array(bounds[:-1])).to_pylist()
        at = pieces.indices.to_numpy().copy()
        at[bounds[:-1]] = len(pieces.dictionary) + np.arange(len(first))
        follows = np.zeros(len(pieces.dictionary) + len(first), bool)
        follows[at] = True
        spaced = pc.binary_join_element_wise(" ", pieces.dictionary, "")
        spaced = pc.if_else(follows[:len(spaced)], spaced, "").to_numpy(zero_copy_only=False)
        ids = pa.array(self._pieces([*spaced, *first]), pa.large_binary()).take(pa.array(at))
        data = np.frombuffer(ids.buffers()[2] or b"", "<u4")
        ends = (np.frombuffer(ids.buffers()[1], np.int64)[bounds] // 4).tolist()
        return [apart[i] if i in apart else data[a:b] for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of this worker process, which later tasks find with its pieces."""
    return PieceEncoder(tokenizer)
