"""Word shingles and SuperMinHash signatures of many texts at once, computed on numpy arrays.

A batch of texts is one flat byte buffer. Words are runs of bytes that are not ASCII white space, and
A-Z count as a-z. Every word gets a 64-bit hash from its bytes, every run of ``width`` words a 64-bit
hash from its words, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += _U(32)
_BYTE_CODES = mix(_FOLD + _U(0x9E3779B97F4A7C15))
#: Bytes between words: ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Bytes between words when punctuation does not belong to a word: ASCII other than letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = _U(0x9E3779B97F4A7C15 | 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                between: np.ndarray = SPACES, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, and the number of words in each text.

    ``data`` holds the bytes of all texts, text ``i`` at ``offsets[i]:offsets[i + 1]``; ``between``
    marks the byte values that separate words. With ``first_bytes`` a hash covers only a word's beginning.
    """
    n_texts = len(offsets) - 1
    inside = ~between[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(n_texts, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    at = np.flatnonzero(inside)
    word = np.cumsum(begins[at]) - 1
    place = at - starts[word]
    powers = np.ones(int(place.max()) + 1, np.uint64)
    powers[1:] = _BASE
    powers = np.cumprod(powers, dtype=np.uint64)
    codes = _BYTE_CODES[data[at]] * powers[place]
    if first_bytes is not None:
        codes[place >= first_bytes] = 0
    hashes = mix(np.add.reduceat(codes, np.searchsorted(at, starts)))
    counts = np.diff(np.searchsorted(starts, offsets))
    return hashes, counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray,
                 width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, flat, and the size of each set.

    A text of fewer than ``width`` words has its whole word sequence as one shingle. A text without
    words has an empty set.
    """
    words, counts = word_hashes(data, offsets)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), made)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
    begin = first[owner] + nth
    length = np.minimum(counts[owner], width)
    hashes = np.zeros(len(owner), np.uint64)
    for k in range(width):
        has = length > k
        follower = words[np.minimum(begin + k, max(len(words) - 1, 0))] if len(words) else hashes
        hashes = np.where(has, mix(hashes * _U(3) + follower + _U(k + 1)), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set that together identify it; 0 for an empty set."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return tuple(np.diff(np.concatenate([[_U(0)], np.cumsum(mix(hashes ^ salt), dtype=np.uint64)])[ends])
                 for salt in (_BASE, _BASE >> _U(1)))


def sketches(hashes: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """A row of ``words`` 64-bit words per set: each bit is the parity of the elements that fall on it.

    An element in both of two sets changes both sketches alike, so the sketches differ in no more bits
    than the sets differ in elements.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bit = mix(hashes) % _U(64 * words)
    out = np.zeros((len(sizes), words), np.uint64)
    np.bitwise_xor.at(out.reshape(-1), owner * words + (bit >> _U(6)).astype(np.int64), _U(1) << (bit & _U(63)))
    return out


def signatures(hashes: np.ndarray, sizes: np.ndarray, m: int) -> np.ndarray:
    """SuperMinHash signatures: one row of ``m`` values per set; ``m`` is prime.

    Every element ranks the ``m`` places by a permutation of its own, and a place keeps the lowest
    rank (and, within it, the lowest random fraction) that any element gives it. Since one element
    spreads its low ranks over different places, the places are negatively correlated, which lowers
    the variance of the estimated similarity below that of ``m`` independent minima. The permutation
    is ``rank -> (a * rank + b) mod m``; over a prime ``m`` any two places are as evenly distributed
    as under a fully random permutation. Ranks are dealt out from the lowest, and a set stops as soon
    as each of its places holds a rank that no later one can beat: after two or three ranks for a
    set larger than ``m``.
    """
    out = np.full((len(sizes), m), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    a = (hashes >> _U(33)) % _U(m - 1) + _U(1)
    place = (hashes & _U(0xFFFFFFFF)) % _U(m)
    for rank in range(m):
        if not len(owner):
            break
        fraction = mix(hashes ^ _U(mix(np.array([rank + 1], np.uint64))[0])) >> _U(16)
        np.minimum.at(flat, owner * m + place.astype(np.int64), fraction | _U(rank << 48))
        place = (place + a) % _U(m)
        if rank % 4 == 0 or rank < 8:
            active = np.unique(owner)
            open_ = np.zeros(len(sizes), bool)
            open_[active] = out[active].max(axis=1) >= _U((rank + 1) << 48)
            keep = open_[owner]
            if not keep.all():
                owner, hashes, a, place = owner[keep], hashes[keep], a[keep], place[keep]
    return out
