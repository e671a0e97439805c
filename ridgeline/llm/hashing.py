"""Vectorised hashing of the words of many texts at once.

A text's words are the runs between ASCII white space, with A-Z lower-cased.
All words of a batch are hashed with a handful of NumPy passes over the UTF-8
bytes of the Arrow column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18
_MULTIPLIERS = np.array([pow(0xD1342543DE82EF95, i + 1, 1 << 64) for i in range(64)], np.uint64)

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_space = np.zeros(256, bool)
_space[[32, 9, 10, 11, 12, 13]] = True


def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            cls.up = _power_table(_BASE, n + _PIECE)
            cls.down = _power_table(pow(_BASE, -1, 1 << 64), n + _PIECE)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array with a blank after each text, and where each text begins (n + 1 offsets)."""
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), blank, nothing)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _hash_words(data: np.ndarray, space: np.ndarray, affix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word of one piece; with ``affix``, also hashes of its first and last bytes."""
    up, down = _Powers.upto(len(data))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])

    def run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))

    if affix:
        return starts, np.stack([run(starts, ends), run(starts, np.minimum(starts + affix, ends)),
                                 run(np.maximum(ends - affix, starts), ends)], axis=1)
    return starts, run(starts, ends)


def word_hashes(texts: pa.Array, breaks: np.ndarray = _space, affix: int = 0, letters: np.ndarray = _lower) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the index of each text's first word (n + 1 indices).

    ``breaks`` marks the bytes between words, blanks among them; ``letters``
    gives the byte that each byte counts as.  With
    ``affix``, each word has three hashes: its own and those of its first and
    last ``affix`` bytes.  Long inputs are hashed in pieces that end at white space, so memory stays
    a small multiple of the text itself.
    """
    data, begins = text_bytes(texts)
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty((0, 3) if affix else 0, np.uint64)], 0
    while at < len(data):
        piece = data[at:at + _PIECE]
        space = breaks[piece]
        if at + len(piece) < len(data):
            last = len(piece) - 1 - int(np.argmax(space[::-1]))
            if not space[last]:  # one word longer than a piece
                piece = data[at:]
                space = breaks[piece]
                last = int(np.argmax(space))
            piece, space = piece[:last + 1], space[:last + 1]
        s, h = _hash_words(letters[piece], space, affix)
        starts.append(s + at)
        hashes.append(h)
        at += len(piece)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's set of distinct ``size``-word shingles, as sorted 64-bit hashes.

    A text with fewer words gives its whole word sequence as the only
    element; one without words gives an empty set.
    """
    words, offsets = word_hashes(texts)
    rolled = np.empty(0, np.uint64)
    if len(words) >= size:
        rolled = mix(sum(words[i:len(words) - size + 1 + i] * _MULTIPLIERS[i] for i in range(size)))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= size:
            hashes = np.sort(rolled[a:b - size + 1])
            fresh = np.empty(len(hashes), bool)
            fresh[0] = True
            np.not_equal(hashes[1:], hashes[:-1], out=fresh[1:])
            yield hashes[fresh]
        elif b > a:
            short = (words[a:b] * _MULTIPLIERS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short]))
        else:
            yield np.empty(0, np.uint64)
