"""Word hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
A-Z count as a-z. Words are handled as 64-bit hashes from here on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Text is hashed in pieces of about this many bytes, cut between words, so that
#: the working arrays stay small whatever the length of a text.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTER = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended when a longer piece comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            tables = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
            self.up, self.down = tables
        return self.up, self.down


_POWERS = _Powers()


def _cuts(data: np.ndarray, firsts: np.ndarray) -> list[int]:
    """Ends of the pieces: after white space or before a new text."""
    ends, at = [], 0
    while at < len(data):
        end = at + PIECE_BYTES
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            text = int(firsts[np.searchsorted(firsts, end, side="right") - 1])
            back = max(at + int(spaces[-1]) + 1 if len(spaces) else 0, text)
            while back <= at and end < len(data):  # one word is longer than the piece
                spaces = np.flatnonzero(_SPACE[data[end : end + PIECE_BYTES]])
                k = np.searchsorted(firsts, end)
                text = int(firsts[k]) if k < len(firsts) else len(data)
                word = end + int(spaces[0]) + 1 if len(spaces) else end + PIECE_BYTES + 1
                if min(text, word) <= end + PIECE_BYTES:
                    back = min(text, word)
                else:
                    end += PIECE_BYTES
            end = back if back > at else len(data)
        ends.append(min(end, len(data)))
        at = ends[-1]
    return ends


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin.

    The second array has one entry more than there are texts; text ``i`` has the
    words from entry ``i`` to entry ``i + 1``. A null text has no words.
    """
    hashes, begins, *_ = word_spans(texts)
    return hashes, begins


def word_spans(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`word_hashes` returns, the texts' UTF-8 bytes, and each word's first byte and end there."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), np.zeros(1, np.int64), none.astype(np.uint8), none, none
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    found, starts, ends, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for end in _cuts(data, bounds[:-1]):
        piece = data[at:end]
        inside = np.zeros(len(piece) + 1, dtype=bool)
        inside[:-1] = ~_SPACE[piece]
        fresh = np.zeros(len(piece) + 1, dtype=bool)  # a text begins here
        fresh[bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at] = True
        before = np.concatenate(([False], inside[:-1]))
        first = np.flatnonzero(inside & (fresh | ~before))
        after = np.flatnonzero(before & (fresh | ~inside))
        up, down = _POWERS.of(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTER[piece] * up[: len(piece)], out=total[1:])
        found.append(mix((total[after] - total[first]) * down[first] + (after - first).astype(np.uint64)))
        starts.append(first + at)
        ends.append(after + at)
        at = end
    first = np.concatenate(starts)
    return np.concatenate(found), np.searchsorted(first, bounds), data, first, np.concatenate(ends)


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words has its whole sequence as its one run; a text
    without words has none. Repeated runs are kept.
    """
    counts = np.diff(begins)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    out = np.empty(int(offsets[-1]), np.uint64)
    place = np.arange(len(out)) - np.repeat(offsets[:-1] - begins[:-1], runs)
    long = np.repeat(counts >= size, runs)
    out[long] = mix(total[place[long]])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        h = counts[i : i + 1].astype(np.uint64)
        for k in range(begins[i], begins[i + 1]):
            h = mix(h) + words[k : k + 1]
        out[offsets[i]] = mix(h)[0]
    return out, offsets
