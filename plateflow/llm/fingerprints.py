"""Small fingerprints of texts that tell how much two of them share.

One permutation is enough: every run of five words is hashed once and falls into one
of many bins, which keeps its least hash. A bin that stays empty takes the value of
the first full one in a fixed random order of its own, so that similar texts fill it
alike. Of each value only the lowest bits are stored; chance makes them agree
now and then, which the estimate takes off again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from plateflow.llm.words import mix, shingle_hashes, word_hashes

BINS = 512
#: Stored bits of each bin's value; two of them share a byte.
BITS = 4
_EMPTY = np.uint64(2**64 - 1)
#: For each bin, all bins in the order in which it borrows from them, and the place of each bin in that order.
_ORDER = np.random.default_rng(13).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_PLACE = np.argsort(_ORDER, axis=1)
#: So many bins of the order are tried for all texts at once before what is left is settled text by text.
_TRIES = 12


def least_hashes(members: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set of 64-bit hashes, the least one in each bin; empty bins hold the largest number."""
    least = np.full((len(begins) - 1) * BINS, _EMPTY)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    bins = (members >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(least, owner * BINS + bins, members)
    return least.reshape(-1, BINS)


def filled(least: np.ndarray) -> np.ndarray:
    """The bins with a value in each empty one, borrowed in its own order; sets without members stay empty."""
    out = least.copy()
    some = (least != _EMPTY).any(axis=1)
    row, place = np.nonzero((least == _EMPTY) & some[:, None])
    for k in range(_TRIES):
        value = least[row, _ORDER[place, k]]
        out[row, place] = value
        row, place = row[value == _EMPTY], place[value == _EMPTY]
    cuts = np.flatnonzero(np.diff(row)) + 1
    for rows, places in zip(np.split(row, cuts), np.split(place, cuts), strict=True):
        if len(rows):
            full = np.flatnonzero(least[rows[0]] != _EMPTY)
            out[rows[0], places] = least[rows[0], full[_PLACE[places][:, full].argmin(axis=1)]]
    return out


def _prints(texts: pa.Array) -> list[str]:
    least = filled(least_hashes(*shingle_hashes(*word_hashes(texts))))
    # Borrowed values are mixed with the bin's number, or texts with few words would repeat one chance match.
    low = (mix(least ^ np.arange(BINS, dtype=np.uint64)) & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed = low[:, ::2] << BITS | low[:, 1::2]
    return [row.tobytes().hex() if full else "" for row, full in zip(packed, least[:, 0] != _EMPTY, strict=True)]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text's runs of five words, as hexadecimal digits.

    Letters A-Z count as a-z, and white space only parts words. A text with fewer
    words is one run; a text that is null or has no words has an empty fingerprint.
    """
    return pa.array([x for at in range(0, len(texts), 500) for x in _prints(texts[at : at + 500])], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of common runs among all runs of two texts, from 0 to 1, by their fingerprints.

    Two empty fingerprints are alike, an empty one and another are not; with a null
    one the result is null.
    """
    chance = 2.0**-BITS
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        if x is None or y is None:
            out.append(None)
        elif not x or not y:
            out.append(float(x == y))
        else:  # one digit for each bin
            same = (np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8)).mean()
            out.append(max(0.0, (same - chance) / (1 - chance)))
    return pa.array(out, pa.float64())
