"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two of its line boundaries into prefix, middle and suffix, and the
middle goes last. Both cuts are drawn as numbers of lines, so each needs the place
where that line begins. A learned index answers this: straight segments follow the
boundaries of all texts of a batch within a fixed error, a cut is predicted from
its segment, and the stored difference makes it exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes by which a segment may miss a boundary; a difference then fits into 16 bits.
ERROR = 30_000


class RankIndex:
    """Places of rising boundaries by their rank, as straight segments and small differences."""

    def __init__(self, places: np.ndarray, error: int = ERROR) -> None:
        firsts, slopes = [], []
        at = 0
        while at < len(places):
            slope, end = self._segment(places, at, error)
            firsts.append(at)
            slopes.append(slope)
            at = end
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes, np.float64)
        self.starts = places[self.firsts]
        self.rest = (places - self._predicted(np.arange(len(places)))).astype(np.int16)

    @staticmethod
    def _segment(places: np.ndarray, at: int, error: int) -> tuple[float, int]:
        """Slope of the longest segment from ``at`` that misses no boundary by more than ``error``, and its end."""
        low, high, end, step = 0.0, np.inf, at + 1, 64
        while end < len(places):
            run = np.arange(end, min(end + step, len(places)))
            rise, far = (places[run] - places[at]).astype(np.float64), run - at
            lows = np.maximum.accumulate(np.maximum((rise - error) / far, low))
            highs = np.minimum.accumulate(np.minimum((rise + error) / far, high))
            good = int(np.searchsorted(lows > highs, True))
            if good:
                low, high = lows[good - 1], highs[good - 1]
            end += good
            if good < len(run):
                break
            step *= 2
        return (low + high) / 2 if np.isfinite(high) else 0.0, end

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        own = np.searchsorted(self.firsts, ranks, side="right") - 1
        return self.starts[own] + np.rint(self.slopes[own] * (ranks - self.firsts[own])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.rest[ranks]


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four random numbers of 32 bits for each id."""
    digests = b"".join(hashlib.sha256(f"{seed}:{x or ''}".encode()).digest()[:16] for x in ids.to_pylist())
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(ids: pa.Array, texts: pa.Array, percent: int, spm_percent: int, seed: int) -> pa.StructArray:
    pieces = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(pieces)
    bounds = np.cumsum([0, *map(len, pieces)])
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    places = np.unique(np.concatenate((bounds, breaks)))
    index = RankIndex(places)
    ranks = np.searchsorted(places, bounds)
    units = np.diff(ranks)
    draws = _draws(ids, seed)
    cuts = np.sort(draws[:, :2] % (units[:, None] + 1), axis=1) + ranks[:-1, None]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    rows = []
    for i, (text, (first, second)) in enumerate(zip(pieces, index[cuts].tolist(), strict=True)):
        if not text or draws[i, 2] % 100 >= percent or any(m in text for m in marks):
            rows.append((text.decode(), "plain", None, None))
            continue
        prefix, middle, suffix = (data[a:b].decode() for a, b in ((bounds[i], first), (first, second), (second, bounds[i + 1])))
        if draws[i, 3] % 100 < spm_percent:
            rows.append((f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", len(prefix), len(middle)))
        else:
            rows.append((f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", len(prefix), len(middle)))
    text, form, prefix, middle = zip(*rows, strict=True) if rows else ((),) * 4
    return pa.StructArray.from_arrays(
        [pa.array(text, pa.string()), pa.array(units, pa.int64()), pa.array(form, pa.string()),
         pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())],
        names=["text", "n_lines", "form", "prefix_chars", "middle_chars"])


def rearranged(id_: Column, text: Column, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> Column:
    """Struct of the rearranged ``text``, ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` in a hundred texts are rearranged; of these ``spm_percent`` have the
    suffix first (form ``spm``), the others the prefix (``psm``). A text that is null,
    empty or holds one of the marks stays as it is (``plain``), with null lengths; null
    becomes empty. A line ends with its line break. The draw depends on id and seed
    alone, so rows that repeat both come out alike; a null id counts as empty.
    """
    @F.arrow_udf("struct<text: string, n_lines: long, form: string, prefix_chars: long, middle_chars: long>")
    def run(ids: pa.Array, texts: pa.Array) -> pa.Array:
        step = 1000
        parts = [_rearranged(ids[i : i + step], texts[i : i + step], percent, spm_percent, seed) for i in range(0, max(len(ids), 1), step)]
        return pa.concat_arrays(parts)
    return run(id_.cast("string"), text)


def restored(text: Column, form: Column) -> Column:
    """The original of a rearranged text."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with rearranged texts; see :func:`rearranged`. Other columns stay."""
    new = rearranged(F.col(id_col), F.col(text_col), **options)["text"]
    return docs.select(*(new.alias(c) if c == text_col else F.col(c) for c in docs.columns))
