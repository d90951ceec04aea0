"""Drawing the documents that look most like a target collection.

Words and pairs of words are hashed into buckets. A bucket's gain is the logarithm
of its share in the target over its share in the documents; a document's weight is
the mean gain of its features, and random noise turns the highest sums of both into
a sample drawn in proportion to the weights.

Most text consists of few frequent words. Their CRC states, from which the CRC of a
pair goes on, and the buckets of frequent pairs go to all tasks; any other feature
is hashed where it stands. Both ways give the same bucket, so the totals are exact
whichever features count as frequent.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.staging import stage

BUCKETS = 10_000
#: Frequent words, and frequent pairs, that are sent to all tasks.
HEAD = 4096
#: Words counted before a task hands on its most frequent ones. A word with more than 1 / HEAD
#: of all words has so many in at least one such part, so no frequent word is missed.
_PART_WORDS = 2_000_000
#: Texts are cut into words in pieces of about this many bytes.
_PIECE_BYTES = 1 << 20

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: A-Z become a-z; all other ASCII characters but digits and letters part words.
_BARE = bytes(c if c >= 128 or c in _LETTERS else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + _PIECE_BYTES
        after = _GAP.search(text, end)  # the last word is never cut
        end = after.start() if after else len(text)
        yield text[at:end].translate(_BARE).split()
        at = end


class _States(dict):
    """CRC of a word; those of frequent words are stored."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _Pairs(dict):
    """Bucket of a pair of words; those of frequent pairs are stored."""

    def __init__(self, known: dict, states: _States, buckets: int) -> None:
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


@dataclass
class Vocabulary:
    """What tasks need to put features into buckets."""

    words: list[bytes]
    pairs: list[tuple[bytes, bytes]]
    max_words: int = 2
    buckets: int = BUCKETS

    def tables(self) -> tuple[_States, _Pairs]:
        states = _States({w: zlib.crc32(w) for w in self.words})
        known = {(a, b): zlib.crc32(b" " + b, states[a]) % self.buckets for a, b in self.pairs}
        return states, _Pairs(known, states, self.buckets)

    def features(self, text: bytes, tables: tuple[_States, _Pairs]) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece of a text, its number of words and the buckets of its features."""
        states, pairs = tables
        last: list[bytes] = []
        for words in words_of(text):
            found = np.fromiter(map(states.__getitem__, words), np.int64, len(words)) % self.buckets
            if self.max_words == 2 and words:
                before = last + words[:-1]
                now = words if last else words[1:]
                more = np.fromiter(map(pairs.__getitem__, zip(before, now, strict=True)), np.int64, len(now))
                found = np.concatenate((found, more))
                last = words[-1:]
            yield len(words), found


def _frequent(max_words: int, head: int):
    """The most frequent features of each part of a task's texts, with their numbers there."""
    def flush(counts: Counter) -> pa.RecordBatch:
        top = counts.most_common(head)
        return pa.RecordBatch.from_pydict({"feature": pa.array([w for w, _ in top], pa.binary()),
                                           "n": pa.array([n for _, n in top], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, size = Counter(), Counter(), 0
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                for part in words_of(text.as_py() or b""):
                    words.update(part)
                    if max_words == 2:
                        pairs.update(map(b" ".join, zip(part, part[1:])))
                    size += len(part)
                    if size > _PART_WORDS:
                        yield from map(flush, filter(None, (words, pairs)))
                        words, pairs, size = Counter(), Counter(), 0
        yield from map(flush, filter(None, (words, pairs)))
    return run


def vocabulary(docs: DataFrame, text_col: str = "text", max_words: int = 2, buckets: int = BUCKETS,
               head: int = HEAD) -> Vocabulary:
    """The ``head`` most frequent words, and pairs if features have up to two words."""
    if max_words not in (1, 2):
        raise ValueError("features have one or two words")
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_frequent(max_words, head), "feature binary, n long")
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n")).withColumn("pair", F.instr(F.col("feature").cast("string"), " ") > 0)
    top = [totals.where(kind).orderBy(F.desc("n"), "feature").limit(head).select("feature").collect() for kind in ("not pair", "pair")]
    words, pairs = ([bytes(r.feature) for r in rows] for rows in top)
    return Vocabulary(words, [tuple(p.split(b" ")) for p in pairs], max_words, buckets)


def bucket_totals(docs: DataFrame, known: Vocabulary, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, total = known.tables(), np.zeros(known.buckets, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                for _, found in known.features(text.as_py() or b"", tables):
                    total += np.bincount(found, minlength=known.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(known.buckets, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(of_docs: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    every, wanted = float(of_docs.sum() + len(of_docs)), float(of_target.sum() + len(of_docs))
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted)))
                     for s, t in zip(of_docs.tolist(), of_target.tolist(), strict=True)], np.int64)


def weigh(text: Column, known: Vocabulary, gains: np.ndarray) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, its features' mean gain rounded down."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = known.tables()
        for batch in texts:
            sums = np.zeros((3, len(batch)), np.int64)
            for i, one in enumerate(batch.cast(pa.large_binary())):
                for n, found in known.features(one.as_py() or b"", tables):
                    sums[:, i] += n, len(found), gains[found].sum()
            n_words, n_features, gain = sums
            yield pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, gain // np.maximum(n_features, 1))],
                                             names=["n_words", "n_features", "weight"])
    return run(text)


def noise(id_: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(2**32)))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_words: int = 2, buckets: int = BUCKETS, min_words: int = 20, percent: int = 10,
                     seed: int = 2024, head: int = HEAD) -> DataFrame:
    """One row per input row: id, n_features, weight, score and rank.

    Features are the words and, with ``max_words`` 2, the pairs of neighbouring
    words, repeated ones counted. Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred with the highest scores are drawn; ``rank`` counts them
    from 1, ties by id, and is null for all others. A null text has no features and
    weight 0. Without target texts, gains only tell rare features from common ones.
    Rows that repeat an id and a text score alike and follow each other. ``target``
    has its texts in ``text_col`` too; other columns are ignored.
    """
    known = vocabulary(docs, text_col, max_words, buckets, head)
    gains = bucket_gains(bucket_totals(docs, known, text_col), bucket_totals(target, known, text_col))
    found = docs.select(F.col(id_col).alias("id"), weigh(F.col(text_col), known, gains).alias("found"))
    scored = stage(found.select("id", "found.*", (F.col("found.weight") + noise(F.col("id"), seed)).alias("score")))

    able = F.col("n_words") >= min_words
    # Scores are logarithms in thousandths: however many documents there are, they take few values.
    levels = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = stage(levels.select(F.col("score").alias("level"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), "n"))
    drawn = (levels.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * percent) // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", able).orderBy("id"))
    ranked = scored.join(levels.where(F.col("above") < drawn), F.col("score") == F.col("level"), "left")
    return ranked.select("id", "n_features", "weight", "score", F.when(able & (place <= drawn), place).cast("long").alias("rank"))


def draw_similar(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns; rows that share an id go together."""
    drawn = importance_ranks(docs, target, id_col, text_col, **options).where("rank is not null").select(F.col("id").alias(id_col))
    return docs.join(drawn, id_col, "left_semi").select(*docs.columns)
