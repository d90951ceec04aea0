"""Log-probability of every document under a backoff n-gram model of the corpus.

The model is an automaton. Its states are the contexts seen in training, its arcs
the words seen after them, and a weighted failure arc leads from each state to
the next shorter context, down to single words and one class for unknown words:

    p(w | c) = (count(c w) + k p(w | shorter c)) / (count(c) + k)

One pass from left to right carries the state and adds up log-probabilities.

The counts grow with the corpus and are never in one place. Documents are dealt
into batches. A batch sends each distinct n-gram once to the shard that owns it,
together with its training count in the batch; the shard sums the counts over
all batches and answers each one in the order it asked. Thus a very frequent
n-gram costs no more than a rare one, and no task holds more than a batch of text
or a shard of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.words import mix, word_hashes

#: Stands for the end of a text, and for the state before its first word.
_END = np.uint64(0x5DEECE66D1CE4E5B)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Weight of a failure arc, as a number of imagined occurrences of its state.
PRIOR = 500.0
#: Texts per batch, and texts per shard of counts, in bytes.
BATCH_BYTES, SHARD_BYTES = 12 << 20, 32 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and each text's number of tokens."""
    words, begins = word_hashes(texts)
    return np.insert(words, begins[1:], _END), np.diff(begins) + 1


def _grams(tokens: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each token.

    The end token of the text before stands at the start of a text; n-grams that
    would reach further back are 0.
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, before = [tokens], np.concatenate(([_END], tokens[:-1]))
    for n in range(2, order + 1):
        longer = mix(np.concatenate((np.array([_END]), grams[-1][:-1])) * _STEP + tokens) if n > 2 else mix(before * _STEP + tokens)
        grams.append(np.where(place >= n - 2, np.maximum(longer, 1), 0))
    return grams


def token_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """N-gram hashes of all texts for each length up to ``order``, and each text's number of tokens."""
    tokens, sizes = _tokens(texts)
    return _grams(tokens, sizes, order), sizes


def _shard_cuts(grams: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted n-grams begins; shards own equal ranges of hashes."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)
    return np.concatenate(([0], np.searchsorted(grams, bounds), [len(grams)]))


def _pack(counts: np.ndarray, kind: str) -> bytes:
    """Counts of the type ``kind`` with equal bytes side by side, which shuffles compress well."""
    return counts.astype(kind).view(np.uint8).reshape(len(counts), -1).T.tobytes() if len(counts) else b""


def _unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


#: Counts within one batch of text, and sums over the corpus.
_PART, _SUM = "<u4", "<u8"


def _short(grams: np.ndarray) -> bytes:
    """The lower six bytes of each hash; its shard stands for the upper ones."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(data: bytes) -> np.ndarray:
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.view("<u8").ravel()


def _asked(order: int, shards: int):
    """From the texts of a batch: one row for each shard and n-gram length with the distinct n-grams."""
    def run(group: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(group["text"])
        learned = np.repeat(group["train"].to_numpy(zero_copy_only=False), sizes)
        rows = []
        for n, grams in enumerate(_grams(tokens, sizes, order), 1):
            distinct, where = np.unique(grams, return_inverse=True)
            counts = np.bincount(where[learned], minlength=len(distinct))
            cuts = _shard_cuts(distinct, shards)
            pack = _short if n > 1 else np.ndarray.tobytes
            rows += [(s, group["batch"][0].as_py(), n, pack(distinct[i:j]), _pack(counts[i:j], _PART))
                     for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        names = ("shard", "batch", "n", "grams", "counts")
        types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.table({k: pa.array(v, t) for k, v, t in zip(names, zip(*rows, strict=True), types, strict=True)})
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the rows of one shard: the same rows with counts over all batches instead of the n-grams."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    lengths = rows["n"].to_numpy()
    for n in np.unique(lengths):
        part = rows.filter(pa.array(lengths == n))
        grams = [_long(x.as_py()) if n > 1 else np.frombuffer(x.as_py(), np.uint64) for x in part["grams"]]
        distinct, where = np.unique(np.concatenate(grams), return_inverse=True)
        counts = np.concatenate([_unpack(x.as_py(), _PART) for x in part["counts"]])
        total = np.bincount(where, weights=counts, minlength=len(distinct))[where]
        answers = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
        for shard, batch, answer in zip(part["shard"], part["batch"], answers, strict=True):
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard.as_py()], pa.int32()), "batch": pa.array([batch.as_py()], pa.int64()),
                "n": pa.array([n], pa.int32()), "counts": pa.array([_pack(answer, _SUM)], pa.binary())})


def _word_counts(shards: int):
    """Distinct training words of a task's texts with their counts, by shard."""
    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
        cuts = _shard_cuts(distinct, shards)
        return pa.RecordBatch.from_pydict({
            "shard": pa.array(range(shards), pa.int32()),
            "grams": pa.array([distinct[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            "counts": pa.array([_pack(counts[i:j], _PART) for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            parts.append(_tokens(batch["text"])[0])
            size += len(parts[-1])
            if size > 4_000_000:
                yield flush(parts)
                parts, size = [], 0
        if size:
            yield flush(parts)
    return run


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one shard: tokens, distinct words, words seen once and twice."""
    if parts := list(batches):
        rows = pa.Table.from_batches(parts)
        words = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in rows["grams"]])
        counts = np.concatenate([_unpack(x.as_py(), _PART) for x in rows["counts"]])
        distinct, where = np.unique(words, return_inverse=True)
        total = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "tokens": [int(total.sum())], "words": [len(distinct)],
            "once": [int((total == 1).sum())], "twice": [int((total == 2).sum())]})


def traverse(counts: list[np.ndarray], states: list[np.ndarray], total: int, words: int,
             discount: float, prior: float) -> np.ndarray:
    """Log10 probability of each token, given its n-gram counts and those of the states it leaves.

    A known word has its count less ``discount`` at the root, and the unknown
    class has what was taken from all. A state that training never left has no
    arcs and passes its token on at no cost.
    """
    known = np.maximum(counts[0] - discount, 0)
    p = np.where(counts[0] > 0, known, discount * words if total else 1.0) / max(total, 1)
    for arc, state in zip(counts[1:], states, strict=True):
        p = (arc + prior * p) / (state + prior)
    return np.log10(p)


def _scored(order: int, total: int, words: int, discount: float, prior: float):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(texts["text"])
        lengths, shard = answers["n"].to_numpy(), answers["shard"].to_numpy()
        found = []
        for n, grams in enumerate(_grams(tokens, sizes, order), 1):
            rows = np.flatnonzero(lengths == n)
            own = [_unpack(answers["counts"][int(i)].as_py(), _SUM) for i in rows[np.argsort(shard[rows])]]
            found.append(np.concatenate(own)[np.unique(grams, return_inverse=True)[1]].astype(np.float64) * (grams != 0))
        starts = np.cumsum(sizes) - sizes
        ends = found[0][starts[0] + sizes[0] - 1]  # how often training texts ended, and so began
        states = []
        for n, seen in enumerate(found[:-1], 1):  # the state that a token leaves is the n-gram before it
            state = np.concatenate(([0.0], seen[:-1]))
            state[starts] = ends if n == 1 else 0
            states.append(state)
        score = np.add.reduceat(traverse(found, states, total, words, discount, prior), starts)
        base = np.log10((found[0] + 0.5) / (total + 0.5 * (words + 1)))
        return pa.table({
            "id": texts["id"], "held_out": pa.array(~texts["train"].to_numpy(zero_copy_only=False)),
            "n_tokens": sizes, "n_known": np.add.reduceat((found[0] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), total, np.int64),
            "base_score": np.add.reduceat(base, starts), "score": score})
    return run


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   order: int = 2, folds: int = 5, held_out_fold: int = 1, prior: float = PRIOR) -> DataFrame:
    """Score of every document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents whose ``crc32(id as text) mod folds`` isn't
    ``held_out_fold``; a null id counts as an empty text there. ``score`` is the
    text's log10 probability, end included, under the n-gram model; ``base_score``
    that under single-word frequencies with half a count added. A null text is
    empty and scores its end alone. Every row is scored, repeated ones too, and
    rows that repeat are learned from as often as they come. Without any training
    text all words are unknown and all scores are 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    fold = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), (fold != held_out_fold).alias("train"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    sums = (rows.where("train").select("text").mapInArrow(_word_counts(shards), "shard int, grams binary, counts binary")
            .repartitionById(shards, F.col("shard"))
            .mapInArrow(_word_totals, "tokens long, words long, once long, twice long")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once", "twice"))).first())
    total, words, once, twice = sums
    discount = (once + 1) / (once + 2 * twice + 2)

    spread = F.xxhash64(F.col("id"), F.length("text"), F.substring("text", 1, 64))
    batched = rows.withColumn("batch", F.pmod(spread, F.lit(max(shards, size // BATCH_BYTES))))
    asked = batched.groupBy("batch").applyInArrow(
        _asked(order, shards), "shard int, batch long, n int, grams binary, counts binary")
    answers = asked.repartitionById(shards, F.col("shard")).mapInArrow(
        _summed, "shard int, batch long, n int, counts binary")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return batched.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _scored(order, total, words, discount, prior),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
