"""Importance sampling, fill-in-middle texts and fingerprints against plain code, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plateflow.llm import importance_sampling
from plateflow.llm.fill_in_middle import RankIndex, fill_in_middle, rearranged, restored
from plateflow.llm.fingerprints import fingerprint, likeness
from plateflow.llm.importance_sampling import draw_similar, importance_ranks, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Columns beyond id and text carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, weight string, score int, found boolean, id long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None, 5) for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_ranks(texts, target, max_words, buckets, min_words, percent, seed):
    def features(text):
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % buckets for x in runs]

    own = [features(t) for t in texts]
    s, t = (collections.Counter(b for _, found in rows for b in found) for rows in (own, [features(x) for x in target]))
    total_s, total_t = s.total() + buckets, t.total() + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)]
    rows = []
    for i, (n, found) in enumerate(own):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((-r[2], i) for i, r in enumerate(rows) if r[3] >= min_words)
    ranks = {i: k for k, (_, i) in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*r[:3], ranks.get(i)) for i, r in enumerate(rows)}


@pytest.mark.parametrize(("max_words", "head"), [(1, 4096), (1, 3), (2, 4096), (2, 5)])
def test_importance_ranks_match_plain_code(spark, monkeypatch, max_words, head):
    monkeypatch.setattr(importance_sampling, "_PIECE_BYTES", 50)
    rng = random.Random(max_words)
    words = ["the", "The", "of", "café", "ÉTÉ", "x1", "東京", "a_b", *(f"w{i}" for i in range(60))]
    texts = ["".join(rng.choice(words) + rng.choice((" ", "\n", ", ", "-")) for _ in range(rng.choice((0, 5, 20, 300)))) for _ in range(200)]
    texts += [None, "", " ,\t", texts[3], "x" * 5000]
    target = ["the w1 w2 w3 w4 café"] * 30 + [None]
    options = {"max_words": max_words, "min_words": 5, "percent": 30, "seed": 9, "buckets": 97}
    docs = table(spark, texts)
    found = importance_ranks(docs, table(spark, target), head=head, **options)
    assert {r.id: tuple(r)[1:] for r in found.collect()} == plain_ranks(texts, target, **options)
    drawn = draw_similar(docs, table(spark, target), head=head, **options)
    assert drawn.columns == docs.columns and drawn.count() == found.where("rank is not null").count()


def test_importance_ranks_of_odd_tables(spark):
    docs = table(spark, ["a b c"] * 4)
    assert importance_ranks(docs.limit(0), docs).collect() == []
    assert [r.rank for r in importance_ranks(docs, docs.limit(0), min_words=1, percent=100).orderBy("rank").collect()] == [1, 2, 3, 4]
    same = docs.withColumn("doc_id", F.lit(None).cast("long"))  # rows that share everything still have ranks of their own
    assert {r.rank for r in importance_ranks(same, docs, min_words=1, percent=50).collect()} == {None, 1, 2}
    assert list(words_of(b"")) == []


@pytest.mark.parametrize("error", [0, 3, 30_000])
def test_rank_index_gives_every_place(error):
    rng = np.random.default_rng(error)
    for steps in (rng.integers(1, 200, 3000), rng.integers(1, 3, 500) ** 14, np.full(300, 7), np.array([5]), np.array([], np.int64)):
        places = np.concatenate(([0], np.cumsum(steps)))
        index = RankIndex(places, error)
        assert (index[np.arange(len(places))] == places).all()
        assert np.abs(index.rest).max() <= error + 1
    assert len(RankIndex(np.arange(0, 10**6, 100)).firsts) == 1


def test_middles_move_and_come_back(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(("é", "ab", "\n", "\r\n", "<P", "S>", " ")) for _ in range(rng.choice((1, 5, 50, 4000)))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n", "one line", "a <M> b\nc", "<S>"]
    docs = table(spark, texts)
    new = docs.select("doc_id", rearranged(F.col("doc_id"), F.col("text")).alias("new")).select("doc_id", "new.*")
    forms = collections.Counter()
    for r in new.withColumn("back", restored(F.col("text"), F.col("form"))).collect():
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        forms[r.form] += 1
        assert (r.n_lines, r.back) == (len(lines), text)
        if not text or re.search("<[PSM]>", text):
            assert (r.form, r.text, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            spm = h[3] % 100 < 50
            want = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
            assert (r.form, r.text, r.prefix_chars, r.middle_chars) == ("spm" if spm else "psm", want, len(prefix), len(middle))
    assert min(forms.values()) > 3 and len(forms) == 3
    plain = fill_in_middle(docs, percent=0)
    assert plain.columns == docs.columns and [r.text for r in plain.orderBy("doc_id").collect()] == [t or "" for t in texts]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_likeness_is_near_the_true_share(spark):
    rng = random.Random(4)
    rows, true = [], {}
    for i, n in enumerate([40, 150, 600, 3000] * 40):
        words = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        kept = rng.choice((0, n // 2, n * 9 // 10, n))
        other = words[:kept] + [f"v{rng.randrange(10**6)}" for _ in range(n - kept)]
        a, b = ({tuple(x[j : j + 5]) for j in range(len(x) - 4)} for x in (words, other))
        true[i] = len(a & b) / len(a | b)
        rows.append((i, " ".join(words), "\n ".join(other).title()))
    odd = [(900, None, ""), (901, "one", "one "), (902, "one", "two"), (903, "", "one"), (904, "x" * 10**6, "X" * 10**6)]
    docs = spark.createDataFrame(rows + odd, "id int, a string, b string")
    found = {r.id: r for r in docs.select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
             .withColumn("like", likeness("a", "b")).collect()}
    misses = np.array([found[i].like - t for i, t in true.items()])
    assert np.abs(misses).max() < 0.2 and np.sqrt((misses**2).mean()) < 0.05 and abs(misses.mean()) < 0.01
    assert all((found[i].a == found[i].b) == (t == 1) for i, t in true.items())
    assert [found[i].like for i in (900, 901, 903, 904)] == [1, 1, 0, 1] and found[902].like < 0.1


def test_short_texts_borrow_in_a_fixed_order():
    from plateflow.llm.fingerprints import _EMPTY, BINS, filled

    rng = np.random.default_rng(2)
    least = np.full((40, BINS), _EMPTY)
    for row in least[1:]:
        full = rng.choice(BINS, rng.integers(1, 30), replace=False)
        row[full] = full
    out = filled(least)
    assert (out[0] == _EMPTY).all() and (out[1:] != _EMPTY).all()
    more = least.copy()
    more[1:, 0] = 0
    changed = filled(more)[1:] != out[1:]
    assert (filled(more)[1:][changed] == 0).all()  # a new bin only ever takes places over
    assert pa.array(out[1]).null_count == 0
