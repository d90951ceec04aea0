"""Duplicate detection against brute force, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from plateflow.llm import near_duplicates
from plateflow.llm.components import components
from plateflow.llm.exact_duplicates import drop_exact_copies, exact_copies
from plateflow.llm.near_duplicates import REGISTERS, band_width, drop_near_copies, near_copies
from plateflow.llm.vector_duplicates import vector_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns beyond id and text carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, digest string, kept boolean, component_id long"


def groups(nodes, links):
    head = {n: n for n in nodes}

    def top(x):
        while head[x] != x:
            x = head[x]
        return x

    for a, b in links:
        x, y = top(a), top(b)
        head[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


def made_up_texts():
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 6)))

    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice((3, 8, 60, 200)))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n ".join(copy).title())
    return [*texts, None, "", " \t\n", "one", "One ", "a b c d", "A b c  d", "x" * 300_000, "x" * 300_000 + " "]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    want = groups(range(41), [x for x in links if x[0] < 41]) | groups(range(100, 160), [x for x in links if x[0] >= 100])
    assert found == want


def test_exact_copies_match_brute_force(spark):
    texts = ["a b", "ab", " ab\n", "a  b", None, "", "\x0b", "c", "é", "é"] + ["same text"] * 40
    rows = [(i, t, "x", None, i) for i, t in enumerate(texts)] + [(None, "c", "x", None, None)]
    found = {r.id: r for r in exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        bare = "".join(WORD.findall(text or ""))
        same = [(-len(t or ""), j) for j, t in enumerate(texts) if "".join(WORD.findall(t or "")) == bare]
        assert (found[i].keep_id, found[i].kept, found[i].group_size) == (min(same)[1], min(same)[1] == i, len(same) + (text == "c"))
    assert not found[None].kept


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b", "x", None, 1)] * 3 + [(1, "other", "x", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sum(r.kept for r in exact_copies(docs).collect()) == 2
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a b", "other"]
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == ["a b", "other"]


def test_near_copies_with_one_id_leave_one(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:]), "something else"]
    rows = [(7, t, "x", None, 1) for t in texts] + [(7, texts[0], "y", None, 1), (5, "Something  else", "x", None, 1), (None, None, "x", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_copies(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 5, 7]
    assert {r.component_id for r in near_copies(docs).where("n_shingles = 1").collect()} == {5}


def test_near_copies_match_brute_force(spark):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, None, None, 5) for i, t in enumerate(texts)] + [(None, "one", None, None, 5)], SCHEMA)
    found = {r.id: r for r in near_copies(docs).collect()}
    assert found.pop(None).kept
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.kept == (i == want[i]) and r.n_shingles == len(sets[i]) for i, r in found.items())


def test_large_groups_and_chains_match_brute_force(spark, monkeypatch):
    """Blocks are made tiny, so that every group takes many; a chain of texts drifts from one word to the next."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(8)
    texts = []
    for step in (0, 2, 6, 9, 12, 40):  # words replaced from one text of a chain to the next, of 120
        words = [f"w{rng.random()}" for _ in range(120)]
        first = list(words)
        for i in range(25):
            at = rng.randrange(120)
            words = [f"w{rng.random()}" if (j - at) % 120 < step else w for j, w in enumerate(words)]
            texts += [" ".join(words), " ".join([*first[: 119 - i % 9], f"end{i}"])]
    rng.shuffle(texts)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(range(len(texts)), links)
    found = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == want
    assert 20 < len(set(want.values())) < len(texts) - 100


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    import corpus_pipeline

    # Four changed words leave 176 of 216 runs of five words in common, six leave 166 of 226.
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join("new" + w if i % 30 == 10 and i < 30 * n else w for i, w in enumerate(words)) for n in (0, 4, 6)]
    docs = spark.createDataFrame([(i, t, None, None, 5) for i, t in enumerate(texts)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs.where("doc_id < 2"), "").collect()] == [0]
    assert corpus_pipeline.keep_one_near_copy(spark, docs.where("doc_id <> 1"), "").count() == 2


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_similar_sets_share_a_band(percent):
    width = band_width(percent)
    assert (1 - (percent / 100) ** width) ** (REGISTERS // width) <= 1e-4


def test_vector_copies_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base + rng.standard_normal(base.shape) * s for s in (0, 0, 0.05, 0.1, 0.15, 0.2)])
    vectors[30:60] *= 2
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :]) & ~np.eye(len(vectors), dtype=bool)
    want = groups(range(len(vectors)), zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    found = {r.id: r for r in vector_copies(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), leaf=20).collect()}
    for i in want:
        assert (found[i].component_id, found[i].n_links, found[i].kept) == (want[i], near[i].sum(), want[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


@pytest.mark.parametrize("leaf", [15, 400])
def test_links_of_tight_groups_are_counted_once(spark, leaf):
    """Groups larger than a leaf, chains at the threshold, and lone vectors."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((4, 16))
    vectors = np.concatenate([centres[0] + 0.05 * rng.standard_normal((150, 16)), centres[1] + 0.2 * rng.standard_normal((150, 16)),
                              centres[2] + np.linspace(0, 3, 60)[:, None] * centres[3], rng.standard_normal((90, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    want = groups(range(len(unit)), zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_copies(rows, label_col=None, leaf=leaf).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == {i: (int(near[i].sum()), want[i]) for i in want}


@pytest.mark.parametrize("find", [exact_copies, near_copies, drop_exact_copies, drop_near_copies])
def test_no_rows(spark, find):
    assert find(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_vectors(spark):
    assert vector_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
