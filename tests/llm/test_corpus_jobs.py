"""Scores, filters, counts, mixing and packing, on rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateflow.llm import backoff_scores as backoff_scores_module
from plateflow.llm import words
from plateflow.llm.backoff_scores import PRIOR, backoff_scores
from plateflow.llm.boilerplate_lines import drop_shared_lines
from plateflow.llm.length_histogram import at_limits, encoded_length, length_histogram, length_quantiles
from plateflow.llm.packing import WordTokenizer, pack_examples
from plateflow.llm.personal_data import _emails, find_spans, personal_data
from plateflow.llm.queries import tokenizer_file
from plateflow.llm import source_mix
from plateflow.llm.source_mix import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id string, batch int, copy int"


def table(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("piece", [1, 3, 7, 1 << 20])
def test_word_hashes_follow_words(monkeypatch, piece):
    monkeypatch.setattr(words, "PIECE_BYTES", piece)
    rng = random.Random(piece)
    texts = ["".join(rng.choice("abAB \té ") for _ in range(rng.randint(0, 30))) for _ in range(300)] + [None]
    found, begins = words.word_hashes(pa.array(texts))
    split = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert np.diff(begins).tolist() == [len(w) for w in split]
    pairs = set(zip((w for own in split for w in own), found.tolist(), strict=True))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_a_plain_automaton(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("a b c the THE of".split()) for _ in range(rng.randint(0, 40))) for _ in range(60)] + [None, "", "new words"]
    count, tokens = collections.Counter(), {}
    for i, text in enumerate(texts):
        tokens[i] = [None, *WORD.findall((text or "").lower()), None]
        if zlib.crc32(str(i).encode()) % 5 != 1:
            for at in range(1, len(tokens[i])):
                count.update(tuple(tokens[i][at - n + 1 : at + 1]) for n in range(1, order + 1) if at - n + 1 >= 0)
    single = {k: n for k, n in count.items() if len(k) == 1}
    total, once, twice = sum(single.values()), *(sum(n == k for n in single.values()) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    for row in backoff_scores(table(spark, texts), order=order).collect():
        own, score, base = tokens[row.id], 0.0, 0.0
        for at in range(1, len(own)):
            seen = single.get((own[at],), 0)
            p = (seen - discount if seen else discount * len(single)) / total
            for n in range(2, order + 1):
                gram = tuple(own[at - n + 1 : at + 1]) if at - n + 1 >= 0 else None
                p = (count.get(gram, 0) + PRIOR * p) / ((count.get(gram[:-1], 0) if gram else 0) + PRIOR)
            score += math.log10(p)
            base += math.log10((seen + 0.5) / (total + 0.5 * (len(single) + 1)))
        assert (row.n_tokens, row.train_tokens) == (len(own) - 1, total)
        assert row.score == pytest.approx(score) and row.base_score == pytest.approx(base)


def test_sums_of_counts_may_exceed_32_bits():
    def shard(batch):
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([0], pa.int32()), "batch": pa.array([batch]), "n": pa.array([1], pa.int32()),
            "grams": [np.array([5, 9], np.uint64).tobytes()], "counts": [backoff_scores_module._pack(np.array([2**32 - 1, 1]), "<u4")]})

    answers = list(backoff_scores_module._summed(iter([shard(1), shard(2), shard(3)])))
    assert [backoff_scores_module._unpack(a["counts"][0].as_py(), "<u8").tolist() for a in answers] == [[3 * (2**32 - 1), 3]] * 3


def test_backoff_scores_without_rows_or_training(spark):
    assert backoff_scores(table(spark, [])).collect() == []
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = backoff_scores(table(spark, ["a b"] * 99).where(F.col("doc_id") == held_out)).first()
    assert (row.score, row.base_score, row.n_known, row.train_tokens) == (0, 0, 0, 0)


def test_shared_lines_go_and_others_stay(spark):
    rows = [(i, f"own line {i}\n Menu \n\nnine sites" if i < 9 else f"own line {i}\nMenu", "en", f"s{i}", "x", 1, 0) for i in range(12)]
    rows += [(99, "Menu\nMenu", "en", None, "x", 1, 0), (100, None, "en", "s1", "x", 1, 0), (None, "Menu\nx", "en", "s1", "x", 1, 0)]
    found = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == "own line 0\n\nnine sites" and found[0].lines_removed == 1
    assert found[11].text == "own line 11" and found[99].text == "" and found[100].text is None and found[None].text == "x"
    assert drop_shared_lines(table(spark, [])).count() == 0


def test_lengths_at_any_limit(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    exact = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [None, "", "a", "the cat sat", "x" * 3000, "the cat sat", "naïve café  \n\n 12345"]
    lengths = [len(exact.encode(t or "", add_special_tokens=False).ids) for t in texts]
    histogram = length_histogram(table(spark, texts), path)
    assert {(r.n_tokens, r.documents) for r in histogram.collect()} == set(collections.Counter(lengths).items())
    for r in at_limits(histogram, [0, 2, 3, 10_000]).collect():
        assert (r.fitting, r.truncated_tokens) == (sum(n <= r.context_limit for n in lengths), sum(min(n, r.context_limit) for n in lengths))
    assert length_quantiles(histogram, [0.5]).first().n_tokens == sorted(lengths)[3]

    def encode(text):
        return exact.encode(text, add_special_tokens=False).ids

    long = "some words  in a row, \n and 12 more don't " * 50
    assert encoded_length(encode, long, 10) == len(encode(long))


def test_limits_below_the_shortest_document(spark):
    histogram = length_histogram(table(spark, ["the cat sat", "the cat sat on a mat"]), tokenizer_file("byte_bpe_50k.tiktoken"))
    found = {r.context_limit: (r.fitting, r.truncated_tokens) for r in at_limits(histogram, [2, 4]).collect()}
    assert found == {2: (0, 4), 4: (1, 7)}


def test_personal_data_by_form():
    text = "a@b.co, x@y and 10.0.0.255 or 1.2.3.256; 4111 1111-1111 1111 +1 (375) 555-4393"
    assert [text[s:e] for s, _, e in find_spans(text)] == ["a@b.co", "10.0.0.255", "4111 1111-1111 1111", "+1 (375) 555-4393"]
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(5000):
        t = "".join(rng.choice("a@.1-é ") for _ in range(rng.randint(0, 22)))
        assert list(_emails(t)) == [m.span() for m in plain.finditer(t)]
    assert find_spans("a" * 200_000 + "1" * 200_000) == []


def test_words_that_reveal_an_address(spark):
    # Names and addresses are made up.
    texts = [f"note {i} zorblatt wrote from zor@example.com today, says Zorblatt" for i in range(4)] + [f"a note from today {i}" for i in range(40)] + [None]
    found = {r.id: r for r in personal_data(table(spark, texts)).collect()}
    assert found[0].base_spans == "email:27:42" and found[0].n_email == 1
    assert "[TERM] wrote" in found[0].masked_text.replace("wrote", "wrote") or "[TERM] [TERM]" in found[0].masked_text
    assert "zorblatt" not in found[0].masked_text.lower() and "note" in found[0].masked_text
    assert all(found[i].spans == "" and found[i].masked_text is None for i in range(4, 45))
    assert personal_data(table(spark, [])).count() == 0


def test_copies_are_not_gathered_in_lists(spark, monkeypatch):
    # A list would hold the words of every copy before repeats go. The name and address are made up.
    monkeypatch.delattr(F, "collect_list")
    texts = ["zorblatt wrote from zor@example.com"] * 20 + [f"a note {i}" for i in range(20)]
    assert personal_data(table(spark, texts)).where("n_email = 1").count() == 20


def test_words_far_from_an_address_reveal_it(spark):
    # The name and address are made up.
    texts = [f"Zorblatt {'a note from today ' * 200} {i} zor@example.com" for i in range(4)] + [f"a note from today {i}" for i in range(40)]
    found = personal_data(table(spark, texts)).where("id < 4").collect()
    assert all("term:0:8" in r.spans.split(",") for r in found)


def test_copies_do_not_hide_revealing_words(spark):
    # The name and address are made up.
    texts = [f"zorblatt {i} zor@example.com" for i in range(4)] * 30 + [f"a note from today {i}" for i in range(60)]
    found = personal_data(table(spark, texts)).where("n_email = 1").collect()
    assert len(found) == 120 and all("term:0:8" in r.spans.split(",") for r in found)


def test_values_seen_once_are_judged(spark):
    # The name and address are made up.
    texts = ["a note from zorblatt today zor@example.com"] + [f"a note from today {i}" for i in range(100)]
    found = {r.id: r for r in personal_data(table(spark, texts)).collect()}
    assert found[0].masked_text == "a note from [TERM] today [EMAIL]"
    assert all(found[i].spans == "" for i in range(1, 101))


def test_rare_words_beside_one_address_stay(spark):
    # The names and addresses are made up.
    texts = [f"umbrella{i} quixotic{i} Mr. Zor{i}blatt-Krumm, krumm.{i}@example.com +49 30 1234 567{i % 10} example" for i in range(9)]
    found = personal_data(table(spark, texts + [f"a note from today {i}" for i in range(200)])).where("id < 9").collect()
    assert all(r.masked_text.startswith(f"umbrella{r.id} quixotic{r.id} ") and "blatt" not in r.masked_text for r in found)


def test_numbers_by_form_match_plain_patterns():
    rng = random.Random(7)
    digits = re.compile("[0-9]")

    def passes(number):  # Luhn, digit by digit
        total = 0
        for k, d in enumerate(reversed(number)):
            n = int(d) * (2 if k % 2 else 1)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    kinds = {
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits.findall(m)) <= 19 and passes(digits.findall(m))),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits.findall(m)) <= 15),
    }
    seen = collections.Counter()
    for _ in range(20_000):
        text = "".join(rng.choice(("0", "4", "12", "255", "31", ".", ".", "-", " ", "+", "(", "x")) for _ in range(rng.randint(5, 30)))
        for kind, (pattern, good) in kinds.items():
            want = [m.span() for m in re.finditer(pattern, text) if good(m[0])]
            assert [(s, e) for s, k, e in find_spans(text) if k == kind] == want, text
            seen[kind] += len(want)
    assert min(seen[k] for k in kinds) > 20


def test_mix_reaches_weights(spark):
    rows = [(i, "x" * 100, "en", "big" if i % 10 else "small", "x", 1, 0) for i in range(20_000)] + [(-1, None, "en", None, "x", 1, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, weights={"big": 1.0, "small": 3.0})
    counts = dict(mixed.groupBy("source").count().collect())
    assert mixed.columns == docs.columns
    assert counts["big"] == pytest.approx(5000, rel=0.05) and counts["small"] == pytest.approx(15_000, rel=0.05)
    copies = collections.Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    for k in (5, 8, 12):  # mean 7.5
        assert sum(n == k for n in copies.values()) / 2000 == pytest.approx(math.exp(-7.5) * 7.5**k / math.factorial(k), abs=0.03)
    rate = 7.5  # the copies of each document follow from its own random number
    some = docs.where("doc_id % 500 = 0").select("doc_id", source_mix.uniform(F.col("doc_id"), F.length("text"), F.lit(17), F.lit(1)).alias("u"))
    for r in some.collect():
        sums = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(60)])
        assert copies[r.doc_id] == (sums <= r.u).sum()
    assert mix_sources(docs, weights={"small": 1.0}).count() == pytest.approx(20_000, rel=0.1)  # a mean above one draw
    assert mix_sources(docs.limit(0)).count() == 0 and mix_sources(docs, weights={}).count() == 0


def test_word_tokenizer_gives_the_same_ids():
    path = tokenizer_file("word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    texts = ["It's THE end. don't 123,4", "ΣΑΣ σας Éé é", "a\x01b \x02 c\x1cd", " x y 東京 ٣٤", "", None, "wörd... (a-b)"]
    with open(path, encoding="utf-8") as file:
        ids, begins = WordTokenizer(file.read()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[begins[i] : begins[i + 1]].tolist() == exact.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(("max_segments", "max_loss"), [(1024, None), (3, None), (1024, 20)])
def test_packing_is_an_exact_round_trip(spark, max_segments, max_loss):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("the cat sat on a mat".split()) for _ in range(rng.choice((0, 3, 30, 400)))) for _ in range(80)] + [None]
    docs = table(spark, texts).withColumn("prompt", F.when(F.col("doc_id") % 2 == 0, "say it"))
    rows = pack_examples(docs, tokenizer_file("word_bpe_49k.json"), prompt_col="prompt", max_tokens=64,
                         max_segments=max_segments, max_loss=max_loss).toPandas()
    exact = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i, own in rows.sort_values("start").groupby("id"):
        text = ("say it " if i % 2 == 0 else "") + (texts[i] or "")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == exact.encode(text, add_special_tokens=False).ids + [2] and set(own.doc_tokens) == {len(ids)}
        assert own.start.tolist() == (np.cumsum(own.length) - own.length).tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (np.cumsum(own.length) - own.length).tolist()
        assert own.length.sum() <= 64 and len(own) <= max_segments
        loss = sum(max(0, s + n - max(s, 2 if i % 2 == 0 else 0)) for i, s, n in zip(own.id, own.start, own.length, strict=True))
        assert loss <= (max_loss or 64)
    if max_segments > 64 and not max_loss:
        sizes = rows.groupby("sequence_id").length.sum()
        assert all(n & (n - 1) == 0 for n in sizes)
    assert pack_examples(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_pipeline_runs_on_whole_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stage(kept)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.agg(F.sum("length")).first()[0] > 0
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
