"""Personal data in texts, and words that give it away.

Addresses and numbers are found by their form. Words of the same text may reveal the
same person even when the address is gone, so co-occurrence over the corpus
measures how much each does: the pointwise mutual information of word and address
as a share of all the information there is about the address. Words above the
threshold are masked too, in the documents that have the address. Where word and
address met in one text only, chance explains it as well; then the word must also
share letters with the address, as names do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.staging import stage
from plateflow.llm.words import word_hashes

KINDS = ("email", "ip", "card", "phone")
#: Share of the information about a value that a word may disclose.
MAX_DISCLOSURE = 0.8

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NO_DIGIT = re.compile(r"[^0-9]+")
#: Parts of an address that may come from a name.
_LETTERS = re.compile(r"[^\W\d_]{3,}")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the longest local part before it; looking back from the domain keeps long texts linear."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > end and not _NO_LOCAL.match(text, start - 1, start):
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all personal data in the text, in order; kinds as numbers into ``KINDS``."""
    found = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, spans, texts, values = [], [], [], []
        for x in batch["text"]:
            text = x.as_py() or ""
            found = find_spans(text)
            counts.append([sum(k == kind for _, k, _ in found) for kind in range(4)])
            spans.append(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in found))
            texts.append(text if found else None)
            values.append(sorted({f"{KINDS[k]}:{text[s:e].lower()}" for s, k, e in found}))
        columns = {f"n_{k}": pa.array([c[i] for c in counts], pa.int64()) for i, k in enumerate(KINDS)}
        yield pa.RecordBatch.from_pydict({"id": batch["id"], **columns, "base_spans": spans, "text": pa.array(texts, pa.string()),
                                          "values": pa.array(values, pa.list_(pa.string()))})


def _word_documents(bits: int):
    """Distinct words of a task's documents with the number of documents, by the first bits of their hash."""
    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(parts), return_counts=True)
        shards, first = np.unique(words >> np.uint64(64 - bits), return_index=True)
        ends = [*first[1:], len(words)]
        return pa.RecordBatch.from_pydict({
            "shard": shards.astype(np.int64),
            "words": pa.array([words[i:j].tobytes() for i, j in zip(first, ends, strict=True)], pa.binary()),
            "counts": pa.array([counts[i:j].astype("<u4").tobytes() for i, j in zip(first, ends, strict=True)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            words, begins = word_hashes(batch["text"])
            parts += [np.unique(words[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
            size += len(words)
            if size > 4_000_000:
                yield flush(parts)
                parts, size = [], 0
        if size:
            yield flush(parts)
    return run


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            hashes, begins = word_hashes(part["text"])
            sets = [np.unique(hashes[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"key": np.repeat(part["key"].to_numpy(), [len(x) for x in sets]),
                                              "word": np.concatenate(sets).view(np.int64)})


def _matched(wanted: pa.Table, counted: pa.Table) -> pa.Table:
    """How many texts have each wanted word."""
    words = np.sort(wanted["word"].to_numpy().view(np.uint64))
    total = np.zeros(len(words), np.int64)
    for x, n in zip(counted["words"], counted["counts"], strict=True) if len(words) else ():
        have = np.frombuffer(x.as_py(), np.uint64)
        at = np.minimum(np.searchsorted(words, have), len(words) - 1)
        same = words[at] == have
        total[at[same]] += np.frombuffer(n.as_py(), "<u4")[same]
    return pa.table({"word": words.view(np.int64), "documents": total})


def revealing_words(docs: DataFrame, found: DataFrame, max_disclosure: float) -> DataFrame:
    """Words that disclose too much about a value in the same text: the text's key and the arrays words and once.

    ``once`` has those that met the value in no other text.

    ``docs`` has the columns key and text; ``found`` has the rows with values, and
    the array ``values``. Equal texts have equal keys and are one text. How likely a
    value is where a word stands is smoothed by one more text with the word, which
    has the value no more often than any text: so values seen only once are judged
    too, and a word needs fewer other texts to be harmless the less is known of it.
    """
    spark = docs.sparkSession
    n = docs.select("key").distinct().count()
    # Only texts that have copies are shuffled to leave one of each; written, so that few keys are known to be few.
    copied = stage(docs.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("key"))
    texts = docs.join(copied, "key", "left_anti").unionByName(docs.join(copied, "key", "left_semi").dropDuplicates(["key"]))
    mentions = found.select("key", F.explode("values").alias("value")).distinct()
    # Values that stand in the same texts are revealed by the same words, so they are judged as one.
    values = mentions.groupBy("value").agg(F.count(F.lit(1)).alias("of_value"), F.bit_xor("key").alias("texts"))
    held = mentions.join(values, "value").select("key", "of_value", "texts").distinct()

    bits = 2 + int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    words = found.select("key", "text").dropDuplicates(["key"]).mapInArrow(_text_words, "key long, word long")
    wanted = words.select("word").distinct().withColumn("shard", F.shiftrightunsigned("word", 64 - bits))
    counted = texts.select("text").mapInArrow(_word_documents(bits), "shard long, words binary, counts binary")
    documents = wanted.groupBy("shard").cogroup(counted.groupBy("shard")).applyInArrow(_matched, "word long, documents long")

    def reveals(together: Column) -> Column:
        """Whether the information that word and value share is too large a part of that about the value."""
        chance = F.col("of_value") / n
        return (together + chance) / (F.col("documents") + 1) > F.pow(chance, F.lit(1 - max_disclosure))

    # Most words are too frequent to reveal a value even if they stood in all of its texts.
    pairs = stage(words.join(documents, "word").join(held, "key").where(reveals(F.least("of_value", "documents"))))
    same = ["of_value", "texts", "word"]
    revealing = pairs.groupBy(*same, "documents").agg(F.count(F.lit(1)).alias("together")).where(reveals(F.col("together")))
    return pairs.join(revealing.select(*same, "together"), same).groupBy("key").agg(
        F.collect_set(F.when(F.col("together") > 1, F.col("word"))).alias("words"),
        F.collect_set(F.when(F.col("together") == 1, F.col("word"))).alias("once"))


def _named(values: list[str]):
    """Whether a word shares a part with one of the addresses among the values: one has the other's letters in a row."""
    parts = [p for v in values if v.startswith("email:") for p in _LETTERS.findall(v[6:].split("@")[0])]

    def check(word: str) -> bool:
        return any(p in own or own in p for own in _LETTERS.findall(word.lower()) for p in parts)
    return check


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = {k: i for i, k in enumerate((*KINDS, "term"))}
    for batch in batches:
        hashes, begins = word_hashes(batch["text"])
        spans, texts = [], []
        columns = (batch[c].to_pylist() for c in ("text", "base_spans", "values", "words", "once"))
        for i, (text, base, values, words, once) in enumerate(zip(*columns, strict=True)):
            found = [(int(s), order[k], int(e)) for k, s, e in (x.split(":") for x in base.split(","))]
            if words or once:
                own, named = hashes[begins[i] : begins[i + 1]].view(np.int64), _named(values)
                hit, maybe = np.isin(own, words), np.isin(own, once)
                taken = np.zeros(len(text) + 1, bool)
                for s, _, e in found:
                    taken[s:e] = True
                found += [(m.start(), 4, m.end()) for m, h, o in zip(_WORD.finditer(text), hit, maybe, strict=True)
                          if (h or o and named(m[0])) and not taken[m.start() : m.end()].any()]
            found.sort()
            names = tuple(order)
            spans.append(",".join(f"{names[k]}:{s}:{e}" for s, k, e in found))
            parts, at = [], 0
            for s, k, e in found:
                if s >= at:
                    parts += [text[at:s], f"[{names[k].upper()}]"]
                at = max(at, e)
            texts.append("".join((*parts, text[at:])))
        yield pa.RecordBatch.from_pydict({"row_no": batch["row_no"], "spans": spans, "masked_text": texts})


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """One row per input row: id, n_email, n_ip, n_card, n_phone, base_spans, spans and masked_text.

    ``base_spans`` lists what has the form of personal data as kind:start:end, in
    code points; ``spans`` adds revealing words as kind ``term``. ``masked_text`` has
    the kind in place of each span and is null where the text can stay as it is. A
    null text is empty. Rows that repeat an id get a result each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    scanned = stage(rows.mapInArrow(_scanned, f"id {kind}, {counts}, base_spans string, text string, "
                                              "values array<string>")
                    .withColumns({"row_no": F.monotonically_increasing_id(), "key": F.xxhash64("text")}))
    found = scanned.where("text is not null")
    keyed = rows.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    words = stage(revealing_words(keyed, found, max_disclosure))
    masked = found.select("row_no", "key", "text", "base_spans", "values").join(words, "key", "left").mapInArrow(
        _masked, "row_no long, spans string, masked_text string")
    return scanned.drop("text", "values", "key").join(masked, "row_no", "left").drop("row_no").withColumn("spans", F.coalesce("spans", F.lit("")))
