"""Token sequences of fixed length, packed from examples under several limits at once.

Each task tokenizes its examples and packs them by itself. A sequence has limits
on its tokens, its segments and the tokens that bear loss. The next piece is the
one whose needs point most in the direction of what the sequence has left: the
largest dot product of both, each limit counting as 1. When nothing fits any
more, the largest piece is cut to fill the rest.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.words import word_spans

#: Pieces among which the next one is chosen.
POOL = 512
#: Examples that are encoded at once.
ROWS = 4000
#: End a piece of a word and separate words while they are encoded.
_MARK, _SEPARATOR = "\x01", "\x02"


class WordTokenizer:
    """Token ids by a lower-casing byte-pair vocabulary with word ends, whose tokens never span white space.

    Each distinct word of some texts is encoded once. A byte that stands for the
    end of a word turns the vocabulary into plain byte pairs, for which there is
    a faster encoder than the one that reads the tokenizer's file; words with
    control characters are left to the latter. Names of special tokens are
    ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(tokenizer_json)
        self.exact.encode_special_tokens = True
        added = {x["content"] for x in json.loads(tokenizer_json)["added_tokens"]}
        # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the others.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {}
        for token, i in self.exact.get_vocab(with_added_tokens=True).items():
            if token not in added:
                body = token.removesuffix("</w>")
                ranks[bytes(byte[c] for c in body) + _MARK.encode() * (body != token)] = i
        self.separator = ranks[(_SEPARATOR + _MARK).encode()]
        self.fast = tiktoken.Encoding("words", pat_str=rf"[^{_MARK}\s]+{_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.control = regex.compile(r"\p{Cc}")

    def _marked(self, word: str) -> str:
        """A lower-case word with the mark after each of its pieces."""
        if word.isalpha():
            return word + _MARK
        if word[:-1].isalpha() and word[-1] in ".,;:!?":
            return f"{word[:-1]}{_MARK}{word[-1]}{_MARK}"
        return self.pieces.sub(rf"\g<0>{_MARK}", word)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and the number of ids of each."""
        # Only whole strings lower a final sigma in another way than single characters.
        joined = unicodedata.normalize("NFC", _SEPARATOR.join(words)).replace("\u03a3", "\u03c3").lower()
        marked = f" {_SEPARATOR}{_MARK} ".join(map(self._marked, joined.split(_SEPARATOR)))
        ids = np.array(self.fast.encode_ordinary(marked), np.uint32)
        cuts = np.flatnonzero(ids == self.separator)
        return np.delete(ids, cuts), np.diff(np.concatenate(([-1], cuts, [len(ids)]))) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin, with one entry more than there are texts."""
        hashes, begins, data, first, after = word_spans(texts)
        if not len(hashes):
            return np.empty(0, np.uint32), begins
        _, index, where = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[i:j].decode() for i, j in zip(first[index].tolist(), after[index].tolist(), strict=True)]
        odd = [i for i, w in enumerate(words) if self.control.search(w)] if self.control.search("".join(words)) else []
        own = [np.array(self.exact.encode(words[i], add_special_tokens=False).ids, np.uint32) for i in odd]
        for i in odd:
            words[i] = ""
        ids, sizes = self._words(words)
        at = np.cumsum(sizes) - sizes
        sizes[odd] = [len(x) for x in own]
        at[odd] = len(ids) + np.cumsum(sizes[odd]) - sizes[odd]
        size = sizes[where]
        ends = np.concatenate(([0], np.cumsum(size)))
        return np.concatenate((ids, *own))[np.arange(ends[-1]) + np.repeat(at[where] - ends[:-1], size)], ends[begins]


class Packer:
    """Places pieces of examples into sequences; ``rows`` collects (example, start, length, sequence, offset).

    A piece is a range of an example's tokens. Those from ``loss_from`` on bear loss.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int) -> None:
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=np.float64)
        self.pieces = np.zeros((0, 4), dtype=np.int64)  # example, start, length, loss_from
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequence = 0

    def _needs(self, pieces: np.ndarray) -> np.ndarray:
        end = pieces[:, 1] + pieces[:, 2]
        loss = np.maximum(end - np.maximum(pieces[:, 1], pieces[:, 3]), 0)
        return np.stack((pieces[:, 2], np.ones(len(pieces)), loss), axis=1)

    def _longest_parts(self, pieces: np.ndarray, left: np.ndarray) -> np.ndarray:
        """How many of each piece's first tokens the sequence can take."""
        free = np.maximum(pieces[:, 3] - pieces[:, 1], 0)  # without loss
        return np.minimum(np.minimum(pieces[:, 2], left[0]), free + left[2]).astype(np.int64)

    def add(self, pieces: np.ndarray, last: bool = False) -> None:
        """Take more pieces and fill sequences while there are enough to choose from; at the end, fill all."""
        whole = (pieces[:, 2] == self.limits[0]) & (self._needs(pieces) <= self.limits).all(axis=1)
        self.rows += [(int(p[0]), int(p[1]), int(p[2]), self.sequence + i, 0) for i, p in enumerate(pieces[whole])]
        self.sequence += int(whole.sum())
        self.pieces = np.concatenate((self.pieces, pieces[~whole]))
        while len(self.pieces) > (0 if last else POOL):
            self._fill(last)

    def _fill(self, last: bool) -> None:
        pool, rest = self.pieces[:POOL].copy(), self.pieces[POOL:]
        needs, left, offset = self._needs(pool), self.limits.copy(), 0
        here: list[tuple[int, int, int]] = []
        open_ = np.ones(len(pool), dtype=bool)
        while left[0] >= 1 and left[1] >= 1 and open_.any():
            fits = open_ & (needs <= left).all(axis=1)
            # The last segment must fill the sequence, so it is cut from the largest piece.
            if left[1] > 1 and fits.any():
                k = int(np.argmax(np.where(fits, (needs / self.limits) @ (left / self.limits), -1)))
                size = int(pool[k, 2])
            else:
                parts = np.where(open_, self._longest_parts(pool, left), 0)
                k = int(np.argmax(parts))
                size = int(parts[k])
                if not size:
                    break
            here.append((int(pool[k, 0]), int(pool[k, 1]), size))
            left -= self._needs(np.array([[pool[k, 0], pool[k, 1], size, pool[k, 3]]]))[0]
            offset += size
            pool[k, 1] += size
            pool[k, 2] -= size
            needs[k] = self._needs(pool[k : k + 1])[0]
            open_[k] = pool[k, 2] > 0
        self.pieces = np.concatenate((pool[open_], rest))
        self._write(here, offset, last)

    def _write(self, here: list[tuple[int, int, int]], total: int, last: bool) -> None:
        """One sequence, or at the end of a task several whose lengths are powers of two, which need no padding."""
        room, offset = (total if total == self.limits[0] or not last else 1 << (total.bit_length() - 1)), 0
        for example, start, length in here:
            while length:
                part = min(length, room - offset)
                self.rows.append((example, start, part, self.sequence, offset))
                start, length, offset, total = start + part, length - part, offset + part, total - part
                if offset == room and total:
                    self.sequence, room, offset = self.sequence + 1, 1 << (total.bit_length() - 1), 0
        self.sequence += 1


def pack_examples(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  prompt_col: str | None = None, end_id: int = 2, max_tokens: int = 4096,
                  max_segments: int = 1024, max_loss: int | None = None) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and ids.

    An example is its prompt's tokens, if there is a prompt column, its text's and
    ``end_id``; only those after the prompt bear loss. Examples are cut freely and
    every token is in exactly one piece. ``ids`` are the piece's token ids as 32-bit
    little-endian integers; ``start`` counts the example's tokens before it, and
    ``offset`` those before it in its sequence. Sequences hold ``max_tokens``, or a
    power of two at the end of a task; only where segments or loss run out first do
    they stay shorter. A null text is empty and still has its end. Rows that repeat
    an id are packed each. The tokenizer must never join tokens over white space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = WordTokenizer(tokenizer_json), Packer(max_tokens, max_segments, max_loss or max_tokens)
        first_sequence = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[object, np.ndarray]] = {}
        count = 0

        def packed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            example, start, length, sequence, offset = (np.array(x, np.int64) for x in (zip(*rows, strict=True) if rows else [()] * 5))
            pieces = [held[e][1][s : s + n].tobytes() for e, s, n, *_ in rows]
            out = pa.RecordBatch.from_arrays([
                pa.array([held[e][0] for e in example.tolist()], id_type), pa.array(start), pa.array(length),
                pa.array([len(held[e][1]) for e in example.tolist()], pa.int64()),
                pa.array(sequence + first_sequence), pa.array(offset), pa.array(pieces, pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            waiting = set(packer.pieces[:, 0].tolist())
            for e in [e for e in held if e not in waiting]:
                del held[e]
            return out

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts, text_at = tokenizer.encode(part["text"])
                prompts, prompt_at = tokenizer.encode(part["prompt"]) if prompt_col else (texts[:0], np.zeros(len(part) + 1, int))
                new = []
                for i, key in enumerate(part["id"].to_pylist()):
                    prompt, text = prompts[prompt_at[i] : prompt_at[i + 1]], texts[text_at[i] : text_at[i + 1]]
                    tokens = np.concatenate((prompt, text, [end_id])).astype("<u4")
                    held[count] = key, tokens
                    # No piece is longer than a sequence.
                    new += [(count, s, min(max_tokens, len(tokens) - s), len(prompt)) for s in range(0, len(tokens), max_tokens)]
                    count += 1
                packer.add(np.array(new, np.int64))
                yield packed()
        if len(packer.pieces):
            packer.add(np.zeros((0, 4), np.int64), last=True)
            yield packed()

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")] + ([F.col(prompt_col).alias("prompt")] if prompt_col else [])
    return docs.select(*columns).mapInArrow(
        run, f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
