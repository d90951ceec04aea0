"""Near copies of texts: documents whose sets of word shingles overlap almost entirely.

Every set gets a SetSketch: registers that hold exponentially spaced, truncated
minima of independent hashes. Registers of merged sets are the larger ones of
both, and similar sets agree in many. Documents that agree in a whole band of
registers come into one cluster; within clusters, the likelihood of the sketches
tells which pairs can be similar enough, and the full sets decide.

Identical sets are one class from the start and only one of them is compared.
Clusters are found with one link per document and band. A large cluster is cut
into blocks that are compared two by two on different tasks, and a task returns
no more links than are needed to connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.components import components
from plateflow.llm.staging import free_name, stage
from plateflow.llm.words import mix, shingle_hashes, word_hashes

REGISTERS = 256
#: How often two sets that are just similar enough may agree in no band of registers.
MISSED = 1e-4
#: Spacing, rate and largest value of the registers; made for sets of up to 10**18 members.
SPACING, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
#: Documents per block of a cluster.
BLOCK = 128

_FACTORS = np.random.default_rng(85).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Shingles that are sketched at once.
_STEP = 1 << 16


def band_width(min_percent: int) -> int:
    """Registers per band: as many as still bring sets of this similarity together, all but ``MISSED`` of them."""
    same = min_percent / 100
    return max((k for k in range(1, REGISTERS // 8 + 1) if (1 - same**k) ** (REGISTERS // k) <= MISSED), default=1)


def _distinct(shingles: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.unique(shingles[i:j]) for i, j in zip(begins[:-1], begins[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum(sizes)))


def sketch(members: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Registers of the sets that follow each other in ``members``; zeros for an empty set."""
    full = np.flatnonzero(np.diff(begins))
    least = np.full((len(begins) - 1, REGISTERS), 2**32 - 1, dtype=np.uint32)
    short = (members >> np.uint64(32)).astype(np.uint32)
    at = 0
    while at < len(full):
        end = max(at + 1, int(np.searchsorted(begins[full], begins[full[at]] + _STEP)))
        rows = full[at:end]
        part, cuts = short[begins[rows[0]] : begins[rows[-1] + 1]], begins[rows] - begins[rows[0]]
        for k, factor in enumerate(_FACTORS):
            least[rows, k] = np.minimum.reduceat(part * factor, cuts)
        at = end
    rate = -np.log1p(-(least[full] + 0.5) / 2**32) / RATE
    registers = np.zeros(least.shape, dtype=np.uint16)
    registers[full] = np.clip(np.floor(1 - np.log(rate) / np.log(SPACING)), 0, LARGEST)
    return registers


def joint_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of every set of ``a`` with every set of ``b``.

    With u and v as the sets' shares of both sizes, a register of ``a`` is the
    larger one with probability u - vJ, that of ``b`` with v - uJ, and they are
    equal with J; this returns the J for which the counts seen are most likely.
    """
    same = np.empty((len(a), len(b)))
    more = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        same[i] = (row == b).sum(axis=1)
        more[i] = (row > b).sum(axis=1)
    less = REGISTERS - same - more
    u = n_a[:, None] / (n_a[:, None] + n_b[None, :])
    v = 1 - u
    half = u * u * (same + less) + v * v * (same + more)
    root = np.sqrt(np.maximum(0, half * half - 4 * REGISTERS * same * u * u * v * v))
    return (half - root) / (2 * REGISTERS * u * v)


def _overlaps(sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Sizes of the intersections of the first ``n_left`` sets with the others."""
    members, where = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(where, kind="stable")
    where, owner = where[order], owner[order]
    out = np.zeros((n_left, len(sets) - n_left), dtype=np.float32)
    for start in range(0, len(members), 8192):
        i, j = np.searchsorted(where, (start, start + 8192))
        has = np.zeros((len(sets), 8192), dtype=np.float32)
        has[owner[i:j], where[i:j] - start] = 1
        out += has[:n_left] @ has[n_left:].T
    return out.astype(np.int64)


def _forest(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the pairs that connect what wasn't connected before."""
    head: dict[int, int] = {}

    def top(x: int) -> int:
        while head.setdefault(x, x) != x:
            head[x] = x = head[head[x]]
        return x

    kept = []
    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            head[x] = y
            kept.append((a, b))
    return kept


def _sketched(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, begins = _distinct(*shingle_hashes(*word_hashes(batch["text"]), shingle))
            ends = np.concatenate((np.zeros(1, np.uint64), np.cumsum(members, dtype=np.uint64)))
            more = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(members ^ np.uint64(85)), dtype=np.uint64)))
            registers = sketch(members, begins)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "text_key": batch["text_key"],
                "n_shingles": np.diff(begins),
                "sum_1": (ends[begins[1:]] - ends[begins[:-1]]).view(np.int64),
                "sum_2": (more[begins[1:]] - more[begins[:-1]]).view(np.int64),
                "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
            })
    return run


def _with_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, begins = _distinct(*shingle_hashes(*word_hashes(batch["text"]), shingle))
            sets = pa.array([members[i:j].tobytes() for i, j in zip(begins[:-1], begins[1:], strict=True)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("members", sets)
    return run


def _linked(min_percent: int):
    # Estimates may lie below the threshold by five times their standard error.
    least = min_percent / 100 - 5 * max(0.022, (min_percent / 100 * (1 - min_percent / 100) / REGISTERS) ** 0.5)

    def run(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        block, ids = group["block"].to_numpy(), group["id"].to_numpy()
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        links = []
        if len(left) and len(right):
            sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["members"]]
            sizes = np.array([len(s) for s in sets])
            registers = np.stack([np.frombuffer(x.as_py(), np.uint16) for x in group["registers"]])
            likely = joint_similarity(registers[left], registers[right], sizes[left], sizes[right])
            likely = likely >= least
            if low == high:
                likely = np.triu(likely, 1)
            rows, cols = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
            if len(rows):
                a, b = left[rows], right[cols]
                both = _overlaps([sets[i] for i in (*a, *b)], len(a))
                union = sizes[a][:, None] + sizes[b][None, :] - both
                true = likely[np.ix_(rows, cols)] & (100 * both >= min_percent * union)
                links = _forest((int(ids[a[i]]), int(ids[b[j]])) for i, j in zip(*np.nonzero(true), strict=True))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})
    return run


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, min_percent: int) -> DataFrame:
    """One row per input row: id, text_key, n_shingles, component_id and leader, the text_key of the row that stays.

    ``text_key`` tells apart rows that share an id; ``leader`` is null where the row is linked with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    sketches = stage(texts.mapInArrow(
        _sketched(shingle), "id long, text_key long, n_shingles long, sum_1 long, sum_2 long, registers binary"))
    same_set = ["n_shingles", "sum_1", "sum_2"]
    firsts = stage(sketches.where("n_shingles > 0 and id is not null").groupBy(*same_set)
                   .agg(F.min(F.struct("id", "text_key", "registers")).alias("first"))
                   .select(*same_set, F.col("first.id").alias("first_id"), "first.text_key", "first.registers"))
    # A class is named by a number of its own, since rows with equal ids may have different texts.
    classes = stage(firsts.withColumn("id", F.monotonically_increasing_id()))

    width = band_width(min_percent)
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // width - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * 2 * width + 1, F.lit(2 * width))))
    keys = classes.select("id", F.explode(bands).alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    cluster = components(keys.join(heads, "key").where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")))

    size = cluster.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = cluster.join(size, "component").select(
        F.col("node").alias("id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    members = members.join(classes.select("id", "first_id", "text_key", "registers"), "id")
    of_first = texts.withColumnRenamed("id", "first_id").join(members, ["first_id", "text_key"]).drop("first_id", "text_key")
    full = of_first.dropDuplicates(["id"]).mapInArrow(
        _with_sets(shingle), "id long, component long, blocks int, block int, registers binary, members binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = full.withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "registers", "members")
    links = pairs.groupBy("component", "low", "high").applyInArrow(_linked(min_percent), "a long, b long")

    found = components(links)
    named = classes.join(found, classes["id"] == found["node"], "left").select(
        *same_set, "first_id", "text_key", F.coalesce("component", "id").alias("component"))
    least = named.groupBy("component").agg(F.min(F.struct("first_id", "text_key")).alias("least"))
    of_class = stage(named.join(least, "component").select(
        *same_set, F.col("least.first_id").alias("component_id"), F.col("least.text_key").alias("leader")))
    return sketches.drop("registers").join(of_class, same_set, "left")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 5, min_percent: int = 85) -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Two documents are linked when their sets of distinct word shingles have at
    least ``min_percent`` percent of their union in common. A component is named
    after its smallest id, which is the one kept. A text with fewer words than a
    shingle is one shingle; a null text or one without words is linked with
    nothing and kept, as is a row without an id. Rows that repeat an id are
    grouped by their own texts. Ids are integers; other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle, min_percent).select(
        "id", "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 5, min_percent: int = 85) -> DataFrame:
    """``docs`` with one row left of each group that :func:`near_copies` finds, with all its columns.

    Of rows that repeat both id and text one stays; rows that share only their id
    are dropped only as near copies. Rows without an id all stay.
    """
    kept_id, kept_key, key = (free_name(docs, x) for x in ("kept_id", "kept_key", "text_key"))
    leads = (F.col("id") == F.coalesce("component_id", "id")) & (F.col("text_key") == F.coalesce("leader", "text_key"))
    kept = _grouped(docs, id_col, text_col, shingle, min_percent).where(leads).select(
        F.col("id").alias(kept_id), F.col("text_key").alias(kept_key)).distinct()
    same = (F.col(id_col) == F.col(kept_id)) & (F.col(key) == F.col(kept_key))
    with_id = docs.withColumn(key, F.xxhash64(text_col)).join(kept, same, "left_semi").dropDuplicates([id_col, key])
    return with_id.drop(key).unionByName(docs.where(F.col(id_col).isNull()))
