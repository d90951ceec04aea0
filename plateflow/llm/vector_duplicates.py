"""Near copies among embedding vectors, found with a forest of random-projection trees.

A tree splits the vectors of a label again and again at the median of their
projections on a random direction. Vectors near a split go to both sides, so close
ones seldom part, and many trees leave practically no pair unseen. Vectors are
compared within leaves only. Equal vectors are one class from the start. Linked pairs
are not written: a leaf gives the number of links of each vector and just enough links
to hold its groups together. A pair counts in the first leaf that holds both.

All trees grow together, one level at a time, by grouping rows; no node is ever
gathered in one place. A leaf that can't be split is compared in blocks, two by
two on different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.components import components
from plateflow.llm.staging import stage

TREES = 8
#: Vectors in a leaf, at most, unless they can't be told apart.
LEAF = 400
#: Splits from root to leaf, at most.
LEVELS = 24
#: Half the width of the band whose vectors go to both sides, in standard deviations
#: of the difference between the projections of two vectors at the threshold.
SPILL = 0.5
#: A direction splits a node only if this share of its vectors, at most, goes to both sides.
SHARED = 0.25
#: Directions tried in a row before a node is left whole: its vectors are too close.
TRIES = 3


def _projected(trees: int, levels: int):
    """Unit vectors with their projections for each tree and level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(x, np.float64) for x in batch["vector"].to_pylist()]
            rows = []
            for size in {len(v) for v in vectors}:
                own = [i for i, v in enumerate(vectors) if len(v) == size]
                unit = np.stack([vectors[i] for i in own])
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                directions = np.random.default_rng(size).standard_normal((size, trees * levels))
                directions /= np.linalg.norm(directions, axis=0)
                rows += zip(own, unit, (unit @ directions).astype(np.float32), strict=True)
            rows.sort(key=lambda x: x[0])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"], "size": batch["size"],
                "unit": pa.array([x[1] for x in rows], pa.list_(pa.float64())),
                "places": pa.array([x[2] for x in rows], pa.list_(pa.float32()))})
    return run


def _met_before(homes: np.ndarray, left: np.ndarray, right: np.ndarray, here: int) -> np.ndarray:
    """Whether each vector on the left shares an earlier leaf than this one with each on the right."""
    known = np.unique(np.concatenate([homes[i] for i in np.union1d(left, right)]))
    known = known[known < here]
    inside = [np.array([np.isin(known, homes[i], assume_unique=True) for i in side], np.float32) for side in (left, right)]
    return inside[0] @ inside[1].T > 0


def _compared(min_cosine: float):
    """Vectors of two blocks of a leaf: how many each is ``linked`` with across them, and one link ``a``-``b`` to its group."""
    def run(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        block, ids, sizes = (group[c].to_numpy() for c in ("block", "id", "size"))
        units = np.stack(group["unit"].to_numpy())
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        cosine = units[left] @ units[right].T
        near = cosine >= min_cosine + 1e-9
        i, j = np.nonzero(~near & (cosine >= min_cosine - 1e-9))  # too close to call from a matrix product
        near[i, j] = np.einsum("ij,ij->i", units[left[i]], units[right[j]]) >= min_cosine
        near &= ids[left][:, None] != ids[right]
        rows, columns = near.any(axis=1), near.any(axis=0)
        left, right, near = left[rows], right[columns], near[np.ix_(rows, columns)]
        if not near.size:
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "linked")})
        near &= ~_met_before(group["homes"].to_numpy(), left, right, group["home"][0].as_py())

        head, none, before = np.arange(len(left)), len(left), None
        while before is None or (head != before).any():
            before = head
            across = np.where(near, head[:, None], none).min(axis=0)
            head = np.minimum(head, np.where(near, across, none).min(axis=1))
        rows, columns = near.any(axis=1), near.any(axis=0)
        backward = near.T @ sizes[left] if low != high else np.zeros(len(right), np.int64)
        return pa.table({
            "a": np.concatenate([ids[left[rows]], ids[right[columns]]]),
            "b": ids[left[np.concatenate([head[rows], across[columns]])]],
            "linked": np.concatenate([(near @ sizes[right])[rows], backward[columns]])})
    return run


def _leaves(classes: DataFrame, trees: int, leaf: int, levels: int, band: float) -> DataFrame:
    """Rows (label, tree, node, id) of all leaves; ``band`` is half the width of the shared strip."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    wide = classes.select("label", "id", "places", tree)
    own = F.slice("places", F.col("tree") * levels + 1, F.lit(levels))
    open_ = stage(wide.select("label", "tree", F.lit(1).cast("long").alias("node"), F.lit(0).alias("tried"), "id", own.alias("places")))
    low, middle, high = (F.col("marks")[i] for i in range(3))
    splits = (low < middle - band) & (high > middle + band)
    final = (F.col("n") <= leaf) | (~splits & (F.col("tried") >= TRIES - 1))
    shares = F.array(*[F.lit(0.5 + x) for x in (-SHARED / 2, 0.0, SHARED / 2)])
    done = None
    for level in range(levels):
        place = F.element_at("places", level + 1)
        nodes = stage(open_.groupBy("label", "tree", "node").agg(
            F.count(F.lit(1)).alias("n"), F.first("tried").alias("tried"), F.percentile_approx(place, shares, F.lit(200)).alias("marks")))
        small = open_.drop("tried").join(nodes.where(final), ["label", "tree", "node"])
        small = small.select("label", "tree", "node", "id")
        done = small if done is None else done.unionByName(small)
        if not nodes.where(~final).limit(1).count():
            return done
        side = F.explode(F.filter(F.array(
            F.when(~splits | (place <= middle + band), F.col("node") * 2),
            F.when(splits & (place > middle - band), F.col("node") * 2 + 1)), lambda x: x.isNotNull())).alias("node")
        split = open_.drop("tried").join(nodes.where(~final), ["label", "tree", "node"])
        open_ = stage(split.select("label", "tree", side, F.when(splits, 0).otherwise(F.col("tried") + 1).alias("tried"), "id", "places"))
    return done.unionByName(open_.select("label", "tree", "node", "id"))


def vector_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = "label",
                  min_cosine: float = 0.98, trees: int = TREES, leaf: int = LEAF, levels: int = LEVELS) -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    Vectors of equal label, not null, are linked when their cosine is at least
    ``min_cosine``; without a label column all are compared. A component is named
    after its smallest id, which is the one kept. A vector that is null, zero or
    has null or non-finite parts is linked with nothing, nor is one without an id;
    both are kept. Vectors of different length are not linked. Rows that repeat an
    id and a vector are linked like others. Ids are integers.
    """
    label = F.col(label_col).cast("string") if label_col else F.lit("")
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = stage(vectors.select(
        F.col(id_col).cast("long").alias("id"), label.alias("label"),
        F.when(F.coalesce(sound, F.lit(False)) & label.isNotNull() & F.col(id_col).isNotNull(),
               F.transform(vector, lambda x: x + 0.0)).alias("vector")))  # no negative zeros
    digest = F.sha2(F.to_json(F.struct("vector")), 256)
    known = rows.where("vector is not null").withColumn("digest", digest)
    grouped = stage(known.groupBy("label", "digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("size"), F.first("vector").alias("vector")))
    # A class is named by a number of its own, since rows with equal ids may have different vectors.
    classes = stage(grouped.select("label", "digest", F.col("id").alias("first_id"), "size", "vector").withColumn("id", F.monotonically_increasing_id()))
    placed = stage(classes.select("id", F.concat_ws(":", F.size("vector"), "label").alias("label"), "size", "vector").mapInArrow(
        _projected(trees, levels), "id long, label string, size long, unit array<double>, places array<float>"))

    length = placed.agg(F.min(F.size("unit"))).first()[0] or 1
    band = SPILL * float(np.sqrt(2 * (1 - min_cosine) / length))
    leaves = stage(_leaves(placed, trees, leaf, levels, band).withColumn("home", F.xxhash64("tree", "node")))
    blocks = leaves.groupBy("label", "tree", "node").agg(F.ceil(F.count(F.lit(1)) / leaf).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")
    dealt = leaves.join(blocks, ["label", "tree", "node"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    housed = placed.select("id", "size", "unit").join(leaves.groupBy("id").agg(F.collect_set("home").alias("homes")), "id")
    pairs = dealt.join(housed, "id").select(
        "label", "home", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "size", "unit", "homes")
    links = stage(pairs.groupBy("label", "home", "low", "high").applyInArrow(_compared(min_cosine), "a long, b long, linked long"))

    degree = links.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    named = classes.join(components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "label", "digest", "first_id", "id", "size", F.coalesce("component", "id").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = stage(named.join(least, "component").join(degree, "id", "left").select(
        "label", "digest", "component_id", (F.col("size") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    found = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), digest)).select("id", "label", "digest")
    return found.join(of_class, ["label", "digest"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
