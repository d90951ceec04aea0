"""A shuffled training mix in which every source has its target share.

Each document is repeated a random number of times, drawn from a Poisson
distribution whose mean is the rate its source needs. The draw inverts the
distribution at a hash of the id and a seed, so it doesn't depend on partitions
or retries and can be repeated. Built-in Spark functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.staging import free_name, stage

#: Larger means are drawn as the sum of several draws with at most this mean.
DRAW_MEAN = 16.0
#: A mean of 16 gives more than this with a probability below 1e-18.
_DRAW_MOST = 72


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a mean of at most ``DRAW_MEAN``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_DRAW_MOST)), start, add, lambda s: s["sums"])


def uniform(*keys: Column) -> Column:
    """A number from 0 to 1, 1 excluded, that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def source_rates(docs: DataFrame, text_col: str, source_col: str, weights: dict[str, float] | None, flatten: float) -> DataFrame:
    """Per source: characters, and the mean number of copies that gives the source its share of the total."""
    sizes = docs.groupBy(F.col(source_col).alias("of_source")).agg(
        F.sum(F.length(F.coalesce(F.col(text_col), F.lit("")))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.create_map()
        weight = F.coalesce(F.element_at(table.cast("map<string,double>"), F.col("of_source").cast("string")), F.lit(0.0))
    sizes = stage(sizes.where("size > 0").withColumn("weight", weight))
    all_sizes, all_weights = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(all_weights or 1.0)
    return sizes.select("of_source", "size", (share * F.lit(all_sizes or 0.0) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """``docs`` in random order, with rows repeated or left out so that sources reach their weights.

    ``weights`` has the share of characters for each source, in any unit; sources
    not named, null included, get none. Without it, a source's weight is its size
    to the power of ``flatten``: 1 keeps the shares, 0 makes them equal. The total
    size stays about the same. Null and empty texts add nothing and go only if
    their source has no text at all. A null source is a source of its own when
    weights come from sizes. Rows that repeat an id and a text are drawn alike.
    """
    of_source, n_draws, steps, copy, one, place = (
        free_name(docs, x) for x in ("of_source", "n_draws", "steps", "copy", "one", "place"))
    draws = F.ceil(F.col("rate") / DRAW_MEAN).cast("int")
    # Written first, so that its size is known and the texts aren't shuffled to meet it.
    rates = stage(source_rates(docs, text_col, source_col, weights, flatten).where("rate > 0").select(
        F.col("of_source").alias(of_source), draws.alias(n_draws), poisson_steps(F.col("rate") / draws).alias(steps)))
    key = (F.col(id_col), F.length(text_col), F.lit(seed))
    # The numbers are drawn first, so that each is worked out once and not for every step.
    numbers = F.transform(F.sequence(F.lit(1), F.col(n_draws)), lambda i: uniform(*key, i))
    drawn = F.transform(numbers, lambda u: F.size(F.filter(F.col(steps), lambda p: p <= u)))
    count = F.aggregate(drawn, F.lit(0), lambda a, b: a + b)
    copies = docs.join(rates, F.col(source_col).eqNullSafe(F.col(of_source))).select(
        *docs.columns, F.posexplode(F.array_repeat(F.lit(1), count)).alias(copy, one))
    placed = copies.withColumn(place, F.xxhash64(*key, F.col(copy), F.lit("place")))
    return placed.repartition(F.col(place)).sortWithinPartitions(place).select(*docs.columns)
