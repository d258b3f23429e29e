"""Connected components of a graph of links, as repeated contraction in Spark, and texts by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most keys that are broadcast (about 16 bytes each).
BROADCAST_KEYS = 1_000_000


def texts_of(texts: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """One row of ``texts`` per row of ``keys``, whose other columns are added; ``on`` names the key.

    While the keys are few enough to be broadcast, no other text is shuffled.
    """
    keys = keys.checkpoint()
    few = keys.count() <= BROADCAST_KEYS
    return texts.join(F.broadcast(keys) if few else keys, on).dropDuplicates([on])


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns a, b) to the smallest node it is connected to.

    Each round points every node at its smallest neighbour, follows the pointers twice, and
    merges nodes that point at the same one, until no link is left.  Both tables of a round
    are checkpointed, so lost executors cost no more than the round.  The first round reads
    ``links`` several times, so they should be stored.  Result: node, root.
    """
    links = links.where("a <> b").select("a", "b")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")) \
            .select("node", F.least("node", "to").alias("to"))
        for _ in range(2):
            up = parent.select(F.col("node").alias("to"), F.col("to").alias("next"))
            parent = parent.join(up, "to").select("node", F.col("next").alias("to"))
        parent = parent.checkpoint()
        rounds.append(parent)
        for end in ("a", "b"):
            links = links.join(parent.withColumnRenamed("node", end), end) \
                .drop(end).withColumnRenamed("to", end)
        links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0].withColumnRenamed("to", "root")
    for parent in rounds[1:]:
        roots = _moved(roots, parent.withColumnRenamed("to", "root"))
    return roots.checkpoint() if rounds[1:] else roots


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more ``links`` (a, b) are added to those that gave ``roots`` (node, root)."""
    for end in ("a", "b"):
        links = links.join(roots.withColumnRenamed("node", end), end, "left") \
            .withColumn(end, F.coalesce("root", end)).drop("root")
    joined = connected_components(links.distinct().checkpoint())
    return _moved(roots, joined).union(joined.join(roots, "node", "left_anti")).checkpoint()


def _moved(roots: DataFrame, to: DataFrame) -> DataFrame:
    """``roots`` with each root replaced by its own root in ``to``, if it has one there."""
    step = to.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
