"""Connected components of a graph that exceeds one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node that has a link with the smallest node reachable from it.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and rows with a null end are ignored.  Returns
    ``node, component``; nodes without a link are not listed.

    Alternates two steps that only move links towards smaller nodes: first each
    node hands its larger neighbours to its least neighbour, then its smaller
    ones.  Hubs are aggregated before any shuffle and joined with skew
    splitting.  Every round is checkpointed, so lost executors cost one round.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .filter("a is not null and b is not null and a <> b").distinct().checkpoint())
    state = _fingerprint(links)
    for _ in range(max_rounds):
        if state[0] == 0:
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _least_neighbour(larger)
        joined = larger.join(least, "a")
        links = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b")))
                 .filter("a <> b").distinct().checkpoint())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
