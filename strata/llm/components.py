"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def _summary(pairs: DataFrame) -> tuple:
    checksum = F.sum(F.xxhash64("node", "target").cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count(F.lit(1)), checksum).first())


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return stored(pairs.groupBy("node").agg(F.min("target").alias("least")), "least")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node but its smallest, as (``node``, ``component``).

    ``links`` has two columns of ids, in any order and with repeats.  A component is
    named by its smallest id.  Nodes that link only to themselves are left out, and
    no links give no rows.

    Large-star and small-star steps alternate: each node hands its larger, then its
    smaller neighbours to the smallest one it knows, until every node points at the
    smallest of its component.  Each step is a join, so a node with millions of links
    is split over tasks, and only two numbers per round reach the driver.
    """
    a, b = links.columns
    pairs = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("target"))
        .distinct(),
        "links",
    )
    state = _summary(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("target").alias("node"), F.col("node").alias("target")))
        least = _least_neighbour(both)
        large = stored(
            both.where("target > node")
            .join(least, "node")
            .select(F.col("target").alias("node"), F.least("node", "least").alias("target"))
            .distinct(),
            "large-star",
        )
        least = _least_neighbour(large)
        small = large.join(least, "node").where("target <> least").select(F.col("target").alias("node"), F.col("least").alias("target"))
        pairs = stored(small.union(least).distinct(), "small-star")
        before, state = state, _summary(pairs)
        if state == before:
            break
    return pairs.select("node", F.col("target").alias("component"))
