"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type, in either direction;
    repeated links and loops are harmless, links with a null end are dropped.
    Returns ``(node, component)`` for every node that has a link to another
    node; a node without one is its own component and has no row.

    Each round hangs every neighbour of a node on the smallest one it knows,
    first the larger neighbours, then the smaller ones, until each component
    is a star around its smallest node. The number of rounds grows with the
    logarithm of the component size. A round is two aggregations with
    map-side sums and two joins that adaptive execution can split, so a node
    with very many links needs no single task; every round is checkpointed.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v")))
             .distinct().checkpoint())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("v", "u"))
        # Dealt by u and m, so that the join has to deal both of its sides by u anew:
        # adaptive execution splits only such joins at a node of many links.
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).repartition("u", "m")
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m")).repartition("u", "m")
        small = (large.join(least, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v")).distinct())
