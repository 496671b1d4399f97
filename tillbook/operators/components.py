"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b: numbers or texts) the label of its component.

    Returns (node, component), where the component is one of its nodes. Each
    pass moves every node onto its first neighbour in a pseudorandom order and
    replaces the links by links between those, which keeps nodes connected
    exactly as before while the graph shrinks by a constant factor on average.
    Nothing is gathered on the driver, and every pass is stored, so a lost
    executor repeats at most one pass. No links give an empty table.
    """
    spark = links.sparkSession
    passes = []
    links = stored(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        turn = len(passes)
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        moved = stored(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("first"))
            .select("node", F.least("first", order("node"))["node"].alias("onto")),
            "component-moves",
        )
        passes.append(moved)
        links = stored(
            links.join(moved.toDF("a", "onto_a"), "a")
            .join(moved.toDF("b", "onto_b"), "b")
            .select(F.least("onto_a", "onto_b").alias("a"), F.greatest("onto_a", "onto_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if not passes:
        kind = dict(links.dtypes)["a"]
        return spark.createDataFrame([], f"node {kind}, component {kind}")
    follow = lambda later, earlier: (
        earlier.toDF("node", "component")
        .join(later.toDF("component", "next"), "component", "left")
        .select("node", F.coalesce("next", "component").alias("component"))
    )
    return stored(reduce(follow, reversed(passes[:-1]), passes[-1].toDF("node", "component")), "components")
