"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from finstress.cluster.scratch import ScratchSpace
from finstress.llm.spreading import salted_join


def connected_components(raw_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node it can reach. Component roots are omitted.

    ``raw_edges`` has two columns of node ids. In each iteration, a node's parent is its smallest neighbour with a
    lower id. The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge moves
    to the parents of its endpoints, so long paths halve and the edge count never grows. At convergence, each
    component is a star. Every iteration is checkpointed to ``scratch``, so losing an executor only requires
    recomputing part of one iteration.
    """
    edge_cols = ["high", "low"]
    edges = scratch.keep(_normalise_edges(raw_edges, *raw_edges.columns).distinct())
    while True:
        parents = edges.groupBy("high").agg(F.min("low"))
        joined = salted_join(
            edges, parents.toDF("high", "high_parent"), "high", edge_cols
        )
        joined = salted_join(
            scratch.keep(joined),
            parents.toDF("low", "low_parent"),
            "low",
            edge_cols,
            "left",
        )
        updated = joined.selectExpr(
            "if(low = high_parent, high, high_parent) AS one",
            "coalesce(low_parent, low) AS other",
            "one <> high OR other <> low AS moved",
        )
        edges = scratch.keep(
            _normalise_edges(updated, "one", "other", "moved")
            .groupBy(*edge_cols)
            .agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
        edges = edges.drop("moved")


def _normalise_edges(
    edges: DataFrame, src: str, dst: str, *extra_cols: str
) -> DataFrame:
    normalised = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low"), *extra_cols
    )
    return normalised.filter("high > low")
