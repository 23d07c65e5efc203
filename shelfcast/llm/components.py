"""Distributed connected components on DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from shelfcast.llm.tables import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, label`` for every endpoint of the materialized ``edges`` (``a, b``).

    Each component is labelled with one of its nodes. Each iteration maps every node to the minimum node within two
    hops under a new pseudo-random ordering, then contracts the graph. A star converges in one iteration, and a chain
    of n nodes in O(log n).
    """
    mappings = [edges.selectExpr("a AS node", "a AS label").limit(0)]
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, label)"
        )
        min_label = min_by("label", xxhash64("label", lit(len(mappings)))).alias(
            "label"
        )
        one_hop = adjacency.groupBy("node").agg(min_label)
        mapping = materialize(
            relabel(adjacency, one_hop, "label").groupBy("node").agg(min_label)
        )
        contracted_edges = relabel(relabel(edges, mapping, "a"), mapping, "b").filter(
            "a != b"
        )
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        mappings.append(mapping)
    return materialize(
        reduce(
            lambda acc, earlier: relabel(earlier, acc, "label"),
            mappings[:0:-1],
            mappings[0],
        )
    )


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "label AS new_label"), column, "left"
    )
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)
