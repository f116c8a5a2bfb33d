"""Connected components by randomized contraction.

Each iteration maps every node to the node with the lowest hash among itself and its neighbors. This shrinks any graph
by a constant fraction in expectation, so even long chains and large star graphs take O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.skew import get_group_limit, salted_join
from tellerwatch.sources.scratch import materialize

_MAX_UNION_FIND_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in undirected `edges` (left, right: strings or integers) with its `component` representative.

    Nodes with only self-loops are omitted. Every join is salted to handle high-degree nodes and large components.
    """
    leader_mappings = []
    edges = _normalize_edges(edges)
    while edges.count() > min(
        get_group_limit(edges.sparkSession), _MAX_UNION_FIND_EDGES
    ):
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = _normalize_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, "left", leaders), "right", leaders
            )
        )
    labels = _label_with_union_find(edges)
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            ["node"],
            "left",
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(ordered.where(F.col("left") != F.col("right")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("draw"), F.col(col).alias("node"))
        for col in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*hashed).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, leaders: DataFrame
) -> DataFrame:
    joined = salted_join(
        edges,
        leaders.withColumnRenamed("node", endpoint_col),
        [endpoint_col],
        edges.columns,
    )
    return joined.drop(endpoint_col).withColumnRenamed("leader", endpoint_col)


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label a small graph with union-find in a single partition to avoid the overhead of further shuffles."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[Hashable, Hashable] = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                parent[find_root(left)] = find_root(right)
        nodes = list(parent)
        yield pd.DataFrame(
            {"node": nodes, "component": [find_root(node) for node in nodes]},
            dtype=object,
        )

    node_type = edges.schema["left"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )
