"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This shrinks any
graph by a constant factor, so even a long chain needs only a logarithmic number of iterations. High-degree nodes are
reduced by partial aggregation, and their joins are split like those of any other hot key.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.session import configure_worker_pythonpath
from starloom.sources.scratch import written

# Finish in a single task once at most this many edges remain, to avoid a long tail of tiny iterations.
LINKS_PER_TASK = 250_000


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``component``: the smallest node ID reachable from ``node_col`` through ``edges``, including the node itself.

    ``edges`` has two non-null integer columns ``a`` and ``b``.
    """
    contractions = []
    edges = _normalise_edges(edges)
    while edges.count() > links_per_task:
        contractions.append(written(_contract_nodes(edges, seed=len(contractions))))
        edges = _normalise_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )
    labels = written(_label_in_single_task(edges))
    # Later iterations have fewer nodes, so propagating labels backwards touches each iteration's nodes only once.
    for contraction in reversed(contractions):
        labels = written(_relabel_nodes(contraction, "label", labels))
    return _relabel_nodes(
        df.withColumn("component", F.col(node_col)), "component", labels
    )


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge array and the smallest node ID in each node's component."""
    nodes, indices = np.unique(edges, return_inverse=True)
    indices = indices.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while ((roots := parent[indices])[:, 0] != roots[:, 1]).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes, nodes[parent]


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return written(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by the minimum hash in their neighbourhood, and label each group with its smallest node ID."""
    # The hash is one-to-one on 64-bit integers, so unconnected nodes never collide.
    min_hash = F.least(*(F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash.alias("seen")
    )
    nodes = endpoints.groupBy("node").agg(F.min("seen").alias("seen"))
    return lookup(
        nodes,
        nodes.groupBy("seen").agg(F.min("node").alias("label")),
        ["seen"],
        "inner",
    ).drop("seen")


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_array = np.concatenate(
            [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
        )
        nodes, labels = find_local_components(edge_array)
        yield pd.DataFrame({"node": nodes, "label": labels})

    configure_worker_pythonpath(edges.sparkSession)
    return edges.coalesce(1).mapInPandas(label_nodes, "node bigint, label bigint")
