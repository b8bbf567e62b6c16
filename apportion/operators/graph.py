"""Connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize


def connected_components(
    links: DataFrame, max_edges_per_task: int = 500_000
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node id.

    ``links`` is an edge list with integer node ids in columns ``a`` and ``b``. Uses randomized contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each iteration ranks the
    nodes by a reseeded hash and merges every node into the lowest-ranked of itself and its neighbors. The graph
    shrinks by a constant factor per iteration, even with long chains, and a high-degree node costs one partial
    aggregate. Once at most ``max_edges_per_task`` edges remain, a single task finishes in memory, saving
    about a dozen more iterations.
    """
    links = materialize(_normalize_edges(links))
    mappings: list[DataFrame] = []
    while links.count() > max_edges_per_task:
        mappings.append(materialize(_min_rank_neighbors(links, seed=len(mappings))))
        links = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(links, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    remaining_edges = (
        links.coalesce(1).withColumn("graph", lit("remainder")).groupBy("graph")
    )
    components = materialize(
        remaining_edges.applyInArrow(_label_in_memory, "node long, component long")
    )
    if not mappings:
        return components
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    min_nodes = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return _relabel_nodes(components, "component", min_nodes)


def min_reachable_nodes(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` via undirected edges ``(a, b)``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_column``. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", col(node_column)), "component", components
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    edges = links.filter(col("a") != col("b"))
    return (
        edges.select(least("a", "b").cast("long"), greatest("a", "b").cast("long"))
        .toDF("a", "b")
        .distinct()
    )


def _label_in_memory(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                min_reachable_nodes(len(nodes), *np.split(endpoints, 2))
            ],
        }
    )


def _min_rank_neighbors(links: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    min_rank_node = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        links.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_rank_node, least(rank_a, rank_b)).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    joined = skew_safe_join(
        df,
        mapping.select("node", "component").toDF(column, "_merged"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
