"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexmeter.llm.corpus import checkpoint_to_parquet
from hexmeter.operators.joins import lookup_join


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate one task's edges by linking each node to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``root``.

    Each input edge must point from a ``node`` to a smaller ``root``. Component roots have no output row of their own.

    The number of iterations is polylogarithmic in the size of the largest component, and each one is checkpointed.
    Minima are pre-aggregated and hot nodes are salted, so no component has to fit in a single task.
    """
    edges = checkpoint_to_parquet(edges.distinct(), "links")
    while True:
        large_star = lookup_join(edges, _get_min_neighbours(edges, "root"), ["root"])
        large_star = large_star.selectExpr(
            "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
        )
        small_star = lookup_join(
            large_star, _get_min_neighbours(large_star, "node"), ["node"]
        ).selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        next_edges = checkpoint_to_parquet(
            small_star.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            "links",
        )
        edges = next_edges.drop("moved")
        if not next_edges.filter("moved").count():
            return edges
