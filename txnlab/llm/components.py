"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from txnlab.runtime import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in ``(node, peer)`` edges, with one root per component.

    Self-loops are ignored. Each iteration merges every node into the minimum of itself and its
    neighbours. After the first iteration, nodes are ordered by a freshly salted hash, so any graph,
    even a long chain, is expected to shrink by a constant fraction per iteration. Each iteration
    is materialized, and no task holds a whole component or a node's adjacency list in memory.
    """
    node, peer = col("node"), col("peer")
    symmetric_edges = array(
        struct(node, peer), struct(peer.alias("node"), node.alias("peer"))
    )
    edges, mappings = edges.filter(node != peer), []
    for iteration in count():
        node_key, peer_key = (
            xxhash64(endpoint, lit(iteration)) if iteration else endpoint
            for endpoint in (node, peer)
        )
        root = min_by(
            when(peer_key < node_key, peer).otherwise(node), least(node_key, peer_key)
        )
        mapping = (
            edges.select(inline(symmetric_edges))
            .groupBy("node")
            .agg(root.alias("root"))
        )
        mappings.append(materialize_to_parquet(mapping, "component-merges"))
        edges = materialize_to_parquet(
            _contract_edges(edges, mappings[-1]), "component-edges"
        )
        if not edges.count():
            break
    roots = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_roots = roots.select(node.alias("root"), col("root").alias("final"))
        roots = previous_mapping.join(final_roots, "root", "left").select(
            "node", coalesce("final", "root").alias("root")
        )
    return roots


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for _ in range(2):
        edges = edges.join(mapping, "node").select(
            col("peer").alias("node"), col("root").alias("peer")
        )
    endpoints = least("node", "peer").alias("node"), greatest("node", "peer").alias(
        "peer"
    )
    return edges.filter(col("node") != col("peer")).select(*endpoints).distinct()
