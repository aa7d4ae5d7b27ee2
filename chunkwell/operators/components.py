"""Connected components of many graphs at once, by randomised contraction (Bögeholz et al., 2020)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwell.functions.matrices import as_array, cast_large_strings
from chunkwell.operators.skew import lookup_join
from chunkwell.runtime import Limit, truncate_lineage


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node.

    Each value of the ``scope`` columns is a separate graph. While any graph exceeds the per-task
    row limit, every node is merged into its minimum-hash neighbour, which shrinks a graph by a
    constant factor regardless of its diameter. The remaining graph is labelled in memory. ``edges``
    is read more than once, so truncate its lineage if it is expensive to compute.
    """
    scope = list(scope)
    max_edges = Limit.TASK_ROWS.of(edges.sparkSession)
    contractions: list[DataFrame] = []
    while (
        edges.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
    ) > max_edges:
        contractions.append(
            truncate_lineage(
                _min_neighbour_labels(edges, scope, seed=len(contractions))
            )
        )
        edges = truncate_lineage(_contract_edges(edges, contractions[-1], scope))
    labels = _label_in_memory(edges, scope)
    for contraction in reversed(contractions):
        labels = _relabel(
            contraction, "component", truncate_lineage(labels), scope, spread_by="node"
        )
    return labels


def _min_neighbour_labels(edges: DataFrame, scope: list[str], seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        *scope, F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("least")
    )
    return endpoints.groupBy(*scope, "node").agg(
        F.min("least")["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame, scope: list[str]) -> DataFrame:
    relabelled = _relabel(
        _relabel(edges, "a", labels, scope, spread_by="b"),
        "b",
        labels,
        scope,
        spread_by="a",
    )
    ordered = relabelled.select(
        *scope, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, scope: list[str], spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        *scope, F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = lookup_join(df, lookup, [*scope, column], "left", spread_by=[spread_by])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _label_in_memory(edges: DataFrame, scope: list[str]) -> DataFrame:
    def label_components(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [as_array(graph["a"]), as_array(graph["b"])]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        a, b = endpoints.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        keys = graph.select(scope).take(np.zeros(len(nodes), dtype=np.int64))
        return cast_large_strings(
            keys.append_column("node", nodes).append_column(
                "component", nodes.take(root)
            )
        )

    schema = edges.select(
        *scope, F.col("a").alias("node"), F.col("a").alias("component")
    ).schema
    return (
        edges.select(*scope, "a", "b")
        .groupBy(*scope)
        .applyInArrow(label_components, schema)
    )
