"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set, explode, struct

from tieout.operators.skew import task_rows
from tieout.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with the ``root`` of its connected component.

    ``edges`` has two non-null bigint columns, ``a`` and ``b``. Edges are partitioned evenly regardless of
    node degree, and each task contracts its local components. A node assigned to several roots links
    those roots, producing a smaller graph for the next iteration. Roots are chosen in hash order, so
    even a long chain shrinks by a constant factor at each level.
    """
    levels = []
    while True:
        edges = materialize(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        num_partitions = max(1, math.ceil(edges.count() / task_rows(edges)))
        components = _compute_local_components(
            edges.repartition(num_partitions, "a", "b")
        )
        if num_partitions == 1:
            break
        # A node has at most one root per partition.
        roots = materialize(
            components.groupBy("node").agg(
                collect_set(struct("rank", "root")).alias("roots")
            )
        )
        parent = array_min("roots")["root"]
        levels.append(roots.select("node", parent.alias("parent")))
        edges = roots.select(
            parent.alias("a"), explode("roots.root").alias("b")
        ).filter("a != b")

    labels = materialize(components.drop("rank"))
    for level in reversed(levels):
        parents = labels.withColumnRenamed("node", "parent")
        labels = materialize(
            level.join(parents, "parent", "left").selectExpr(
                "node", "coalesce(root, parent) AS root"
            )
        )
    return labels


def _compute_local_components(edges: DataFrame) -> DataFrame:
    """Within each partition, map every node to the node with the lowest ``rank`` in its component."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
            for batch in batches
        ]
        if not edge_arrays:
            return
        endpoints = np.concatenate(edge_arrays).ravel()
        # Both hash steps are bijective on 64-bit integers, so distinct nodes get distinct ranks.
        hashes = endpoints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        ranks, first_index, inverse_index = np.unique(
            hashes.view(np.int64), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        left = inverse_index[0::2]
        right = inverse_index[1::2]

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})

    return edges.mapInArrow(label_partition, "node bigint, root bigint, rank bigint")
