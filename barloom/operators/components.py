"""Connected components by alternating small-star and large-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point
from the larger node to the smaller. The small-star step extends the paper by contracting all
edges within each partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.joins import HotKeys
from barloom.workspace import materialize

MAX_NODES_IN_MEMORY = 1_000_000


def _find_root(parents: dict, node: str) -> str:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    nodes = list(parents)
    return pa.record_batch(
        [nodes, [_find_root(parents, node) for node in nodes]], schema=schema
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to contract a partition's edges into stars rooted at their smallest node."""
    parents: dict = {}
    for batch in batches:
        for node, parent in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            smaller, larger = sorted(
                (_find_root(parents, node), _find_root(parents, parent))
            )
            if smaller != larger:
                parents[larger] = smaller
        if len(parents) > MAX_NODES_IN_MEMORY:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    nodes = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    stats = nodes.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("uses")
    )
    return stats.filter((F.col("is_child") == 1) & (F.col("uses") > 1)).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = HotKeys.find(edges, ["parent"]).join(
        edges, grandparents, spread_by="node", how="left"
    )
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node; the smallest node is the ID.

    ``pairs`` should be materialized so that a retried task sees the same edges in the same order.
    """
    edges = pairs.select(F.greatest(src, dst), F.least(src, dst)).toDF("node", "parent")
    while True:
        # Contract before the shuffle so a high-degree node has one edge per task, not per neighbour.
        contracted = edges.mapInArrow(_contract_edges, edges.schema)
        by_node = contracted.repartition("node").sortWithinPartitions("node")
        edges = materialize(by_node.mapInArrow(_contract_edges, edges.schema))
        if _is_star_forest(edges):
            break
        edges = materialize(_compress_paths(edges))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")
