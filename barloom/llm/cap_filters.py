"""Near-duplicate embedding detection: index by spherical-cap filter, join, verify candidates.

Candidate pairs are never materialized as rows. A tight cluster of near-duplicates is verified in
bulk against its centroid. Other vectors that share a filter are compared in tiles, which return
only link counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.forest import union_components
from barloom.llm.product_code import ProductCode
from barloom.llm.vectors import Embeddings, as_matrix, row_norms
from barloom.operators.components import connected_components
from barloom.operators.joins import HotKeys
from barloom.workspace import materialize

TILE_ROWS = 1_024

_DECODED_ROWS = 128


def _passed_filters(code: ProductCode) -> Column:
    @F.arrow_udf("array<long>")
    def list_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODED_ROWS):
                vectors = as_matrix(batch.slice(start, _DECODED_ROWS))
                row_idx, filter_ids = code.decode(vectors)
                offsets = np.searchsorted(row_idx, np.arange(len(vectors) + 1))
                yield pa.ListArray.from_arrays(offsets, filter_ids)

    return list_decode("embedding")


def _with_shared_filters(nodes: DataFrame, code: ProductCode) -> DataFrame:
    """Keep nodes that share a filter, adding all shared ``filters`` and the largest as ``home``."""
    postings = materialize(
        nodes.select("node", F.explode(_passed_filters(code)).alias("filter"))
    )
    sizes = materialize(postings.groupBy("filter").count().filter(F.col("count") > 1))
    shared_postings = HotKeys.among(sizes, ["filter"]).join(
        postings, sizes, spread_by="node"
    )
    node_filters = shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_list("filter")).alias("filters"),
        F.max(F.struct("count", "filter"))["filter"].alias("home"),
    )
    return materialize(nodes.join(node_filters, "node"))


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _with_cliques(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add a nullable ``clique`` id for groups whose members all link to each other.

    Members of a clique lie within half the threshold angle of the same centroid.
    """
    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("embedding"))))
    centroids = members.groupBy("home").agg(mean.alias("centre"))
    cosine = F.try_divide(
        _dot("embedding", "centre"),
        F.sqrt(_dot("embedding", "embedding")) * F.sqrt(_dot("centre", "centre")),
    )
    in_clique = cosine > math.cos(math.acos(min_cosine) / 2) + 1e-9
    hot_keys = HotKeys.among(members.groupBy("home").count(), ["home"])
    with_centroid = hot_keys.join(members, centroids, spread_by="node")
    clique = F.when(in_clique, F.col("home")).alias("clique")
    return materialize(
        with_centroid.select("node", "count", "embedding", "filters", clique)
    )


def _tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Split each filter's members into blocks and return one row per block pair to compare.

    The filter's largest clique (its core) gets separate blocks, which are numbered last and never
    compared with each other.
    """
    postings = members.withColumn("filter", F.explode("filters"))
    sizes = postings.groupBy("filter", "clique").agg(F.count("*").alias("size"))
    core = F.max(F.when(F.col("clique").isNotNull(), F.struct("size", "clique"))).alias(
        "core"
    )
    core_size = F.coalesce("core.size", F.lit(0))
    layouts = (
        sizes.groupBy("filter")
        .agg(core, F.sum("size").alias("count"))
        .select(
            "filter",
            "count",
            F.col("core.clique").alias("core"),
            F.ceil(core_size / tile_rows).alias("core_blocks"),
            F.ceil((F.col("count") - core_size) / tile_rows).alias("open_blocks"),
        )
    )
    layouts = materialize(layouts.filter(F.col("open_blocks") > 0))
    joined = HotKeys.among(layouts, ["filter"]).join(
        postings, layouts.drop("count"), spread_by="node"
    )

    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    open_blocks = F.col("open_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(in_core, open_blocks + F.pmod(node_hash, core_blocks))
    num_partners = F.when(in_core, open_blocks).otherwise(open_blocks + core_blocks)
    replicated = joined.withColumn(
        "block", block.otherwise(F.pmod(node_hash, open_blocks))
    ).withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
    pair = (
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    earlier = F.filter("filters", lambda filter_id: filter_id < F.col("filter")).alias(
        "earlier"
    )
    member = F.struct("node", "count", "clique", "block", "embedding", earlier).alias(
        "member"
    )
    tiles = replicated.select("filter", *pair, member).groupBy("filter", "low", "high")
    return tiles.agg(F.collect_list("member").alias("members"))


def _shares_earlier_filter(earlier_filters: list[list[int]]) -> np.ndarray:
    """Return a square boolean matrix marking the row pairs that share an earlier filter."""
    row_masks: dict[int, int] = defaultdict(int)
    for row_idx, filter_ids in enumerate(earlier_filters):
        for filter_id in filter_ids:
            row_masks[filter_id] |= 1 << row_idx
    width = len(earlier_filters) // 8 + 1
    overlaps = [
        reduce(or_, map(row_masks.get, ids), 0).to_bytes(width, "little")
        for ids in earlier_filters
    ]
    bits = np.frombuffer(b"".join(overlaps), np.uint8).reshape(-1, width)
    return np.unpackbits(
        bits, axis=1, count=len(earlier_filters), bitorder="little"
    ).astype(bool)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the number of linked rows and the component root for each linked node in each tile.

    A pair is counted only under its first shared filter, so counts can be summed across tiles.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes, counts, blocks = (
            np.asarray(members.field(n)) for n in ("node", "count", "block")
        )
        cliques = members.field("clique").fill_null(-1).to_numpy()
        embeddings = members.field("embedding")
        earlier_filters = members.field("earlier")
        offsets = [0, *batch["members"].value_lengths().to_numpy().cumsum()]
        is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
        link_counts = []
        for (start, end), within_block in zip(pairwise(offsets), is_diagonal):
            tile = slice(start, end)
            vectors = as_matrix(embeddings[tile])
            norms = row_norms(vectors)
            adjacency = np.triu(
                vectors @ vectors.T / np.outer(norms, norms) >= min_cosine, 1
            )
            adjacency &= (cliques[tile, None] != cliques[tile]) | (cliques[tile] < 0)
            adjacency &= within_block | (blocks[tile, None] != blocks[tile])
            if adjacency.any():
                adjacency &= ~_shares_earlier_filter(earlier_filters[tile].to_pylist())
                roots = union_components(np.arange(end - start), *np.nonzero(adjacency))
                links = (adjacency | adjacency.T) @ counts[tile]
                link_counts.append(
                    np.stack([nodes[tile], links, nodes[tile][roots]])[:, links > 0]
                )
        if link_counts:
            yield pa.record_batch(
                list(np.hstack(link_counts).copy()), ["node", "links", "other"]
            )


def _count_clique_links(members: DataFrame) -> DataFrame:
    nodes = members.select("node", "count", "clique").dropna()
    totals = nodes.groupBy("clique").agg(
        F.sum("count").alias("all"), F.min("node").alias("other")
    )
    hot_keys = HotKeys.among(nodes.groupBy("clique").count(), ["clique"])
    joined = hot_keys.join(nodes, totals, spread_by="node")
    return joined.select(
        "node", (F.col("all") - F.col("count")).alias("links"), "other"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find near-duplicates and return ``(vec_id, n_links, component_id, kept)``, one row per id.

    Vectors are linked only if their double-precision cosine similarity is at least ``min_cosine``.
    A pair at the threshold is missed with a probability of about ``miss_rate``, and more similar
    pairs far less often. ``n_links`` counts direct links, ``component_id`` is the smallest id in
    the connected component, and ``kept`` is true for that row. Identical vectors are collapsed into
    one node. Unusable vectors (see ``Embeddings``) have no links. ``tile_rows`` affects only
    performance, not the result.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("The cosine and the miss rate must lie between 0 and 1.")
    embeddings = Embeddings.of(vectors)
    nodes = embeddings.usable.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("count")
    )
    nodes = materialize(nodes)
    code = ProductCode.design(embeddings.count, embeddings.width, min_cosine, miss_rate)
    members = _with_cliques(_with_shared_filters(nodes, code), min_cosine)
    verified = _tiles(members, tile_rows).mapInArrow(
        partial(_verify_candidate_pairs, min_cosine=min_cosine),
        "node long, links long, other long",
    )
    link_counts = materialize(verified.union(_count_clique_links(members)))

    labels = (
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(link_counts, "node", "other"), "node", "left")
        .select(
            "embedding",
            (F.col("count") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    labelled = HotKeys.among(nodes, ["embedding"]).join(
        embeddings.usable, labels, spread_by="vec_id"
    )
    unusable = embeddings.rows.filter(F.col("embedding").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    results = labelled.select("vec_id", "n_links", "component_id").union(unusable)
    return results.withColumn("kept", F.col("vec_id") == F.col("component_id"))
