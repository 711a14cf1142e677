"""Connected components of a graph with string node ids.

Edges are rewritten, preserving connectivity, until every component is a star rooted at its
smallest node. The large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) converge in a number of iterations that is polylogarithmic in the
graph's size, regardless of its diameter. Between iterations, each task contracts its local edges,
which needs no shuffle and usually eliminates most of the iterations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from adtally.operators.joins import with_group_aggregates
from adtally.session import materialize, materialize_as_parquet

EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its ``component``: the smallest reachable id in byte order.

    Args:
        edges: Two non-null string columns. Direction and duplicates are ignored. A node with only
            self-loops is not returned; it is its own component.
    """
    contracted = _contract_local_components(_canonicalize_edges(edges))
    while not _is_star_forest(contracted):
        contracted = _contract_local_components(
            _small_star(materialize(_large_star(contracted)))
        )
    roots = contracted.select(col("low").alias("high"), "low").distinct()
    return contracted.unionByName(roots).toDF("node", "component")


def compute_star_edges(
    one: np.ndarray, other: np.ndarray, node_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity as the edges from ``one`` to ``other``.

    Runs on node indices within a single task. Each new edge points to its component's smallest node.
    """
    root = np.arange(node_count)
    while (root[one] != root[other]).any():
        src_roots, dst_roots = root[one], root[other]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(node_count))
    return leaves, root[leaves]


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return oriented.filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.toDF("node", "other").union(edges.select("low", "high"))
    neighbours = with_group_aggregates(
        neighbours, ["node"], F.min("other").alias("smallest")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    return _canonicalize_edges(
        larger_neighbours.select("other", least("node", "smallest").alias("smallest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    smaller_neighbours = with_group_aggregates(
        edges, ["high"], F.min("low").alias("smallest")
    )
    src_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        smaller_neighbours.select(src_node.alias("node"), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each bounded chunk of a partition's edges into one star per local component."""
    edges = materialize(edges)
    # Fuller chunks contract more per iteration, so use no more partitions than necessary.
    coalesced = edges.coalesce(edges.count() // EDGES_IN_MEMORY + 1)
    contract = partial(_contract_chunks, chunk_size=EDGES_IN_MEMORY)
    return materialize_as_parquet(
        coalesced.mapInArrow(contract, "high string, low string").distinct(), "links"
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield _build_star_batch(chunk)
            chunk, num_rows = [], 0
    if num_rows:
        yield _build_star_batch(chunk)


def _build_star_batch(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch[column] for column in ("high", "low") for batch in chunk]
    )
    nodes = pc.unique(endpoints).sort()
    high, low = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    leaves, roots = compute_star_edges(high, low, len(nodes))
    return pa.record_batch({"high": nodes.take(leaves), "low": nodes.take(roots)})
