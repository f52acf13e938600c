"""Connected components of a large graph, by alternating star contractions.

Each task first joins what its own share of the edges connects. That settles a
graph of one share, and leaves less to the contractions of a larger one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_matrix.llm.documents import stored
from assay_matrix.llm.group_join import join_groups

# Edges in the share of one task.
SHARE = 1 << 20


def _join_share(batches):
    """``a, b``: each node that these edges connect with a smaller one, and the smallest it is connected with."""
    ends = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if not ends:
        return
    nodes, places = np.unique(np.concatenate([a for a, _ in ends] + [b for _, b in ends]), return_inverse=True)
    a, b = places.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least, most = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, most, least)
        while (root[root] != root).any():
            root = root[root]
    joined = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]])], ["a", "b"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count(F.lit(1)).alias("n"))
    return join_groups(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = join_groups(down, least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, share: int = SHARE) -> DataFrame:
    """``node, root`` for every node but the roots; a root is the smallest node of its component.

    ``edges`` has columns ``a`` and ``b``; direction, repeats and loops are
    no matter. The number of passes grows with the logarithm of the largest
    component.
    """
    edges = stored(edges.select("a", "b").filter("a <> b"))
    shares = edges.count() // share + 1
    edges = stored(edges.coalesce(shares).mapInArrow(_join_share, "a long, b long"))
    before = None
    while shares > 1:
        edges = stored(_small_star(stored(_large_star(edges))))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
