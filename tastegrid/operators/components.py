"""Connected components of the bipartite user-movie graph, where each rating is an edge."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.operators.skew import skew_join
from tastegrid.runtime import limits, storage
from tastegrid.runtime.staging import materialize


def rating_components(pairs: DataFrame) -> DataFrame:
    """Assign each user and movie in `pairs` to its connected component.

    Returns `side`, `id`, `component`, and the component's `n_users` and `n_movies`. A component is
    identified by its smallest user id.
    """
    pairs = pairs.select(USER_MOVIE_KEY)
    with storage.scratch_folder(pairs.sparkSession) as folder:
        # Contract each user into one of their movies to get a much smaller movie-only graph.
        user_nodes = materialize(
            pairs.groupBy("user_id").agg(F.min("movie_id").alias("node")), folder
        )
        joined = skew_join(pairs, user_nodes, "user_id").selectExpr(
            "node AS a", "movie_id AS b"
        )
        edges = materialize(joined.distinct(), folder)
        roots = component_roots(edges, folder)

        movies = edges.selectExpr("'movie' AS side", "b AS id", "b AS node").distinct()
        users = user_nodes.selectExpr("'user' AS side", "user_id AS id", "node")
        members = materialize(_relabel_nodes(users.union(movies), "node", roots))

    is_user = F.col("side") == "user"
    components = members.groupBy("node").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_movies"),
    )
    return skew_join(members, materialize(components), "node").drop("node")


def component_roots(edges: DataFrame, folder: str) -> DataFrame:
    """Map each node in the edge list (`a`, `b`) to its component's root, `target`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020), accelerated by a union-find
    within each task. Each iteration partitions the edges into bounded-size blocks and relabels
    every node with the lowest-hash node it is connected to in any one block. This shrinks the
    graph by at least a constant factor, so even a long chain takes only O(log n) iterations.
    """
    edges_per_block = limits.BLOCK_EDGES.get(edges.sparkSession)
    mappings = []
    while (n_edges := edges.count()) or not mappings:
        hash_cols = {
            f"{name}_hash": F.xxhash64(F.lit(len(mappings)), name)
            for name in ("a", "b")
        }
        block_id = F.pmod(F.xxhash64("a", "b"), F.lit(n_edges // edges_per_block + 1))
        blocks = edges.withColumns(hash_cols | {"block": block_id}).groupBy("block")
        local_roots = blocks.applyInArrow(
            _block_roots, "node bigint, root bigint, root_hash bigint"
        )
        mapping = local_roots.groupBy("node").agg(
            F.min_by("root", "root_hash").alias("target")
        )
        mappings.append(materialize(mapping, folder))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(edges.distinct(), folder)

    roots = mappings.pop()
    while mappings:
        roots = materialize(_relabel_nodes(mappings.pop(), "target", roots), folder)
    return roots


def _block_roots(edges: pa.Table) -> pa.Table:
    """Return the lowest-hash connected node for each node in a block of edges."""
    # Hashing a single 64-bit integer is collision-free, so the hash uniquely identifies the node.
    hashes = np.concatenate([edges["a_hash"], edges["b_hash"]])
    hashes, first_indexes, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indexes]
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.table({"node": nodes, "root": nodes[parent], "root_hash": hashes[parent]})


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its mapped target, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("target").alias("_target")
    )
    joined = skew_join(df, targets, column, "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(df.columns)
