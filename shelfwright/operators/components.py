"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node of its local components and rewrites the
edges. The graph shrinks by a constant factor per iteration, regardless of its diameter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from shelfwright.operators.joins import lookup, lookup_columns
from shelfwright.schemas import record
from shelfwright.scratch import materialize

# Number of Arrow batches of edges that a task contracts at once.
BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to the `root` of its connected component."""
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        edges = lookup_columns(
            edges, {end: mapping.toDF(end, f"root_{end}") for end in ("a", "b")}
        )
        endpoints = least("root_a", "root_b").alias("a"), greatest(
            "root_a", "root_b"
        ).alias("b")
        edges = materialize(
            edges.select(*endpoints).filter("a != b").distinct(), "edges"
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(mapping, roots.toDF("root", "final"), "root")
        roots = materialize(
            joined.select("node", coalesce("final", "root").alias("root")), "roots"
        )
    return roots


def label_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `group_id` (the component's minimum node) and `group_size` to a column of distinct nodes.

    Nodes missing from `roots` become singleton groups.
    """
    (node_col,) = nodes.columns
    groups = roots.groupBy("root").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    members = lookup(roots, groups, "root").withColumnRenamed("node", node_col)
    return nodes.join(members, node_col, "left").select(
        node_col,
        coalesce("least", node_col).alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within any task-local chunk of edges."""
    chunk_size = BATCHES_PER_CHUNK

    def contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_size)):
            endpoints, hashes = (
                pa.concat_arrays([batch[name] for name in names for batch in chunk])
                for names in (("a", "b"), ("hash_a", "hash_b"))
            )
            # Index nodes in hash order, so a component's lowest index has its lowest hash.
            hash_order = np.argsort(hashes.to_numpy())
            encoded = endpoints.take(hash_order).dictionary_encode()
            node_indices = np.empty(len(endpoints), dtype=np.int64)
            node_indices[hash_order] = encoded.indices.to_numpy()
            a, b = node_indices.reshape(2, -1)
            nodes = encoded.dictionary
            root = np.arange(len(nodes))
            # Union-find: link each edge's higher root to its lower root, then compress paths.
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                a, b = root[a], root[b]
            yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    node_type = edges.schema["a"].dataType
    hashed = edges.withColumns({"hash_a": hash_node("a"), "hash_b": hash_node("b")})
    local_roots = hashed.mapInArrow(
        contract_chunks, record(node=node_type, root=node_type)
    )
    min_root = min_by("root", struct(hash_node("root"), "root"))
    return local_roots.groupBy("node").agg(min_root.alias("root"))
