"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.operators.skew import join_lookup
from zonewatt.session import add_package_to_worker_path
from zonewatt.workspace import ScratchTables

BATCHES_PER_CHUNK = 100


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each (`node`, `other`) edge in both directions."""
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    `edges` must contain every (`node`, `other`) edge in both directions. Each iteration re-ranks the nodes by
    hash. Every task finds the lowest-ranked node in each of its local components, and each node is merged into
    the lowest one found for it across tasks. The graph shrinks by at least a constant factor per iteration, so
    even a long chain converges in O(log n) iterations, and no task has to collect all neighbours of a
    high-degree node. The returned DataFrame depends on tables in `scratch`.
    """
    add_package_to_worker_path(edges.sparkSession)
    mappings = []
    while True:
        representatives = scratch.save(
            _select_representatives(edges, seed=len(mappings))
        )
        contracted, n_edges = scratch.save_counted(
            _contract_edges(edges, representatives)
        )
        if mappings:
            scratch.discard(edges)
        mappings.append(representatives)
        edges = contracted
        if n_edges == 0:
            break
    components = mappings.pop()
    for representatives in reversed(mappings):
        root_lookup = components.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        components = join_lookup(representatives, root_lookup, ["leader"]).select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return components.withColumnRenamed("leader", "component")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "other")
        }
    )
    candidates = ranked.mapInArrow(
        _find_local_representatives, f"rank long, leader {node_type}, node {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the lowest-ranked node in its local component."""
    batches = iter(batches)
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = [
            pa.table({"rank": edges[f"{name}_rank"], "leader": edges[name]})
            for name in ("node", "other")
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["rank", "leader"])
            .aggregate([])
            .sort_by("rank")
        )
        src, dst = (
            pc.index_in(endpoint["leader"], nodes["leader"]).to_numpy()
            for endpoint in endpoints
        )
        parent = np.arange(nodes.num_rows)
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield from nodes.take(parent).append_column(
            "node", nodes["leader"]
        ).to_batches()


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives, "node")
        .join(representatives.toDF("other", "other_leader"), "other")
        .select(F.col("leader").alias("node"), F.col("other_leader").alias("other"))
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
