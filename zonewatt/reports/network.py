"""Graph reports on zone connectivity and cross-border power flow tracing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import positive_fuel_sum
from zonewatt.operators.components import symmetrise_edges, connected_components
from zonewatt.operators.graphs import compute_hop_counts, compute_mix_shares
from zonewatt.operators.skew import join_lookup, top_n_per_key
from zonewatt.schemas import EXPORT_MAP, IMPORT_MAP, PRODUCTION, RENEWABLE
from zonewatt.workspace import materialize, scratch_space


def find_grid_islands(messages: DataFrame) -> DataFrame:
    """Group zones into islands: connected components over all reported flows, labelled by smallest zone code.

    Each zone gets a self-loop so that isolated zones stay in the graph.
    """
    neighbours = F.concat(
        F.array("zone"),
        _cross_border_flows(IMPORT_MAP)["source"],
        _cross_border_flows(EXPORT_MAP)["source"],
    )
    directed_edges = messages.select(
        F.col("zone").alias("node"), F.explode(neighbours).alias("other")
    )
    with scratch_space(messages.sparkSession, "islands") as scratch:
        edges = scratch.save(symmetrise_edges(directed_edges).distinct())
        degrees = edges.groupBy("node").agg(
            F.count_if(F.col("node") != F.col("other")).alias("n_neighbours")
        )
        members = materialize(
            connected_components(edges, scratch).join(degrees, "node"), "island_members"
        )
    islands = members.groupBy("component").agg(
        F.min("node").alias("island"), F.count("*").alias("island_size")
    )
    return join_lookup(members, islands, ["component"]).select(
        F.col("node").alias("zone"), "island", "island_size", "n_neighbours"
    )


def trace_renewable_share(snapshots: DataFrame) -> DataFrame:
    """Compute the renewable share of each producing zone's supply, tracing imports back to their origin.

    `own_share` covers local production only. `traced_share` also includes each import at its source zone's traced
    share, across multi-hop paths and cycles. Imports from zones with no snapshot for that hour cannot be traced and
    are excluded.
    """
    nodes = materialize(
        snapshots.select(
            *_node_columns(),
            positive_fuel_sum(PRODUCTION).alias("supply"),
            positive_fuel_sum(PRODUCTION, RENEWABLE).alias("marked"),
        ).filter(F.col("supply") > 0),
        "producers",
    )
    traced_imports = (
        nodes.select("graph", "node", F.inline("inflows"))
        .join(
            nodes.select("graph", F.col("node").alias("source")),
            ["graph", "source"],
            "left_semi",
        )
        .groupBy("graph", "node")
        .agg(F.sum("amount").alias("imported"))
    )
    return (
        nodes.join(compute_mix_shares(nodes), ["graph", "node"])
        .join(traced_imports, ["graph", "node"], "left")
        .select(
            F.col("node").alias("zone"),
            F.timestamp_micros("graph").alias("snapshot_time"),
            (F.col("marked") / F.col("supply")).alias("own_share"),
            F.zeroifnull("imported").alias("traced_import_mw"),
            F.col("share").alias("traced_share"),
        )
    )


def compute_supply_hops(snapshots: DataFrame) -> DataFrame:
    """Compute the hop count from each hour's largest producer to every downstream zone.

    There is an edge from zone A to zone B when B reports a positive import from A.
    """
    nodes = materialize(
        snapshots.select(*_node_columns(), "production_total"), "importers"
    )
    top_producers = top_n_per_key(
        nodes, ["graph"], [F.desc("production_total"), "node"], 1
    )
    origins = materialize(
        top_producers.select("graph", F.col("node").alias("source_zone")),
        "largest_producers",
    )
    hops = compute_hop_counts(
        nodes.join(origins, "graph"), F.col("node") == F.col("source_zone")
    )
    return hops.join(origins, "graph").select(
        F.timestamp_micros("graph").alias("snapshot_time"),
        F.col("node").alias("zone"),
        "source_zone",
        "hops",
    )


def _cross_border_flows(flow_map: str) -> Column:
    """Return the positive entries of a message's import or export map, excluding its own zone."""
    positive_flows = F.map_filter(
        flow_map, lambda neighbour, mw: (mw > 0) & (neighbour != F.col("zone"))
    )
    return F.coalesce(F.map_entries(positive_flows), F.array()).cast(
        "array<struct<source: string, amount: int>>"
    )


def _node_columns() -> list[Column]:
    """Return the columns that represent a snapshot as a node in its hourly graph."""
    graph_id = F.unix_micros("snapshot_time").alias("graph")
    return [
        graph_id,
        F.col("zone").alias("node"),
        _cross_border_flows(IMPORT_MAP).alias("inflows"),
    ]
