"""Test the graph reports against a dense linear solver and a breadth-first search."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import INT_MAX
from tests.builders import timestamp_at, make_df, make_message, record
from tests.compare import assert_results_equal, to_sorted_dicts, to_sorted_rows
from zonewatt.operators.components import connected_components
from zonewatt.operators.messages import get_valid_messages
from zonewatt.plans.dataset import Dataset
from zonewatt.plans.grid import flow_traced_mix
from zonewatt.reports.network import (
    find_grid_islands,
    compute_supply_hops,
    trace_renewable_share,
)
from zonewatt.schemas import FUELS, IMPORT_MAP, PRODUCTION, RECORD_SCHEMA, RENEWABLE
from zonewatt.session import default_settings
from zonewatt.workspace import ScratchTables


def zone(code, imports, hour=0, wind=0, coal=0):
    production = {
        "powerProductionBreakdown": {"wind": wind, "coal": coal},
        "powerProductionTotal": wind + coal,
    }
    return make_message(
        0, code, timestamp_at(hour), powerImportBreakdown=imports, **production
    )


def make_snapshots_df(spark, messages):
    return get_valid_messages(
        make_df(
            spark,
            [record(offset, message) for offset, message in enumerate(messages)],
            RECORD_SCHEMA,
        )
    )


def solve_dense_reference(snapshots):
    def sum_production(snapshot, fuels):
        return sum(max(snapshot[column], 0) for column in PRODUCTION.columns(fuels))

    snapshots_by_time = defaultdict(list)
    for snapshot in snapshots:
        if sum_production(snapshot, FUELS) > 0:
            snapshots_by_time[snapshot["snapshot_time"]].append(snapshot)
    for time, zone_snapshots in snapshots_by_time.items():
        codes = [snapshot["zone"] for snapshot in zone_snapshots]
        flows = np.array(
            [
                [
                    max(dict(importer[IMPORT_MAP] or []).get(code) or 0, 0)
                    for code in codes
                ]
                for importer in zone_snapshots
            ]
        )
        np.fill_diagonal(flows, 0)
        total, renewable = (
            np.array([sum_production(row, fuels) for row in zone_snapshots])
            for fuels in (FUELS, RENEWABLE)
        )
        shares = np.linalg.solve(np.diag(total + flows.sum(axis=1)) - flows, renewable)
        for code, own_share, import_mw, traced_share in zip(
            codes, renewable / total, flows.sum(axis=1), shares
        ):
            metrics = {
                "own_share": own_share,
                "traced_import_mw": import_mw,
                "traced_share": traced_share,
            }
            yield {"zone": code, "snapshot_time": time} | metrics


def test_traced_shares_solve_flow_equations(spark, data_dir):
    expected = solve_dense_reference(
        to_sorted_dicts(Dataset(spark, data_dir).snapshots())
    )
    assert_results_equal(
        flow_traced_mix(spark, data_dir), pa.Table.from_pylist(list(expected))
    )


def test_ill_conditioned_cycle_is_solved_accurately(spark):
    cycle = [
        zone("A", {"B": INT_MAX}, wind=1),
        zone("B", {"A": INT_MAX, "C": 1}, coal=2),
        zone("C", {}, coal=5),
    ]
    shares = [
        share
        for _, share in to_sorted_rows(
            trace_renewable_share(make_snapshots_df(spark, cycle)),
            "zone",
            "traced_share",
        )
    ]
    assert shares == pytest.approx(
        [(INT_MAX + 3) / (4 * INT_MAX + 3), INT_MAX / (4 * INT_MAX + 3), 0], rel=1e-13
    )


def test_shares_and_hops_handle_cycles_hub_and_unknown_zones(spark):
    rng, messages, expected_hops = Random(0), [], []
    for hour in range(5):
        sources = {f"Z{n}": rng.sample(range(24), n % 4) for n in range(20)}
        imports = {
            code: {f"Z{n}": rng.randint(1, 90) for n in source_ids}
            for code, source_ids in sources.items()
        }
        imports |= {f"S{n}": {"Z3": 5} for n in range(30)}
        messages += [
            zone(
                code, imports[code], hour, rng.randrange(30), 99 if code == "Z0" else 9
            )
            for code in imports
        ]
        distances = {"Z0": 0}
        for depth in range(1, len(imports)):
            distances = {
                code: depth
                for code, flows in imports.items()
                if flows.keys() & distances.keys()
            } | distances
        expected_hops += [
            (timestamp_at(hour), code, "Z0", hop_count)
            for code, hop_count in distances.items()
        ]
    snapshots_df = make_snapshots_df(spark, messages)
    assert_results_equal(
        trace_renewable_share(snapshots_df),
        pa.Table.from_pylist(
            list(solve_dense_reference(to_sorted_dicts(snapshots_df)))
        ),
    )
    assert to_sorted_rows(compute_supply_hops(snapshots_df)) == sorted(expected_hops)


def test_long_chain_is_fully_traversed(spark):
    chain = [zone("Z0000", {}, wind=10)] + [
        zone(f"Z{n:04d}", {f"Z{n - 1:04d}": 999}, coal=1) for n in range(1, 1500)
    ]
    assert to_sorted_rows(
        compute_supply_hops(make_snapshots_df(spark, chain)), "zone", "hops"
    )[-1] == ("Z1499", 1499)
    assert to_sorted_rows(
        trace_renewable_share(make_snapshots_df(spark, chain)), "zone", "traced_share"
    )[-1][1] == pytest.approx(0.999**1499)


def test_finds_islands_in_chain_and_star_topologies(spark):
    chain = [zone(f"C{n:03d}", {f"C{n + 1:03d}": 1}) for n in range(200)]
    spokes = [zone(f"S{n:03d}", {"hub": 1, "alone": 0}) for n in range(200)]
    islands_df = find_grid_islands(
        make_snapshots_df(spark, [*chain, *spokes, zone("alone", {"alone": 5})])
    )
    summary_df = islands_df.groupBy("island", "island_size").max("n_neighbours")
    assert to_sorted_rows(summary_df) == [
        ("C000", 201, 2),
        ("S000", 201, 200),
        ("alone", 1, 0),
    ]


def test_finds_connected_components_with_few_edges_per_task(spark):
    edges = [(f"{chain}{n}", f"{chain}{n + 1}") for chain in "AB" for n in range(150)]
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], "node string, other string"
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        components = to_sorted_rows(
            connected_components(
                edges_df.repartition(8), ScratchTables(spark, "links")
            ),
            "node",
            "component",
        )
    assert (
        len(components) == 302 and len({component for _, component in components}) == 2
    )
    assert all(node[0] == component[0] for node, component in components)
