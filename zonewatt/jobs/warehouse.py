"""Sync the warehouse table with the keyed table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zonewatt.operators.conform import CHANGE_ACTIONS, compute_changes
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.tables import Table
from zonewatt.workspace import materialize

log = logging.getLogger(__name__)


class MergeReport(NamedTuple):
    """The changes applied by a merge, as returned by `compute_changes`, and their counts by action."""

    changes: DataFrame
    counts: dict[str, int]


def export_to_warehouse(readings_df: DataFrame, warehouse: Table) -> int:
    """Overwrite `warehouse` with `readings_df`, creating it if needed, and return the number of rows loaded."""
    warehouse.create()
    n_loaded = warehouse.overwrite(readings_df)
    log.info("Loaded %d rows into the warehouse", n_loaded)
    return n_loaded


def merge_into_warehouse(readings_df: DataFrame, warehouse: KeyedTable) -> MergeReport:
    """Sync `warehouse` with `readings_df`, writing only the inserts, updates and deletes."""
    warehouse.create()
    observation = Observation()
    action_counts = [
        F.count_if(F.col("action") == action).alias(action) for action in CHANGE_ACTIONS
    ]
    diff_df = compute_changes(readings_df, warehouse.read(), warehouse.key)
    changes_df = materialize(diff_df.observe(observation, *action_counts), "changes")
    warehouse.apply_changes(changes_df, delete_if=F.col("action") == "delete")
    log.info("Merged into the warehouse: %s", observation.get)
    return MergeReport(changes_df, observation.get)
