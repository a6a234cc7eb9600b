"""Run user-supplied SQL against the warehouse and save the results as subtables."""

import logging
import re
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from zonewatt.sources.subtables import Subtables
from zonewatt.sources.tables import Table
from zonewatt.workspace import scratch_space

log = logging.getLogger(__name__)

WAREHOUSE_VIEW = "warehouse"


def query_warehouse(
    warehouse: Table, subtables: Subtables, sql: str | None = None
) -> DataFrame:
    """Run `sql` against the `warehouse` view and the named subtables, selecting all warehouse rows by default.

    The warehouse table is also available under its own name. Only read-only queries are accepted.
    """
    views = _main_views(warehouse, subtables) | {
        name: subtables.read(name) for name in subtables.names()
    }
    return _answer(sql or f"SELECT * FROM {WAREHOUSE_VIEW}", views)


def build_subtables(
    warehouse: Table, subtables: Subtables, queries: Mapping[str, str]
) -> dict[str, str]:
    """Run `queries` in order, save each result as the subtable of the same name, and return any errors by name.

    Queries can read the warehouse, subtables outside this build and those already rebuilt, so stale versions are never
    used. Each result is materialized before it replaces the subtable, so a failed query leaves the subtable unchanged.
    """
    views = _main_views(warehouse, subtables)
    if invalid_names := [
        name
        for name in queries
        if name in views or not re.fullmatch("[a-z][a-z0-9_]*", name)
    ]:
        raise ValueError(
            f"A subtable needs a plain lower-case name other than the warehouse's: {', '.join(invalid_names)}"
        )
    views |= {
        name: subtables.read(name) for name in subtables.names() if name not in queries
    }
    errors = {}
    for name, sql in queries.items():
        with scratch_space(views[WAREHOUSE_VIEW].sparkSession, "subtable") as scratch:
            try:
                result_df = scratch.save(_answer(sql, views))
            except PySparkException as error:
                errors[name] = str(error).strip().partition("\n")[0]
                log.error("Subtable %s was not rebuilt: %s", name, errors[name])
                continue
            subtables.replace(name, result_df)
        views[name] = subtables.read(name)
    return errors


def _main_views(warehouse: Table, subtables: Subtables) -> dict[str, DataFrame]:
    return dict.fromkeys([WAREHOUSE_VIEW, subtables.main_name], warehouse.read())


def _answer(sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    spark = views[WAREHOUSE_VIEW].sparkSession
    # Spark executes commands such as DDL and DML eagerly, so first check that the statement parses as a query.
    spark._jsparkSession.sessionState().sqlParser().parseQuery(sql.strip().rstrip(";"))
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
