"""Daily pipeline from the web service to the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from zonewatt.deployment import Deployment
from zonewatt.jobs.poll import poll_zones
from zonewatt.jobs.warehouse import export_to_warehouse
from zonewatt.streaming.live import upsert_live_readings
from zonewatt.streaming.run import StreamRun


class RefreshReport(NamedTuple):
    """The poll results from `poll_zones` and the number of rows loaded into the warehouse."""

    polls: DataFrame
    rows_loaded: int


def refresh_warehouse(deployment: Deployment) -> RefreshReport:
    """Poll all zones, drain the topic into the keyed table, then reload the warehouse.

    Draining the topic ensures that today's polls are included in today's export. It resumes from the live
    stream's checkpoint, so that stream must not be running. A failed step raises and aborts the remaining steps.
    """
    topic = deployment.topic()
    live_table = deployment.live_table()
    quarantine = deployment.quarantine()
    warehouse = deployment.warehouse()
    drain_run = StreamRun.drain(deployment.checkpoint("live"))

    polls_df = poll_zones(deployment.registry(), deployment.transport(), topic)
    upsert_live_readings(topic, live_table, quarantine, drain_run)
    return RefreshReport(polls_df, export_to_warehouse(live_table.read(), warehouse))
