"""CLI command handlers and their argument definitions."""

import inspect
import tomllib
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, TypeVar, get_args

from pyspark.sql import DataFrame

from zonewatt.deployment import ConfigurationError, Deployment
from zonewatt.jobs.archive import (
    load_archive,
    merge_archive,
    query_archive,
    rebuild_archive,
    show_preview,
)
from zonewatt.jobs.change_feed import ChangeFeedTable
from zonewatt.jobs.migration import add_fuel
from zonewatt.jobs.poll import poll_zones
from zonewatt.jobs.quarantine import replay_quarantine
from zonewatt.jobs.refresh import refresh_warehouse
from zonewatt.jobs.repair import repair_zone_ids, restore_from_archive
from zonewatt.jobs.retention import apply_retention
from zonewatt.jobs.subtables import compute_control_totals, save_subtables
from zonewatt.jobs.summary import build_summary, refresh_summary, open_summary_table
from zonewatt.jobs.topic import republish_readings, split_by_validity
from zonewatt.jobs.warehouse import export_to_warehouse, merge_into_warehouse
from zonewatt.jobs.warehouse_sql import build_subtables, query_warehouse
from zonewatt.operators.messages import get_valid_messages
from zonewatt.operators.readings import filter_usable_readings
from zonewatt.operators.snapshots import get_latest_snapshots
from zonewatt.plans.catalog import MODELS, MONITORS, QUERIES, REPORTS
from zonewatt.reports.fuels import compute_carbon_footprint
from zonewatt.reports.sketches import build_daily_traffic_sketches
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.tables import ParquetTable
from zonewatt.sources.topic import StartingOffsets
from zonewatt.streaming.live import append_to_archive, upsert_live_readings
from zonewatt.streaming.poller import start_polling, publish_responses
from zonewatt.streaming.run import StreamRun

Handler = Callable[[Deployment, Namespace], None]
Result = TypeVar("Result")


class Command(NamedTuple):
    """A command handler and its arguments, given as location names or `OPTIONS` keys."""

    run: Handler
    arguments: tuple[str, ...]


COMMANDS: dict[str, Command] = {}
OPTIONS = {
    "output": {"help": "folder to write to"},
    "statement": {"nargs": "?", "help": "a SQL query; by default, select everything"},
    "definitions": {
        "help": "TOML file that gives the SQL query of each subtable, in the order to build them"
    },
    "factors": {"help": "TOML file that gives the kg per MWh of each fuel"},
    "fuel": {"help": "the fuel's key in the messages' breakdowns"},
    "feed": {"help": "folder of the keyed table's change feed"},
    "table": {
        "nargs": "?",
        "help": "folder of any keyed table, such as a monitor's; by default, the live one",
    },
    "--feed": {
        "metavar": "FOLDER",
        "help": "also save every change to the table, with the row before and after",
    },
    "--after": {
        "type": int,
        "default": -1,
        "help": "the greatest feed_position that has been read",
    },
    "data": {"help": "folder with a Parquet dump of each store"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "model": {"choices": MODELS, "metavar": "model", "help": "one of: %(choices)s"},
    "monitor": {
        "choices": MONITORS,
        "metavar": "monitor",
        "help": "one of: %(choices)s",
    },
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder and show no preview",
    },
    "--strict-zoneid": {"action": "store_true", "help": "read a quoted zone id as 0"},
    "--raw-days": {
        "type": int,
        "default": 7,
        "help": "calendar days to keep raw (default: %(default)s)",
    },
    "--start": {
        "choices": get_args(StartingOffsets),
        "default": StreamRun.start,
        "help": "where to begin if there is no checkpoint (default: %(default)s)",
    },
    "--until-drained": {
        "action": "store_true",
        "help": "stop once the source has been processed",
    },
    "--interval": {
        "default": StreamRun.interval,
        "help": "time between batches, such as '1 minute'",
    },
    "--every": {
        "dest": "interval",
        "default": "10 minutes",
        "help": "time between polls (default: %(default)s)",
    },
}
_STREAM_ARGS = ("checkpoints", "--start", "--until-drained", "--interval")

# Inputs are injected into reports, models and monitors by parameter name.
_INPUTS: dict[str, Callable[[Deployment], object]] = {
    "registry": Deployment.registry,
    "calls": Deployment.calls,
    "topic": Deployment.topic,
    "records": lambda stores: stores.topic().read(),
    "messages": lambda stores: get_valid_messages(stores.topic().read()),
    "snapshots": lambda stores: get_latest_snapshots(
        get_valid_messages(stores.topic().read())
    ),
    "sketches": lambda stores: build_daily_traffic_sketches(
        get_valid_messages(stores.topic().read())
    ),
    "archive": lambda stores: stores.spark.read.parquet(stores.address("archive")),
    "live": lambda stores: stores.live_table().read(),
    "readings": lambda stores: filter_usable_readings(stores.live_table().read()),
    "warehouse": lambda stores: stores.warehouse().read(),
}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = Command(handler, arguments)
        return handler

    return register


@_command("poll", "registry", "service", "topic")
def _poll(stores: Deployment, args: Namespace) -> None:
    """Poll every registered zone once, publish the responses and show any failures."""
    polls = poll_zones(stores.registry(), stores.transport(), stores.topic())
    show_preview(
        polls.filter("NOT published").select("zone", "zoneid", "http_status", "error")
    )


@_command("poll-forever", "registry", "service", "topic", "checkpoints", "--every")
def _poll_forever(stores: Deployment, args: Namespace) -> None:
    """Poll every registered zone at a fixed interval until stopped."""
    run = StreamRun(stores.checkpoint("poll"), interval=args.interval)
    start_polling(
        stores.address("registry"), stores.transport(), stores.topic(), run
    ).awaitTermination()


@_command(
    "publish-answers",
    "output",
    "calls",
    "registry",
    "topic",
    "checkpoints",
    "--until-drained",
    "--interval",
)
def _publish_responses(stores: Deployment, args: Namespace) -> None:
    """Stream recorded responses to the topic and write failed calls to the output directory."""
    run = StreamRun(
        stores.checkpoint("publish-answers"),
        "earliest",
        args.until_drained,
        args.interval,
    )
    publish_responses(
        stores.address("calls"), stores.registry(), stores.topic(), args.output, run
    )


@_command("live", "topic", "live", "quarantine", "--feed", *_STREAM_ARGS)
def _live(stores: Deployment, args: Namespace) -> None:
    """Stream readings from the topic and upsert them into the keyed table."""
    table = (
        ChangeFeedTable(_require_keyed_table(stores.live_table()), args.feed)
        if args.feed
        else stores.live_table()
    )
    upsert_live_readings(
        stores.topic(),
        table,
        stores.quarantine(),
        _build_stream_run(stores, args, "live"),
    )


@_command("changes", "feed", "live", "--after", "--save")
def _changes(stores: Deployment, args: Namespace) -> None:
    """Read the change feed written by `live --feed`."""
    _save_or_show(
        ChangeFeedTable(_require_keyed_table(stores.live_table()), args.feed).changes(
            args.after
        ),
        args,
    )


@_command("replay", "quarantine", "topic")
def _replay(stores: Deployment, args: Namespace) -> None:
    """Repair and republish records quarantined only for fractional or quoted numbers."""
    show_preview(
        replay_quarantine(stores.quarantine(), stores.topic()).groupBy("action").count()
    )


@_command("add-fuel", "fuel", "topic", "live", "warehouse")
def _add_fuel(stores: Deployment, args: Namespace) -> None:
    """Add columns for a new fuel to the keyed table and the warehouse, and backfill them from the topic."""
    warehouse = stores.warehouse()
    if not isinstance(warehouse, ParquetTable | KeyedTable):
        raise ConfigurationError("This command needs a warehouse in a folder")
    add_fuel(
        args.fuel, stores.topic(), _require_keyed_table(stores.live_table()), warehouse
    )


@_command("archive", "topic", "archive", "--strict-zoneid")
def _archive(stores: Deployment, args: Namespace) -> None:
    """Overwrite the archive with flattened topic records and show a preview."""
    show_preview(
        rebuild_archive(
            stores.topic(), stores.address("archive"), strict_zoneid=args.strict_zoneid
        )
    )


@_command("archive-stream", "topic", "archive", *_STREAM_ARGS)
def _archive_stream(stores: Deployment, args: Namespace) -> None:
    """Stream the topic into an archive partitioned by day."""
    append_to_archive(
        stores.topic(),
        stores.address("archive"),
        _build_stream_run(stores, args, "archive"),
    )


@_command("archive-merge", "output", "topic", "archive")
def _archive_merge(stores: Deployment, args: Namespace) -> None:
    """Merge the topic and the archive into a new archive."""
    merge_archive(stores.topic(), stores.address("archive"), args.output)


@_command("archive-load", "archive", "warehouse")
def _archive_load(stores: Deployment, args: Namespace) -> None:
    """Overwrite a warehouse table with the archived data."""
    load_archive(stores.spark, stores.address("archive"), stores.warehouse())


@_command("sql", "statement", "archive", "--save")
def _sql(stores: Deployment, args: Namespace) -> None:
    """Run a SQL query against the `archive` view."""
    _save_or_show(
        query_archive(stores.spark, stores.address("archive"), args.statement), args
    )


@_command("warehouse-sql", "statement", "warehouse", "--save")
def _warehouse_sql(stores: Deployment, args: Namespace) -> None:
    """Run a SQL query against `warehouse` and its subtables."""
    _save_or_show(
        query_warehouse(stores.warehouse(), stores.subtables(), args.statement), args
    )


@_command("warehouse-subtables", "definitions", "warehouse")
def _warehouse_subtables(stores: Deployment, args: Namespace) -> None:
    """Materialize user-defined queries as warehouse subtables, overwriting previous versions."""
    if errors := build_subtables(
        stores.warehouse(), stores.subtables(), _read_toml(args.definitions)
    ):
        raise SystemExit(f"Not rebuilt: {', '.join(errors)}")


@_command("carbon", "factors", "live", "--save")
def _carbon(stores: Deployment, args: Namespace) -> None:
    """Estimate each zone's daily emissions from user-supplied emission factors."""
    _save_or_show(
        compute_carbon_footprint(_INPUTS["readings"](stores), _read_toml(args.factors)),
        args,
    )


@_command("export", "live", "warehouse")
def _export(stores: Deployment, args: Namespace) -> None:
    """Overwrite the warehouse table with data from the keyed table."""
    export_to_warehouse(stores.live_table().read(), stores.warehouse())


@_command("merge", "live", "warehouse")
def _merge(stores: Deployment, args: Namespace) -> None:
    """Incrementally merge the keyed table into a file-backed warehouse configured with mergeable=true."""
    merge_into_warehouse(
        stores.live_table().read(), _require_keyed_table(stores.warehouse())
    )


@_command(
    "refresh",
    "registry",
    "service",
    "topic",
    "live",
    "quarantine",
    "warehouse",
    "checkpoints",
)
def _refresh(stores: Deployment, args: Namespace) -> None:
    """Run the daily pipeline: poll, drain the topic into the keyed table, then export."""
    refresh_warehouse(stores)


@_command("validate", "output", "topic")
def _validate(stores: Deployment, args: Namespace) -> None:
    """Split the topic into valid and quarantined records, and show quarantine counts by reason."""
    show_preview(
        split_by_validity(stores.topic(), args.output)
        .quarantine.groupBy("reason")
        .count()
    )


@_command("republish", "live", "topic")
def _republish(stores: Deployment, args: Namespace) -> None:
    """Publish every stored reading to a topic."""
    republish_readings(stores.live_table().read(), stores.topic())


@_command("repair-zone-ids", "live", "registry")
def _repair_zone_ids(stores: Deployment, args: Namespace) -> None:
    """Backfill missing zone ids from the registry."""
    show_preview(
        repair_zone_ids(stores.live_table(), stores.registry())
        .groupBy("action")
        .count()
    )


@_command("restore", "output", "live", "archive")
def _restore(stores: Deployment, args: Namespace) -> None:
    """Insert archived readings missing from the keyed table, and write unusable rows to the output directory."""
    restored = restore_from_archive(
        stores.live_table(), _INPUTS["archive"](stores), args.output
    )
    show_preview(restored.groupBy("action").count())


@_command("retain", "output", "live", "--raw-days")
def _retain(stores: Deployment, args: Namespace) -> None:
    """Downsample old readings to hourly means in the output directory, and delete them from the keyed table."""
    apply_retention(
        _require_keyed_table(stores.live_table()), args.output, args.raw_days
    )


@_command("compact", "table", "live")
def _compact(stores: Deployment, args: Namespace) -> None:
    """Compact the change log of a file-backed keyed table to speed up reads."""
    table = (
        KeyedTable.open(stores.spark, args.table)
        if args.table
        else _require_keyed_table(stores.live_table())
    )
    table.compact()
    for folder in table.superseded():
        print(f"No longer read, and safe to delete: {folder}")


@_command("subtables", "output", "live")
def _subtables(stores: Deployment, args: Namespace) -> None:
    """Save the consumption, production and exchange subtables."""
    show_preview(
        compute_control_totals(save_subtables(_INPUTS["readings"](stores), args.output))
    )


@_command("summary-build", "output", "live")
def _summary_build(stores: Deployment, args: Namespace) -> None:
    """Compute the daily summary table from the keyed table."""
    build_summary(stores.live_table(), open_summary_table(stores.spark, args.output))


@_command("summary-refresh", "output", "live")
def _summary_refresh(stores: Deployment, args: Namespace) -> None:
    """Recompute the summary for days that have changed in the keyed table."""
    refresh_summary(stores.live_table(), open_summary_table(stores.spark, args.output))


@_command(
    "report",
    "report",
    "registry",
    "calls",
    "topic",
    "archive",
    "live",
    "warehouse",
    "--save",
)
def _report(stores: Deployment, args: Namespace) -> None:
    """Run a report on the stores. Only the locations it reads need to be configured."""
    _save_or_show(_call(REPORTS[args.report], stores), args)


@_command("model", "model", "topic", "live", "--save")
def _model(stores: Deployment, args: Namespace) -> None:
    """Train a model on the stored data and output its results."""
    _save_or_show(_call(MODELS[args.model], stores), args)


@_command("monitor", "monitor", "output", "topic", "registry", "live", *_STREAM_ARGS)
def _monitor(stores: Deployment, args: Namespace) -> None:
    """Run a streaming monitor that updates its output from the topic."""
    _call(
        MONITORS[args.monitor],
        stores,
        location=args.output,
        run=_build_stream_run(stores, args, args.monitor),
    )


@_command("query", "query", "data", "--save")
def _query(stores: Deployment, args: Namespace) -> None:
    """Run any job, stream, report or model on a directory of dumps without modifying them."""
    query = QUERIES[args.query]
    options = (
        {"config": args.config}
        if "config" in inspect.signature(query).parameters
        else {}
    )
    _save_or_show(query(stores.spark, args.data, **options), args)


def _read_toml(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _build_stream_run(stores: Deployment, args: Namespace, job_name: str) -> StreamRun:
    return StreamRun(
        stores.checkpoint(job_name), args.start, args.until_drained, args.interval
    )


def _call(
    function: Callable[..., Result], stores: Deployment, **kwargs: object
) -> Result:
    input_names = inspect.signature(function).parameters.keys() & _INPUTS.keys()
    return function(**{name: _INPUTS[name](stores) for name in input_names}, **kwargs)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        show_preview(df)


def _require_keyed_table(table: object) -> KeyedTable:
    if not isinstance(table, KeyedTable):
        raise ConfigurationError("This command needs a keyed table in a folder")
    return table
