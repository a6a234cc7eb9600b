"""Opens a deployment's data stores from configuration, so the same jobs run on files or external services."""

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

from zonewatt.schemas import CALL_SCHEMA, QUARANTINE_SCHEMA, WAREHOUSE_SCHEMA
from zonewatt.sources.connectors import BigQueryTable, CassandraTable
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.keyed import KeyedTable, live_table
from zonewatt.sources.registry import read_registry
from zonewatt.sources.service import HttpTransport, RecordedTransport, Transport
from zonewatt.sources.subtables import BigQuerySubtables, FolderSubtables, Subtables
from zonewatt.sources.tables import ParquetTable, Table, UpsertTable
from zonewatt.sources.topic import FileTopic, KafkaTopic, Topic

# Configurable locations and their accepted formats.
LOCATIONS = {
    "registry": "JSON array file of the zones to poll, or a folder of them",
    "service": "http(s):// endpoint of the web service, or a Parquet table of recorded calls",
    "calls": "Parquet folder that recorded calls arrive in",
    "topic": "kafka://<servers>/<topic>, or a folder",
    "archive": "folder of the Parquet archive",
    "live": "cassandra://<hosts>/<keyspace>/<table>, or the folder .../<namespace>/<table>",
    "warehouse": "bigquery://<project>/<dataset>/<table>, or the folder .../<namespace>/<table>",
    "quarantine": "folder for invalid records",
    "checkpoints": "folder under which each streaming job keeps its checkpoint",
}

# Upstream dependencies of each store in the daily pipeline. A checkpoint depends on the sinks whose writes it tracks.
_UPSTREAM_LOCATIONS = {
    "service": ("registry",),
    "topic": ("service",),
    "live": ("topic",),
    "quarantine": ("checkpoints",),
    "checkpoints": ("live", "quarantine"),
    "warehouse": ("live",),
}
_HTTP_OPTIONS = {
    "connections": int,
    "retries": int,
    "timeout": float,
    "backoff": float,
    "pause": float,
}


class ConfigurationError(ValueError):
    """Raised when a location is missing, unknown or of the wrong type for a job."""


def read_locations(config_path: str) -> dict[str, str]:
    """Read store locations from a TOML file, rejecting unknown keys."""
    locations = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    if unknown := locations.keys() - LOCATIONS.keys():
        raise ConfigurationError(
            f"{config_path} sets unknown locations: {', '.join(sorted(unknown))}"
        )
    return locations


def validate_trial_isolation(locations: Mapping[str, str]) -> None:
    """Reject a trial run in which a real store would get its data, tokens or offsets from a test double."""
    for name in locations:
        if missing := [
            upstream
            for upstream in _UPSTREAM_LOCATIONS.get(name, ())
            if upstream not in locations
        ]:
            raise ConfigurationError(
                f"A trial with the real {name} also needs the real {' and '.join(missing)}"
            )


@dataclass(frozen=True)
class Deployment:
    """Opens each store from its entry in `locations`. Options are appended to a location as `#name=value&...`."""

    spark: SparkSession
    locations: Mapping[str, str]
    open_url: Callable = urlopen

    def address(self, name: str) -> str:
        """Return the path or URI of the store `name`, without its options."""
        if name not in self.locations:
            raise ConfigurationError(
                f"No location is set for {name}: {LOCATIONS[name]}"
            )
        return self.locations[name].partition("#")[0]

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint directory of a streaming job."""
        return f"{self.address('checkpoints')}/{job_name}"

    def registry(self) -> DataFrame:
        """Read the registry of zones to poll."""
        return read_registry(self.spark, self.address("registry"))

    def calls(self) -> DataFrame:
        """Read the recorded API calls."""
        return self.spark.read.schema(CALL_SCHEMA).parquet(self.address("calls"))

    def transport(self) -> Transport:
        """Build the web service transport. Options map to `HttpTransport` fields."""
        address = self.address("service")
        options = self._options("service")
        if not address.startswith(("http://", "https://")):
            return RecordedTransport(
                self.spark.read.schema(CALL_SCHEMA).parquet(address)
            )
        if unknown := options.keys() - _HTTP_OPTIONS.keys():
            raise ConfigurationError(
                f"Unknown options for the service: {', '.join(sorted(unknown))}"
            )
        settings = {name: _HTTP_OPTIONS[name](value) for name, value in options.items()}
        return HttpTransport(address, open_url=self.open_url, **settings)

    def topic(self) -> Topic:
        """Open the topic. Options are passed to Spark's Kafka or file source, except a file topic's `history`."""
        address = self.address("topic")
        options = self._options("topic")
        if address.startswith("kafka://"):
            return KafkaTopic(
                self.spark, *_split_address(address, "servers", "topic"), options
            )
        return FileTopic(self.spark, address, options.pop("history", None), options)

    def live_table(self) -> UpsertTable:
        """Open the keyed table. File-backed tables can extend a `history` dump; Cassandra takes connector options."""
        address = self.address("live")
        options = self._options("live")
        if address.startswith("cassandra://"):
            replicas = int(options.pop("replication_factor", 1))
            return CassandraTable(
                self.spark,
                *_split_address(address, "hosts", "keyspace", "table"),
                replicas,
                options,
            )
        return live_table(self.spark, address, options.get("history"))

    def warehouse(self) -> Table:
        """Open the warehouse table. For file-backed tables, `mergeable=true` enables incremental merges."""
        address = self.address("warehouse")
        options = self._options("warehouse")
        if address.startswith("bigquery://"):
            return BigQueryTable(
                self.spark,
                ".".join(_split_address(address, "project", "dataset", "table")),
                options,
            )
        if options.get("mergeable") == "true":
            return KeyedTable(self.spark, address, WAREHOUSE_SCHEMA, ["id"])
        return ParquetTable(self.spark, address, WAREHOUSE_SCHEMA)

    def subtables(self) -> Subtables:
        """Open the warehouse subtables. For BigQuery, they are listed in the option `subtables=<name>,<name>`."""
        warehouse = self.warehouse()
        if isinstance(warehouse, BigQueryTable):
            return BigQuerySubtables(
                warehouse,
                warehouse.options.get("subtables", "").replace(",", " ").split(),
            )
        return FolderSubtables(self.spark, self.address("warehouse"))

    def quarantine(self) -> BatchFolder:
        """Open the directory that stores invalid records with their raw value and rejection reason."""
        return BatchFolder(self.spark, self.address("quarantine"), QUARANTINE_SCHEMA)

    def _options(self, name: str) -> dict[str, str]:
        return dict(parse_qsl(self.locations[name].partition("#")[2]))


def _split_address(address: str, *part_names: str) -> list[str]:
    scheme, _, rest = address.partition("://")
    parts = rest.split("/")
    if len(parts) != len(part_names) or not all(parts):
        expected = "/".join(f"<{name}>" for name in part_names)
        raise ConfigurationError(f"Expected {scheme}://{expected}, got {address}")
    return parts
