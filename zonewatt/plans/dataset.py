"""Access to Parquet dumps of the stores, and a sandbox for running jobs against them."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonewatt.deployment import LOCATIONS, Deployment
from zonewatt.operators.messages import get_valid_messages
from zonewatt.operators.readings import filter_usable_readings
from zonewatt.operators.snapshots import get_latest_snapshots
from zonewatt.schemas import (
    CALL_SCHEMA,
    LIVE_SCHEMA,
    QUARANTINE_SCHEMA,
    REGISTRY_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from zonewatt.session import SMALL_FILE_SETTINGS, set_defaults
from zonewatt.sources.files import BatchFolder
from zonewatt.sources.keyed import KeyedTable, live_table
from zonewatt.sources.registry import mask_tokens, write_registry
from zonewatt.sources.tables import ParquetTable
from zonewatt.sources.topic import FileTopic
from zonewatt.streaming.run import StreamRun
from zonewatt.workspace import new_scratch_path


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the `<name>.parquet` files or subdirectories of a data directory.

    A dump is often a single file, so this applies `SMALL_FILE_SETTINGS` to the session unless already configured.
    Spark reads that config at execution time, so it cannot be scoped to the read call.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        set_defaults(self.spark, SMALL_FILE_SETTINGS)

    def path(self, name: str) -> str:
        """Return the path of the dump `name`."""
        return f"{self.folder}/{name}.parquet"

    def registry(self) -> DataFrame:
        """Read the zones to poll from `zone_registry`."""
        return self._read("zone_registry", REGISTRY_SCHEMA)

    def calls(self) -> DataFrame:
        """Read the recorded API calls from `api_responses`."""
        return self._read("api_responses", CALL_SCHEMA)

    def topic(self) -> FileTopic:
        """Return a topic backed by the retained records in `topic_records`."""
        return FileTopic(self.spark, self.path("topic_records"))

    def live(self) -> DataFrame:
        """Read the keyed table from `live_readings`."""
        return self._read("live_readings", LIVE_SCHEMA)

    def archive(self) -> DataFrame:
        """Read the archive from `archive_readings`, inferring the schema from its files."""
        return self.spark.read.parquet(self.path("archive_readings"))

    def warehouse(self) -> DataFrame:
        """Read the warehouse table from `warehouse_readings`."""
        return self._read("warehouse_readings", WAREHOUSE_SCHEMA)

    def records(self) -> DataFrame:
        """Read the topic's raw records."""
        return self.topic().read()

    def messages(self) -> DataFrame:
        """Return the topic's valid messages."""
        return get_valid_messages(self.records())

    def snapshots(self) -> DataFrame:
        """Return the topic's most recently polled message for each zone and hour."""
        return get_latest_snapshots(self.messages())

    def readings(self) -> DataFrame:
        """Return the usable readings from the keyed table."""
        return filter_usable_readings(self.live())

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


class Sandbox:
    """A fresh file-backed deployment in the shared directory. Its stores start empty or are seeded from a dataset."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = new_scratch_path(spark, "sandbox")
        self.quarantine = BatchFolder(spark, self.path("quarantine"), QUARANTINE_SCHEMA)
        self.drain = StreamRun.drain(self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return the sandbox path for the store or output `name`."""
        return f"{self.folder}/{name}"

    def deployment(self, **overrides: str) -> Deployment:
        """Build a deployment from the sandbox's stores and the recorded API calls, with location `overrides`."""
        defaults = {name: self.path(name) for name in LOCATIONS} | {
            "service": self.data.path("api_responses")
        }
        return Deployment(self.spark, defaults | overrides)

    def continuing(self, name: str, dump_name: str) -> str:
        """Return a location for the store `name` that uses the dataset's dump `dump_name` as its history."""
        return f"{self.path(name)}#history={quote(self.data.path(dump_name))}"

    def new_topic(self) -> FileTopic:
        """Create an empty topic."""
        topic = FileTopic(self.spark, self.path("topic"))
        topic.create()
        return topic

    def new_live_table(self) -> KeyedTable:
        """Return a handle to the keyed table without creating it."""
        return live_table(self.spark, self.path("live"))

    def new_warehouse(self) -> ParquetTable:
        """Return a handle to the warehouse table without creating it."""
        return ParquetTable(self.spark, self.path("warehouse"), WAREHOUSE_SCHEMA)

    def copy_registry(self) -> str:
        """Write the dataset's registry in its native format, with tokens masked, and return the path."""
        write_registry(mask_tokens(self.data.registry()), self.path("registry"))
        return self.path("registry")

    def copy_live_table(self) -> KeyedTable:
        """Create a keyed table that is seeded with the dataset's readings and writes changes to the sandbox."""
        table = live_table(
            self.spark, self.path("live"), history=self.data.path("live_readings")
        )
        table.create()
        return table

    def copy_warehouse(self) -> ParquetTable:
        """Create a warehouse table seeded with the dataset's warehouse rows."""
        table = self.new_warehouse()
        table.create()
        table.overwrite(self.data.warehouse())
        return table

    def copy_archive(self) -> str:
        """Copy the dataset's archive into the sandbox and return the path."""
        self.data.archive().write.parquet(self.path("archive"))
        return self.path("archive")
