"""Test data builders. All zones, measurements and tokens are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewatt import schemas

BASE_TIME = datetime(2024, 3, 4, tzinfo=UTC)
TABLE_SCHEMAS = {
    "zone_registry": schemas.REGISTRY_SCHEMA,
    "api_responses": schemas.CALL_SCHEMA,
    "topic_records": schemas.RECORD_SCHEMA,
    "live_readings": schemas.LIVE_SCHEMA,
    "archive_readings": schemas.ARCHIVE_SCHEMA,
    "warehouse_readings": schemas.WAREHOUSE_SCHEMA,
}


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return `BASE_TIME` (midnight UTC on Monday, 4 March 2024) plus the given offset."""
    return BASE_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_uuid(index: int) -> str:
    """Return a deterministic UUID that preserves the sort order of `index`."""
    return f"abcdef00-0000-4000-8000-{index:012x}"


def format_poll_time(time: datetime) -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S")


def format_snapshot_time(time: datetime) -> str:
    return time.strftime("%Y-%m-%dT%H:00:00.000Z")


def answer(zone: str = "AA", time: datetime = BASE_TIME, **fields) -> dict:
    """Build an API response payload for a zone."""
    return {
        "zone": zone,
        "datetime": format_snapshot_time(time),
        "updatedAt": format_snapshot_time(time),
        "powerConsumptionBreakdown": {
            "nuclear": 20,
            "coal": 30,
            "solar": 10,
            "wind": 40,
        },
        "powerProductionBreakdown": {
            "nuclear": None,
            "coal": 35,
            "solar": 15,
            "wind": 45,
        },
        "powerImportBreakdown": {},
        "powerExportBreakdown": {},
        "powerConsumptionTotal": 100,
        "powerProductionTotal": 95,
        "powerImportTotal": 8,
        "powerExportTotal": 3,
        "isEstimated": False,
        "estimationMethod": None,
    } | fields


def make_message(
    index: int, zone: str = "AA", time: datetime = BASE_TIME, **fields
) -> dict:
    """Build an API response payload with poll metadata, using `make_uuid(index)` as its ID."""
    return (
        answer(
            zone,
            time,
            GetDataDateTime=format_poll_time(time),
            id=make_uuid(index),
            zoneid="1",
        )
        | fields
    )


def record(
    offset: int,
    value: dict | str | bytes | None,
    published: datetime | None = None,
    partition: int = 0,
) -> dict:
    """Build a topic record. The publish time defaults to `offset` seconds after `BASE_TIME`."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_time": published or timestamp_at(seconds=offset),
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_reading(
    index: int,
    zone: str | None = "AA",
    time: datetime | str | None = BASE_TIME,
    **columns,
) -> dict:
    """Build a readings table row with all measures defaulting to 0."""
    metadata = {
        "id": make_uuid(index),
        "zoneid": 1,
        "zone": zone,
        schemas.POLL_TIME: time,
    }
    return metadata | dict.fromkeys(schemas.MEASURES, 0) | columns


def make_api_call(
    request_id: int,
    zone: str,
    body: dict | str | None,
    status: int | None = 200,
    time: datetime = BASE_TIME,
) -> dict:
    """Build a row for a recorded API call."""
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "zone": zone,
        "fetched_at": time,
        "http_status": status,
        "body": payload,
    }


def make_registry_entry(
    entry_id: str | None, zone: str | None, token: str | None = "made-up-token"
) -> dict:
    """Build a zone registry entry."""
    return {
        "id": entry_id,
        "headers": {"zone": zone},
        "params": {schemas.TOKEN_NAME: token},
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    folder: Path, rows: Iterable[dict], schema: StructType = schemas.RECORD_SCHEMA
) -> Path:
    """Atomically add a Parquet file to `folder` so that a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = (
        max((int(path.stem) for path in folder.glob("*.parquet")), default=0) + 1
    )
    pq.write_table(make_arrow_table(rows, schema), folder / "_unfinished")
    return (folder / "_unfinished").rename(folder / f"{file_index:05d}.parquet")


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
