"""Column names and schemas for messages and tables, generated from a single list of fuels."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fuels with dedicated columns, in table order, followed by the fuel categories.
FUELS = (
    "nuclear",
    "geothermal",
    "biomass",
    "coal",
    "solar",
    "wind",
    "hydro",
    "gas",
    "oil",
    "unknown",
)
RENEWABLE = ("geothermal", "biomass", "solar", "wind", "hydro")
FOSSIL_FREE = ("nuclear", *RENEWABLE)
FOSSIL = ("coal", "gas", "oil")
WIND_AND_SOLAR = ("wind", "solar")


class Side(NamedTuple):
    """The report label, column prefix and message breakdown field for consumption or production."""

    name: str
    prefix: str
    field: str

    def column(self, fuel: str) -> str:
        """Return this side's MW column name for `fuel`, replacing each space with two underscores."""
        return f"{self.prefix}_{fuel.replace(' ', '__')}"

    def columns(self, fuels: Sequence[str] = FUELS) -> list[str]:
        """Return this side's column names for `fuels`."""
        return [self.column(fuel) for fuel in fuels]


CONSUMPTION = Side("consumption", "cons", "powerConsumptionBreakdown")
PRODUCTION = Side("production", "prod", "powerProductionBreakdown")
SIDES = (CONSUMPTION, PRODUCTION)
IMPORT_MAP = "powerImportBreakdown"
EXPORT_MAP = "powerExportBreakdown"

# Maps each total column in a reading to its source field in the message.
TOTAL_FIELDS = {
    "consumption_total": "powerConsumptionTotal",
    "production_total": "powerProductionTotal",
    "import_total": "powerImportTotal",
    "export_total": "powerExportTotal",
}
TOTALS = tuple(TOTAL_FIELDS)
MEASURES = (*CONSUMPTION.columns(), *PRODUCTION.columns(), *TOTALS)

POLL_TIME = "getdatadatetime"
POLL_TIME_FIELD = "GetDataDateTime"

RECORD_ID = ("msg_partition", "msg_offset")
RECORD_ORDER = ("msg_time", *RECORD_ID)
READING_ORDER = (POLL_TIME, "id")
POLL_ORDER = (*READING_ORDER, *RECORD_ORDER)


def fuel_columns(fuels: Sequence[str]) -> list[str]:
    """Return the consumption and production column names for `fuels`."""
    return [column for side in SIDES for column in side.columns(fuels)]


def get_schema_fuels(schema: StructType) -> list[str]:
    """Return the fuels that have columns in a readings schema, including any added by schema evolution."""
    prefix = CONSUMPTION.column("")
    return [
        name.removeprefix(prefix).replace("__", " ")
        for name in schema.names
        if name.startswith(prefix)
    ]


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` merged with `fields`, overriding existing types and appending new fields."""
    return build_schema(**{field.name: field.dataType for field in schema} | fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def _build_reading_schema(numeric_type: DataType, time_type: DataType) -> StructType:
    id_fields = {
        "id": StringType(),
        "zoneid": numeric_type,
        "zone": StringType(),
        POLL_TIME: time_type,
    }
    return build_schema(**id_fields, **dict.fromkeys(MEASURES, numeric_type))


_MW_BY_NAME = MapType(StringType(), IntegerType())

# Wire format: the sixteen API response fields, followed by the three added by the poller.
MESSAGE_SCHEMA = build_schema(
    zone=StringType(),
    datetime=StringType(),
    updatedAt=StringType(),
    createdAt=StringType(),
    powerConsumptionBreakdown=_MW_BY_NAME,
    powerProductionBreakdown=_MW_BY_NAME,
    powerImportBreakdown=_MW_BY_NAME,
    powerExportBreakdown=_MW_BY_NAME,
    fossilFreePercentage=IntegerType(),
    renewablePercentage=IntegerType(),
    powerConsumptionTotal=IntegerType(),
    powerProductionTotal=IntegerType(),
    powerImportTotal=IntegerType(),
    powerExportTotal=IntegerType(),
    isEstimated=BooleanType(),
    estimationMethod=StringType(),
    GetDataDateTime=StringType(),
    id=StringType(),
    zoneid=IntegerType(),
)

ARCHIVE_SCHEMA = _build_reading_schema(IntegerType(), StringType())
LIVE_SCHEMA = _build_reading_schema(IntegerType(), TimestampType())
WAREHOUSE_SCHEMA = _build_reading_schema(LongType(), TimestampType())
READING_COLUMNS = tuple(LIVE_SCHEMA.names)

REGISTRY_SCHEMA = build_schema(
    id=StringType(),
    headers=build_schema(zone=StringType()),
    params=MapType(StringType(), StringType()),
)
# Used both as the token's key in a registry entry's `params` and as the HTTP header name.
TOKEN_NAME = "auth-token"

CALL_SCHEMA = build_schema(
    request_id=LongType(),
    zone=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)

POSITION_SCHEMA = build_schema(
    msg_time=TimestampType(), msg_partition=LongType(), msg_offset=LongType()
)
RECORD_SCHEMA = extend_schema(
    POSITION_SCHEMA,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_headers=ArrayType(build_schema(key=StringType(), value=BinaryType())),
)
QUARANTINE_SCHEMA = extend_schema(
    POSITION_SCHEMA, msg_value=BinaryType(), reason=StringType()
)
