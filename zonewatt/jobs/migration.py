"""Schema migration that adds columns for a fuel missing from the fixed schema."""

import re

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from zonewatt.operators.messages import get_valid_messages
from zonewatt.operators.skew import last_row_per_key
from zonewatt.schemas import FUELS, RECORD_ORDER, fuel_columns, build_schema
from zonewatt.sources.keyed import KeyedTable
from zonewatt.sources.tables import ParquetTable
from zonewatt.sources.topic import Topic
from zonewatt.workspace import scratch_space


def add_fuel(
    fuel: str,
    topic: Topic,
    live_table: KeyedTable,
    warehouse: ParquetTable | KeyedTable,
) -> int:
    """Add the two `fuel` columns to both tables, backfill `live_table` from the topic, and return the backfilled count.

    Stop the live stream first. On restart it writes every fuel in the table's schema, and the next export copies them
    to the warehouse. The new columns stay null for rows whose message has expired. Adding a fuel again is a no-op.
    """
    if not re.fullmatch("[a-z][a-z0-9]*([ _][a-z0-9]+)*", fuel):
        raise ValueError(f"A fuel is named by lower-case words, got {fuel!r}")
    if fuel in FUELS:
        return 0
    columns = fuel_columns([fuel])
    live_table.add_columns(build_schema(**dict.fromkeys(columns, IntegerType())))
    warehouse.add_columns(build_schema(**dict.fromkeys(columns, LongType())))

    position = F.struct(*RECORD_ORDER)
    messages_df = get_valid_messages(topic.read(skip_expired=True), [fuel]).select(
        "id", *columns, position.alias("published")
    )
    unfilled_df = (
        live_table.read(with_position=True, in_one_pass=True)
        .filter(F.isnull(columns[0]))
        .drop(*columns)
    )
    # Skip messages newer than the stored row: the stream has yet to process them and will write the full row.
    is_processed = F.isnull("msg_time") | (F.col("published") <= position)
    backfill_df = unfilled_df.join(
        last_row_per_key(messages_df, ["id"], ["published"]), "id"
    ).filter(is_processed)
    with scratch_space(topic.spark, "backfill") as scratch:
        backfill_df, n_backfilled = scratch.save_counted(backfill_df)
        if n_backfilled:
            live_table.upsert(backfill_df)
    return n_backfilled
