"""Test per-partition overhead and error handling for the subtables partitioned by zone."""

import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, make_reading
from tests.compare import to_sorted_rows
from zonewatt.jobs.subtables import compute_control_totals, save_subtables
from zonewatt.schemas import LIVE_SCHEMA

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_writes_one_file_per_partition_and_caps_listing_parallelism(spark, tmp_path):
    session = spark.newSession()
    zones = [f"Z{i:02d}" for i in range(40)]
    readings_df = make_df(
        session, [make_reading(i, zone) for i, zone in enumerate(zones)], LIVE_SCHEMA
    )
    subtables = save_subtables(readings_df, str(tmp_path))
    totals = to_sorted_rows(
        compute_control_totals(subtables), "subtable", "zone", "n_rows"
    )
    assert totals == [
        (name, zone, 1)
        for name in ("consumption", "exchange", "production")
        for zone in zones
    ]
    assert len(list(tmp_path.glob("*/zone=*/*"))) == 3 * len(zones)
    assert (
        int(session.conf.get(LISTING_PARALLELISM_KEY))
        == 2 * spark.sparkContext.defaultParallelism
    )


def test_corrupt_subtable_raises_checksum_error(spark, tmp_path):
    queries = {"wind": "SELECT prod_wind, zone FROM {readings}"}
    wind_df = save_subtables(
        make_df(spark, [make_reading(1, prod_wind=7)], LIVE_SCHEMA),
        str(tmp_path),
        queries,
    )["wind"]
    (parquet_path,) = tmp_path.glob("wind/zone=AA/*.parquet")
    column_chunk = pq.read_metadata(parquet_path).row_group(0).column(0)
    content = bytearray(parquet_path.read_bytes())
    # Flip a bit in the stored value to simulate data corruption.
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 1] ^= 1
    parquet_path.write_bytes(content)
    with pytest.raises(Exception, match="(?i)checksum"):
        wind_df.collect()


def test_subtable_write_error_fails_job(spark, tmp_path):
    queries = {"broken": "SELECT zone, 1 / prod_wind AS share FROM {readings}"}
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        save_subtables(
            make_df(spark, [make_reading(1)], LIVE_SCHEMA), str(tmp_path), queries
        )
