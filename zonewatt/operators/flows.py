"""Extract cross-border power flows from the import and export maps, which stored readings do not retain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import exceeds_tolerance
from zonewatt.schemas import EXPORT_MAP, IMPORT_MAP

BORDER_HOUR_KEY = ("exporter", "importer", "snapshot_time")


def explode_border_flows(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-null map entry, with `zone`, `extra_columns`, `direction`, `neighbour` and `mw`."""
    flow_maps = F.stack(
        F.lit(2), F.lit("import"), IMPORT_MAP, F.lit("export"), EXPORT_MAP
    )
    return (
        messages.select("zone", *extra_columns, flow_maps.alias("direction", "flows"))
        .select(
            "zone",
            *extra_columns,
            "direction",
            F.explode("flows").alias("neighbour", "mw")
        )
        .filter(F.isnotnull("mw"))
    )


def extract_flow_reports(messages: DataFrame) -> DataFrame:
    """Return each flow report with its `BORDER_HOUR_KEY`. Exporters populate `sent_mw`, importers `received_mw`."""
    is_export = F.col("direction") == "export"
    return explode_border_flows(messages, "snapshot_time").select(
        F.when(is_export, F.col("zone"))
        .otherwise(F.col("neighbour"))
        .alias("exporter"),
        F.when(is_export, F.col("neighbour"))
        .otherwise(F.col("zone"))
        .alias("importer"),
        "snapshot_time",
        F.when(is_export, F.col("mw")).alias("sent_mw"),
        F.when(~is_export, F.col("mw")).alias("received_mw"),
    )


def is_flow_mismatch(sent: Column, received: Column) -> Column:
    """Check whether `sent` and `received` differ by more than both 5 MW and 5% of `sent`."""
    return exceeds_tolerance(sent.cast("long") - received, sent, mw=5, percent=5)
