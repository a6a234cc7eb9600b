"""Reports on power flows between zones."""

from pyspark.sql import DataFrame, SparkSession

from zonewatt.plans.dataset import Dataset
from zonewatt.reports import borders, network


def border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak flow between each zone and each of its neighbours."""
    return borders.border_flows(Dataset(spark, data_dir).messages())


def border_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported exports with the neighbours' reported imports."""
    return borders.check_border_mirror(Dataset(spark, data_dir).snapshots())


def neighbour_wind_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of wind output between neighbouring zones."""
    return borders.wind_correlation(Dataset(spark, data_dir).snapshots())


def grid_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone to its connected component of the grid."""
    return network.find_grid_islands(Dataset(spark, data_dir).messages())


def flow_traced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hourly renewable share, tracing imports to their origin."""
    return network.trace_renewable_share(Dataset(spark, data_dir).snapshots())


def supply_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each hour's largest producer to the zones it supplies."""
    return network.compute_supply_hops(Dataset(spark, data_dir).snapshots())
