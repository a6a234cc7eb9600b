"""Cluster zones by the similarity of their production fuel mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewatt.functions.power import sum_columns, positive_fuel_sum
from zonewatt.schemas import FUELS, PRODUCTION
from zonewatt.workspace import materialize

# k-means converges to a local optimum, so run it with this many seeds and keep the best model.
KMEANS_RESTARTS = 5


def build_production_profiles(readings: DataFrame) -> DataFrame:
    """Return each producing zone's `top_fuel` and production shares, with one column per fuel."""
    fuel_totals = readings.groupBy("zone").agg(
        *(F.sum(positive_fuel_sum(PRODUCTION, [fuel])).alias(fuel) for fuel in FUELS)
    )
    total = sum_columns(map(F.col, FUELS))
    top_fuel = F.coalesce(
        *(F.when(F.col(fuel) == F.greatest(*FUELS), fuel) for fuel in sorted(FUELS))
    )
    shares = ((F.col(fuel) / total).alias(fuel) for fuel in FUELS)
    return fuel_totals.filter(total > 0).select(
        "zone", top_fuel.alias("top_fuel"), *shares
    )


def cluster_zones(
    readings: DataFrame, families: int = 6, starts: int = KMEANS_RESTARTS
) -> DataFrame:
    """Cluster zones by production profile using k-means.

    `families` is the number of clusters and `starts` the number of k-means runs. The `distance` column is the
    Euclidean distance from a zone's profile to its cluster centroid.
    """
    profiles = materialize(build_production_profiles(readings), "production_profiles")
    variance = profiles.agg(sum_columns(F.var_pop(fuel) for fuel in FUELS)).first()[0]
    if not variance:
        return profiles.select(
            "zone",
            "top_fuel",
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("distance"),
        )
    features = profiles.withColumn("features", array_to_vector(F.array(*FUELS)))
    assignments = _fit_best_kmeans(features, families, starts).transform(features)
    centroids = assignments.groupBy("cluster_id").agg(
        *(F.avg(fuel).alias(f"mean_{fuel}") for fuel in FUELS)
    )
    distance = F.sqrt(
        sum_columns((F.col(fuel) - F.col(f"mean_{fuel}")) ** 2 for fuel in FUELS)
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "zone", "top_fuel", "cluster_id", distance.alias("distance")
    )


def _fit_best_kmeans(
    features: DataFrame, n_clusters: int, n_restarts: int
) -> KMeansModel:
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=n_clusters, maxIter=100, solver="row", predictionCol="cluster_id")
    models = (kmeans.setSeed(seed).fit(features) for seed in range(n_restarts))
    return min(models, key=lambda model: model.summary.trainingCost)
