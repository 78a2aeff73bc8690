"""Cluster active leads by location into sales territories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from ringrank.concurrency import run_concurrently
from ringrank.operators.leads import active_leads
from ringrank.sources.tables import Location, Sources
from ringrank.storage.scratch import materialize

# Exclude (0, 0), which indicates that geocoding failed.
_HAS_VALID_COORDINATES = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND (latitude != 0 OR longitude != 0)"
)

# K-means has converged once no centre moves by more than this many degrees.
_CONVERGENCE_TOLERANCE_DEGREES = 0.005


def lead_territories(
    spark: SparkSession,
    location: Location,
    territories: int = 12,
    restarts: int = 3,
    max_passes: int = 1_000,
) -> DataFrame:
    """Assign each geocoded active lead to the nearest of up to ``territories`` k-means centres.

    Distance is Euclidean in degrees. The lowest-cost model from ``restarts`` runs is used, and
    its territories are numbered from south to north.

    Raises:
        RuntimeError: if a run does not converge within ``max_passes`` iterations.
    """
    sources = Sources.at(spark, location)
    points_df = materialize(
        sources["profiles"]
        .filter(_HAS_VALID_COORDINATES)
        .select("contact_id", "latitude", "longitude")
        .distinct()
        .join(active_leads(sources), "contact_id", "left_semi")
    )
    centres = _fit_cluster_centres(points_df, territories, restarts, max_passes)
    candidates_sql = ", ".join(
        f"(hypot(latitude - ({lat!r}D), longitude - ({lon!r}D)) AS distance, "
        f"{territory_id} AS territory, {lat!r}D AS centre_latitude, {lon!r}D AS centre_longitude)"
        for territory_id, (lat, lon) in enumerate(centres)
    )
    return (
        points_df.selectExpr("*", f"array_min(array({candidates_sql})) AS nearest")
        .select(*points_df.columns, "nearest.*")
        .drop("distance")
    )


def _fit_cluster_centres(
    points_df: DataFrame, k: int, restarts: int, max_passes: int
) -> list[list[float]]:
    distinct_coords = points_df.select("latitude", "longitude").distinct().take(k + 1)
    if len(distinct_coords) <= k:
        return sorted(map(list, distinct_coords)) or [[0.0, 0.0]]
    features_df = points_df.select(
        array_to_vector(array("latitude", "longitude")).alias("features")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed, tol=_CONVERGENCE_TOLERANCE_DEGREES, maxIter=max_passes + 1
        )
        fitted_model = kmeans.fit(features_df)
        if fitted_model.summary.numIter > max_passes:
            raise RuntimeError(
                f"the territories have not settled after {max_passes} passes"
            )
        return fitted_model

    models = run_concurrently(points_df.sparkSession, fit_kmeans, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
