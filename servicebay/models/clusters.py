"""K-means customer segmentation on recency, visits and spend, as a counterpart to the rule-based value tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
)

from servicebay.models.boosting import training_rows
from servicebay.models.scaling import compute_scales
from servicebay.operators.splits import SEED
from servicebay.sources.scratch import materialize_with_metrics

CLUSTERS = 3

# Each coordinate is the standardised logarithm of a customer feature.
COORDINATES = {
    "recency_z": "days_since_last_visit",
    "visits_z": "total_visits",
    "spend_z": "total_spend",
}

# K-means has converged once no centre moves further than this.
_TOLERANCE = 1e-3


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means on distinct points weighted by count, so duplicates cannot supply all the initial centres."""
    distinct_points, metrics = materialize_with_metrics(
        points.groupBy(*COORDINATES).count(), points=count("*")
    )
    if metrics["points"] <= k:
        return [list(point) for point in distinct_points.drop("count").collect()]
    vectors = distinct_points.withColumn(
        "features", array_to_vector(array(*COORDINATES))
    )
    kmeans = KMeans(
        k=k,
        seed=seed,
        weightCol="count",
        initSteps=max(k, 3),
        tol=_TOLERANCE,
        maxIter=1000,
    )
    model = kmeans.fit(training_rows(vectors, list(COORDINATES), "count"))
    return [centre.tolist() for centre in model.clusterCenters()]


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (col(name) - value) ** 2
        for name, value in zip(COORDINATES, centre, strict=True)
    )


def cluster_customers(
    features: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each customer's coordinates and k-means ``cluster``, numbered from 0 by ascending spend."""
    log_features = {
        name: log1p(greatest(col(source), lit(0)))
        for name, source in COORDINATES.items()
    }
    scales = compute_scales(features, log_features)
    points = features.select(
        "customer_id",
        *(
            scales[name].standardize(log_features[name]).alias(name)
            for name in log_features
        )
    )
    distances = array(
        *map(_squared_distance, sorted(_fit_centres(points, k, seed)))
    ).cast("array<double>")
    nearest = array_position(distances, array_min(distances))
    by_spend = sorted(
        points.groupBy(nearest).avg("spend_z").collect(), key=lambda row: row[::-1]
    )
    cluster_order = lit([position for position, _ in by_spend]).cast("array<bigint>")
    return points.withColumn(
        "cluster", array_position(cluster_order, nearest).cast("int") - 1
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the size and centroid of each cluster."""
    centre = (avg(name).alias(name) for name in COORDINATES)
    return clustered.groupBy("cluster").agg(count("*").alias("customers"), *centre)
