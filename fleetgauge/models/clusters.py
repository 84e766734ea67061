"""K-means clustering of devices on their standardised profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import sample_stddev
from fleetgauge.workspace import materialize

FEATURES = (
    "avg_temperature",
    "stddev_temperature",
    "avg_event_duration",
    "stddev_event_duration",
)

MIN_STABLE_FRACTION = 0.99

_TOLERANCE = 1e-4


def cluster_devices(
    device_profiles: DataFrame,
    num_clusters: int = 4,
    max_iterations: int = 100,
    max_attempts: int = 20,
) -> DataFrame:
    """Return each device's unscaled ``FEATURES`` with a zero-based ``cluster`` label.

    All ``num_clusters`` are used unless there are fewer distinct profiles, in which case each gets its own cluster.
    Raises ``RuntimeError`` if no attempt converges: every cluster must be non-empty, and at least
    ``MIN_STABLE_FRACTION`` of the devices must be assigned to their nearest centroid.
    """
    devices = materialize(device_profiles.select("device_id", *FEATURES))
    distinct_profiles = devices.select(*FEATURES).distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        centroids = F.lit(sorted(map(list, distinct_profiles))).cast(
            "array<array<double>>"
        )
        return devices.withColumn(
            "cluster", (F.array_position(centroids, F.array(*FEATURES)) - 1).cast("int")
        )

    points = devices.withColumn("point", _standardise_features(devices)).withColumn(
        "features", array_to_vector("point")
    )
    # An initialisation can leave a cluster empty or fail to converge in time; if so, retry with another seed.
    for seed in range(max_attempts):
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=max_iterations,
            tol=_TOLERANCE,
            predictionCol="cluster",
        )
        clustered = k_means.fit(points).transform(points)
        if _has_converged(clustered, num_clusters):
            return clustered.drop("point", "features")
    raise RuntimeError(
        f"k-means did not settle within {max_iterations} iterations from any of {max_attempts} starts"
    )


def _has_converged(clustered: DataFrame, num_clusters: int) -> bool:
    """Check that no cluster is empty and nearly all points are assigned to their nearest centroid."""
    coords = [F.col("point")[dim] for dim in range(len(FEATURES))]
    centroids = sorted(clustered.groupBy("cluster").agg(*map(F.avg, coords)).collect())
    if len(centroids) < num_clusters:
        return False
    distances = F.array(
        *[
            sum((coord - mean) ** 2 for coord, mean in zip(coords, means))
            for _, *means in centroids
        ]
    )
    is_stable = F.get(distances, "cluster") <= F.array_min(distances)
    return clustered.agg(F.avg(is_stable.cast("int"))).first()[0] >= MIN_STABLE_FRACTION


def _standardise_features(devices: DataFrame) -> Column:
    stats = devices.agg(
        *[F.struct(F.avg(name), sample_stddev(name)) for name in FEATURES]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        ]
    )
