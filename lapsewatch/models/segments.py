"""Account segmentation by payment behaviour."""

from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.scratch import materialize

_AXES = ("ln(order_count)", "paid_share", "failure_rate")
_MIN_SPREAD = 1e-12
_MAX_STARTS = 10


def segment_accounts(
    profiles: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster account profiles with k-means, numbering segments by ascending failure rate.

    The features are log order count, paid share and failure rate, each scaled to unit standard
    deviation. Accounts with identical features are aggregated into one weighted point first.
    """
    accounts = materialize(
        profiles.selectExpr(
            "id",
            "paid_orders + unpaid_orders AS order_count",
            "paid_orders / (paid_orders + unpaid_orders) AS paid_share",
            "failed_payments / total_payments AS failure_rate",
        )
    )
    stddevs = accounts.selectExpr(
        *(f"stddev_pop({feature})" for feature in _AXES)
    ).first()
    scales = [
        1 / stddev if stddev and stddev > _MIN_SPREAD else 0.0 for stddev in stddevs
    ]
    if not any(scales):
        return accounts.withColumn("segment", F.lit(1))

    point = F.array(*(F.expr(feature) * scale for feature, scale in zip(_AXES, scales)))
    points = accounts.groupBy("order_count", "paid_share", "failure_rate").count()
    centroids = _fit_centroids(
        materialize(points.select(point.alias("point"), "count")), num_segments, seed
    )
    return accounts.withColumn("point", point).select(
        *accounts.columns, _nearest_centroid(centroids)
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids, retrying with a new seed in the rare case of an empty cluster."""
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "count")
    num_segments = min(num_segments, points.count())
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=3,
            maxIter=100,
            tol=2e-3,
            seed=seed + attempt,
        ).fit(vectors)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=itemgetter(-1),
        )
        if (
            points.select(_nearest_centroid(centroids)).distinct().count()
            == num_segments
        ):
            return centroids
    raise RuntimeError(f"k-means left a segment empty in {_MAX_STARTS} starts")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> str:
        return " + ".join(
            f"pow(point[{i}] - ({coord!r}D), 2)" for i, coord in enumerate(centroid)
        )

    distances = F.array(*(F.expr(squared_distance(centroid)) for centroid in centroids))
    return (
        F.array_position(distances, F.array_min(distances)).cast("int").alias("segment")
    )
