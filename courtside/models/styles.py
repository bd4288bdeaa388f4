"""Scoring styles: k-means clusters of the teams' scoring profiles, per sport."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.models.fitting import with_feature_vector
from courtside.operators.relational import union_all
from courtside.operators.scoring import PROFILE_COLUMNS
from courtside.workspace import materialize_with_metrics

NUM_STYLES = 6

# The fit has converged when every center moves less than this distance, in points.
_CONVERGENCE_TOLERANCE = 1e-4

Center = Sequence[float]


def _squared_distances(centers: Sequence[Center]) -> Column:
    distance_exprs = (
        " + ".join(f"pow({n} - {v}D, 2)" for n, v in zip(PROFILE_COLUMNS, c))
        for c in centers
    )
    return F.array(*map(F.expr, distance_exprs))


def _nearest_center_index(centers: Sequence[Center]) -> Column:
    distances = _squared_distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_kmeans(profiles: DataFrame, num_styles: int) -> list[Center]:
    distinct_sample = profiles.select(*PROFILE_COLUMNS).distinct().take(num_styles + 1)
    if len(distinct_sample) <= num_styles:
        return [tuple(profile) for profile in distinct_sample]
    # Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
    estimator = KMeans(
        k=num_styles, seed=1, maxIter=2**31 - 1, tol=_CONVERGENCE_TOLERANCE
    )
    model = estimator.fit(
        with_feature_vector(profiles.withColumn("inputs", F.array(*PROFILE_COLUMNS)))
    )
    return [tuple(map(float, center)) for center in model.clusterCenters()]


def _fit_centers(profiles: DataFrame, num_styles: int) -> list[Center]:
    """Return centers of ``num_styles`` non-empty clusters, or one per distinct profile if fewer."""
    centers = _fit_kmeans(profiles, num_styles)
    while True:
        # k-means may leave a cluster empty. Reseed it at a splittable cluster's farthest point.
        distance = F.array_min(_squared_distances(centers))
        profile = F.struct(*PROFILE_COLUMNS)
        clusters = (
            profiles.groupBy(_nearest_center_index(centers).alias("number"))
            .agg(
                (F.min(profile) != F.max(profile)).alias("can_split"),
                F.max_by(profile, distance).alias("outlier"),
            )
            .collect()
        )
        centers = sorted(centers[cluster.number] for cluster in clusters)
        outliers = [tuple(cluster.outlier) for cluster in clusters if cluster.can_split]
        if len(centers) == num_styles or not outliers:
            return centers
        centers.append(max(outliers))


def assign_styles(profiles: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Add ``cluster_id``, numbered within each sport in ascending order of home scoring."""
    profiles, metrics = materialize_with_metrics(
        profiles, sports=F.collect_set("sport")
    )
    assignments = [profiles.limit(0).withColumn("cluster_id", F.lit(0))]
    for sport in metrics["sports"]:
        sport_profiles = profiles.filter(F.col("sport") == sport)
        assignments.append(
            sport_profiles.withColumn(
                "cluster_id",
                _nearest_center_index(_fit_centers(sport_profiles, num_styles)),
            )
        )
    return union_all(assignments)


def compute_style_centers(assignments: DataFrame) -> DataFrame:
    """Return the mean profile and size of each cluster."""
    means = (F.avg(name).alias(name) for name in PROFILE_COLUMNS)
    return assignments.groupBy("sport", "cluster_id").agg(
        *means, F.count("*").alias("team_seasons")
    )
