"""Engagement segmentation: k-means clustering on each manager's team size, entry volume and recent activity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.models.managers import is_recent, sum_team_sizes_by_manager
from tallyboard.storage.files import create_literal_df
from tallyboard.storage.table import Table

ENGAGEMENT_FEATURES = ("team_size", "entry_count", "entries_30d")
NUM_SEGMENTS = 4

# k-means samples its initial centroids per partition, so reproducible results need deterministic partitioning.
POINTS_PER_PARTITION = 200_000
RANDOM_SEEDS = (1, 2, 3, 4, 5)

CENTROID_SCHEMA = (
    "segment int, managers bigint, mean_entry_count double, centre array<double>"
)


def engagement_measures(
    managers: DataFrame, team_sizes: DataFrame, team_entries: DataFrame, run_date: date
) -> DataFrame:
    """Compute each manager's `ENGAGEMENT_FEATURES`, as defined in the marts, in a single pass over the entries."""
    activity_df = team_entries.groupBy("manager_id").agg(
        F.expr("count(*) AS entry_count"),
        F.count_if(is_recent(F.lit(run_date))).alias("entries_30d"),
    )
    manager_team_sizes = managers.select("manager_id").join(
        sum_team_sizes_by_manager(team_sizes), "manager_id", "left"
    )
    return manager_team_sizes.join(activity_df, "manager_id", "left").fillna(0)


def segment_managers(
    managers: DataFrame, centroids_table: Table, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each manager's `segment`, numbered by ascending mean entry count, and write the centroids.

    Each feature is transformed with ln(1 + x) and standardised. Identical points are deduplicated and
    weighted by their count. `managers` is scanned several times, so materialize it first.
    """
    stats_exprs = (
        f"struct(avg(log1p({name})), stddev_pop(log1p({name}))) AS {name}"
        for name in ENGAGEMENT_FEATURES
    )
    stats = managers.selectExpr(
        f"count(DISTINCT {', '.join(ENGAGEMENT_FEATURES)}) AS points", *stats_exprs
    ).first()
    if stats.points < 2:
        return _assign_single_segment(managers, centroids_table)

    def scale_feature_sql(name: str) -> str:
        # Round because the last floating-point digits depend on the order in which partitions are summed.
        mean, stddev = (round(stat, 9) for stat in stats[name])
        return f"(log1p({name}) - {mean}D) / {stddev}D" if stddev else "0D"

    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(map(scale_feature_sql, ENGAGEMENT_FEATURES))})")
    )
    points_df = (
        managers.groupBy(*ENGAGEMENT_FEATURES)
        .agg(F.expr("count(*) AS weight"))
        .repartition(1 + stats.points // POINTS_PER_PARTITION, *ENGAGEMENT_FEATURES)
        .sortWithinPartitions(*ENGAGEMENT_FEATURES)
        .withColumn("features", feature_vector)
    )
    model = _fit_kmeans(points_df, num_segments, min(num_segments, stats.points))

    clusters = (
        model.transform(points_df)
        .groupBy("prediction")
        .agg(
            F.expr("sum(weight) AS managers"),
            F.expr("sum(entry_count * weight) / sum(weight) AS mean_entry_count"),
        )
        .collect()
    )
    clusters.sort(key=lambda row: (row.mean_entry_count, row.prediction))
    centroids = model.clusterCenters()
    centroid_rows = (
        row.asDict()
        | {"segment": segment, "centre": centroids[row.prediction].tolist()}
        for segment, row in enumerate(clusters)
    )
    centroids_table.replace(
        create_literal_df(managers.sparkSession, centroid_rows, CENTROID_SCHEMA)
    )

    cluster_order_sql = ", ".join(str(row.prediction) for row in clusters)
    predictions_df = model.transform(managers.withColumn("features", feature_vector))
    return predictions_df.selectExpr(
        *managers.columns,
        f"int(array_position(array({cluster_order_sql}), prediction) - 1) AS segment",
    )


def _assign_single_segment(managers: DataFrame, centroids_table: Table) -> DataFrame:
    """Assign all managers to segment 0, since k-means cannot be fitted to fewer than two distinct points."""
    segmented_df = managers.withColumn("segment", F.lit(0))
    summary_df = segmented_df.groupBy("segment").agg(
        F.expr("count(*) AS managers"), F.expr("avg(entry_count) AS mean_entry_count")
    )
    centroids_table.replace(
        summary_df.withColumn("centre", F.lit([0.0] * len(ENGAGEMENT_FEATURES)))
    )
    return segmented_df


def _fit_kmeans(
    points_df: DataFrame, num_segments: int, min_clusters: int
) -> KMeansModel:
    """Try each seed and return the first model with at least `min_clusters` non-empty clusters, or else the last."""
    for seed in RANDOM_SEEDS:
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="weight",
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        ).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) >= min_clusters:
            break
    return model
