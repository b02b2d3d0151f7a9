"""Cluster horses into running styles by their early and late positions in the field."""

from collections.abc import Sequence
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.racing import positions
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import starts, with_race_totals
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

NUM_STYLES = 4
MIN_STARTS = 2
# Grid cells per unit of log(1 + relative position). Positions have at most two digits, so there are under 350,000 cells.
GRID_RESOLUTION = 128
MAX_PASSES = 10_000
_AXES = ("mean_early", "mean_late")
Point = Sequence[float]


def compute_mean_positions(result_rows: DataFrame) -> DataFrame:
    """Average each horse's first and last running positions, as fractions of the field size."""
    # Decimal sums are exact, so the means do not depend on row order.
    mean_exprs = {
        f"mean_{stage}": f"double(sum(CAST(element_at(positions, {index}) / field AS DECIMAL(20, 16)))) / count(*)"
        for stage, index in {"early": 1, "late": -1}.items()
    }
    starters = starts(result_rows).select(
        "race_id", "horse_id", "place", positions().alias("positions")
    )
    return (
        with_race_totals(starters, field="count(*)")
        .dropna(subset=["horse_id", "place", "positions"])
        .groupBy("horse_id")
        .agg(*alias_columns(starts="int(count(*))", **mean_exprs))
        .where(F.col("starts") >= MIN_STARTS)
    )


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm until the assignments stop changing, starting from equal-weight bins of the sorted points.

    Raises:
        RuntimeError: If it does not converge within ``MAX_PASSES`` iterations.
    """
    labels = (np.cumsum(weights) - weights) * num_clusters // weights.sum()
    for _ in range(MAX_PASSES):
        labels = np.unique(labels, return_inverse=True)[1]
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        centroids = weighted_sums / np.bincount(labels, weights)[:, None]
        previous_labels, labels = labels, ((points[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if (labels == previous_labels).all():
            return centroids
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")


def _centroid_columns() -> list[Column]:
    return [
        F.expr(f"double(sum(CAST({axis} AS DECIMAL(20, 16)))) / count(*)")
        for axis in _AXES
    ]


def _init_centroids(horses: DataFrame) -> list[Point]:
    """Run k-means on the cell means of a fine grid, weighted by horse count, to avoid most passes over the full data."""
    grid_keys = (F.floor(F.log1p(axis) * GRID_RESOLUTION) for axis in _AXES)
    cells = horses.groupBy(*grid_keys).agg(*_centroid_columns(), F.count("*"))
    early, late, weights = map(np.asarray, cells.toArrow().columns[len(_AXES) :])
    if not len(order := np.lexsort([late, early])):
        return []
    return (
        weighted_k_means(
            np.column_stack([early, late])[order], weights[order], NUM_STYLES
        )
        .round(9)
        .tolist()
    )


def _fit_centroids(horses: DataFrame) -> list[Point]:
    """Run Lloyd's algorithm over all horses until the centroids stop changing.

    Raises:
        RuntimeError: If it does not converge within ``MAX_PASSES`` iterations.
    """
    centroids = _init_centroids(horses)
    for _ in range(MAX_PASSES):
        cluster_means = sorted(
            horses.groupBy(nearest_centroid_index(centroids).alias("at"))
            .agg(*_centroid_columns())
            .collect()
        )
        previous_centroids = centroids
        centroids = [np.round(point, 9).tolist() for _, *point in cluster_means]
        if centroids == previous_centroids:
            return centroids
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")


def _centroid_distances(centroids: Sequence[Point]) -> Column:
    distances = (
        F.hypot(F.col("mean_early") - early, F.col("mean_late") - late)
        for early, late in centroids
    )
    return F.array(*distances).cast("array<double>")


def nearest_centroid_index(centroids: Sequence[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to a horse's mean running positions."""
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _sort_centroids_by_early_position(
    horses: DataFrame, centroids: list[Point]
) -> list[Point]:
    """Sort the centroids by the mean early position of their horses.

    If k-means left a cluster empty, it is reseeded with the horse furthest from its nearest centroid.
    """
    cluster_aggs = alias_columns(
        early="avg(mean_early)",
        furthest=F.max(
            F.struct(
                F.array_min(_centroid_distances(centroids)),
                F.array("mean_early", "mean_late"),
            )
        ),
    )
    clusters = (
        horses.groupBy(nearest_centroid_index(centroids).alias("at"))
        .agg(*cluster_aggs)
        .collect()
    )
    sorted_centroids = [
        centroids[cluster.at]
        for cluster in sorted(clusters, key=attrgetter("early", "at"))
    ]
    max_distance, furthest_point = max(
        (cluster.furthest for cluster in clusters), default=(0, None)
    )
    return (
        _sort_centroids_by_early_position(horses, [*sorted_centroids, furthest_point])
        if max_distance and len(sorted_centroids) < NUM_STYLES
        else sorted_centroids
    )


def assign_running_styles(horses: DataFrame, saved_centroids: DataFrame) -> DataFrame:
    """Add ``style_no`` to the output of :func:`compute_mean_positions`, using the centroids saved by a clustering run."""
    centroids = [
        row.centre
        for row in sorted(saved_centroids.select("style_no", "centre").collect())
    ]
    return horses.withColumn("style_no", nearest_centroid_index(centroids) + 1)


def running_style_clusters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster horses into four running styles, numbered from front-runners to closers."""
    horses = materialize(
        compute_mean_positions(read_table(spark, data_dir, "result_rows"))
    )
    sorted_centroids = _sort_centroids_by_early_position(horses, _fit_centroids(horses))
    centroids_df = (
        spark.range(1)
        .select(F.posexplode(F.lit(sorted_centroids).cast("array<array<double>>")))
        .selectExpr("pos + 1 AS style_no", "col AS centre")
    )
    return assign_running_styles(
        horses,
        write_table(centroids_df, f"{resolve_output_folder(spark, output)}/centres"),
    )
