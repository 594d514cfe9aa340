"""Cluster employees into work patterns by how their hours are distributed over the week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.functions.labels import DAY_NAMES
from dayloom.functions.money import HOURS_TYPE, total
from dayloom.plans.facts import current_entries
from dayloom.sources import materialize

# K-means can converge to a poor local optimum, so try up to this many seeds, stopping once the
# ratio of within-cluster to total sum of squares is at or below the threshold.
_MAX_INITIALIZATIONS = 5
_TIGHT_CLUSTER_RATIO = 0.1


def work_pattern_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_entries: int = 20
) -> DataFrame:
    """Cluster employees by the share of their hours worked on each day of the week.

    Those with fewer than `min_entries` positive-hour entries have too little data and are excluded.
    """
    entries = current_entries(spark, data_dir).filter("hours_worked > 0")
    shares = [
        F.expr(
            f"double(sum(if(day = {day_number}, hours_worked, 0))) / sum(hours_worked) AS {day_name}"
        )
        for day_number, day_name in enumerate(DAY_NAMES, start=1)
    ]
    profiles = (
        entries.withColumn("day", F.dayofweek("work_date"))
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("entries"),
            total("hours_worked", HOURS_TYPE).alias("total_hours"),
            *shares,
        )
        .filter(F.col("entries") >= min_entries)
    )
    return assign_clusters(
        materialize(profiles, "profiles"), DAY_NAMES, clusters
    ).selectExpr(
        "employee_id", "total_hours", "Saturday + Sunday AS weekend_share", "cluster_id"
    )


def assign_clusters(points: DataFrame, columns: list[str], clusters: int) -> DataFrame:
    """Add a zero-based `cluster_id` by k-means on `columns`. Identical points share a cluster."""
    variance_sql = " + ".join(f"var_pop(`{name}`)" for name in columns)
    total_sum_of_squares = points.selectExpr(f"count(*) * ({variance_sql})").first()[0]
    if not total_sum_of_squares:
        return points.withColumn("cluster_id", F.lit(0))

    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(points)
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        # The default block solver fails if there are fewer distinct points than clusters.
        models.append(KMeans(k=clusters, seed=seed, solver="row").fit(vectors))
        if (
            models[-1].summary.trainingCost
            <= _TIGHT_CLUSTER_RATIO * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    distances = F.array(
        *(
            _squared_distance(columns, centroid)
            for centroid in best_model.clusterCenters()
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return points.withColumn("cluster_id", nearest_cluster.cast("int"))


def _squared_distance(columns: list[str], centroid: Sequence[float]) -> Column:
    terms = [
        f"pow(`{name}` - {coord:.17e}, 2)"
        for name, coord in zip(columns, centroid, strict=True)
    ]
    return F.expr(" + ".join(terms))
