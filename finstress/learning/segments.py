"""Cluster users into behavioural segments for comparison with their assigned cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast

from finstress.functions.formulas import with_columns, named
from finstress.rules import COHORTS, COMPONENTS

MAX_ITERATIONS = 1000

_MEANS = {name: f"avg({name})" for name in COMPONENTS}


def build_behavior_features(scores: DataFrame) -> DataFrame:
    """Average each of the seven score components per user."""
    return scores.groupBy("user_id", "cohort").agg(
        *named(**{name: f"avg(score_{name})" for name in COMPONENTS})
    )


def assign_segments(
    points: DataFrame, segments: int = len(COHORTS), seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column using k-means clustering. ``points`` is scanned several times."""
    if points.isEmpty():
        return with_columns(points, segment="0")
    vectors = points.select(array_to_vector(array(*COMPONENTS)).alias("features"))
    model = KMeans(
        k=segments, seed=seed, initSteps=3, maxIter=MAX_ITERATIONS, tol=1e-3
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the segments did not settle in {MAX_ITERATIONS} iterations"
        )
    centroids = model.clusterCenters()
    distances = ", ".join(
        _squared_distance([f"{value!r}D" for value in centroid.tolist()])
        for centroid in centroids
    )
    df = with_columns(points, _distances=f"array({distances})")
    return with_columns(
        df, segment="int(array_position(_distances, array_min(_distances)) - 1)"
    ).drop("_distances")


def segment_centres(members: DataFrame) -> DataFrame:
    """Return the size and centroid of each segment."""
    return members.groupBy("segment").agg(*named(members="count(*)", **_MEANS))


def compute_centroid_distances(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each user's segment and distance to its centroid. The broadcast table has one row per segment."""
    centroid_cols = {f"centre_{name}": name for name in COMPONENTS}
    return members.join(
        broadcast(centroids.select("segment", *named(**centroid_cols))), "segment"
    ).select(
        "user_id",
        "cohort",
        "segment",
        *named(centre_distance=f"sqrt({_squared_distance(list(centroid_cols))})"),
    )


def _squared_distance(centroid: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - ({coordinate}), 2)"
        for name, coordinate in zip(COMPONENTS, centroid)
    )
