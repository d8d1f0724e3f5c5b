"""K-means initialized from existing cluster assignments, which Spark ML does not support."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, posexplode, struct

Centroids = Mapping[int, Sequence[float]]


def _centroid_distances(vector_col: str, centroids: Centroids) -> Column:
    """Return an array of the vector's Euclidean ``distance`` to each ``segment`` centroid."""
    centroids_json = json.dumps(
        [
            {"segment": segment, "at": centroid}
            for segment, centroid in centroids.items()
        ]
    )
    squared_diffs = f"zip_with(`{vector_col}`, centre.at, (a, b) -> (a - b) * (a - b))"
    return expr(f"""transform(
            from_json('{centroids_json}', 'array<struct<segment: int, at: array<double>>>'),
            centre -> struct(
                sqrt(aggregate({squared_diffs}, 0D, (total, term) -> total + term)) AS distance,
                centre.segment AS segment
            )
        )""")


def _compute_centroids(points: DataFrame, vector_col: str) -> Centroids:
    """Collect the mean vector of each segment. The result is small regardless of row count."""
    coordinates = points.select("segment", posexplode(vector_col))
    means = coordinates.groupBy("segment", "pos").avg("col").collect()
    centroids: dict[int, list[float]] = {}
    for segment, _, mean in sorted(means):
        centroids.setdefault(segment, []).append(round(mean, 14))
    return centroids


def refine_segments(points: DataFrame, vector_col: str, num_segments: int) -> DataFrame:
    """Refine the ``segment`` column with Lloyd's algorithm and add each point's ``distance`` to
    its centroid. The final sum of squared distances never exceeds the initial one.

    Runs until the centroids converge. ``points`` is scanned on every iteration, so it should be
    materialized. An empty segment is reseeded with the point farthest from its nearest centroid.
    """
    assigned = points
    centroids = _compute_centroids(points, vector_col)
    history = []
    while centroids and centroids not in history:
        history.append(centroids)
        seeds = dict(centroids)
        if empty_segments := set(range(num_segments)) - set(centroids):
            distance_and_point = struct(
                array_min(_centroid_distances(vector_col, centroids))["distance"],
                vector_col,
            )
            distance, farthest_point = points.agg(F.max(distance_and_point)).first()[0]
            if distance > 1e-9:
                seeds[min(empty_segments)] = farthest_point
        assigned = points.withColumn(
            "segment", array_min(_centroid_distances(vector_col, seeds))["segment"]
        )
        centroids = _compute_centroids(assigned, vector_col)
    assigned_distance = F.filter(
        _centroid_distances(vector_col, centroids),
        lambda entry: entry["segment"] == col("segment"),
    )
    return assigned.withColumn("distance", assigned_distance[0]["distance"])
