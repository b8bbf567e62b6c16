"""Cluster centers with similar spend profiles to find candidates for a shared rule set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    lit,
    struct,
    when,
)

from apportion.functions.choosing import argmax
from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

# Fractions are stored as fixed-point integers (millionths). Integer sums are order-independent, so identical
# profiles are always assigned to the same segment.
SCALE = 1_000_000


def center_spend_segments(entries: DataFrame, segments: int = 8) -> DataFrame:
    """Assign a zero-based ``segment`` to each center that has entries, based on its category distribution.

    Runs k-means on the fraction of a center's entries in each category. Segments are seeded from the most common
    top categories, and iteration stops when no assignment changes. Convergence is guaranteed because a center only
    moves to a closer centroid or, on a tie, to a lower segment. Profiles and centroids both stay in DataFrames with
    one row per category, so there is no limit on the number of centers or categories.
    """
    counts = entries.groupBy("center_id", "category").count()
    centers = counts.groupBy("center_id").agg(
        F.sum("count").alias("entry_count"),
        argmax("category", by="count").alias("leader"),
    )
    share = _round_to_long(col("count") / col("entry_count") * SCALE)
    profiles = materialize(
        skew_safe_join(counts, centers, ["center_id"]).withColumn("share", share)
    )

    # Each of the most common top categories seeds a segment; all other centers start in segment 0.
    top_categories = profiles.filter(col("category") == col("leader"))
    seeds = (
        top_categories.groupBy("leader")
        .count()
        .orderBy(desc("count"), "leader")
        .take(segments - 1)
    )
    initial_segment = array_position(
        lit([row.leader for row in seeds]).cast("array<string>"), col("leader")
    )
    assignments = top_categories.select(
        "center_id", "entry_count", initial_segment.cast("int").alias("segment")
    )
    converged = not seeds
    while not converged:
        previous = assignments
        assignments = materialize(_assign_to_nearest_centroid(profiles, assignments))
        converged = assignments.join(
            previous, ["center_id", "segment"], "left_anti"
        ).isEmpty()
    return assignments


def _assign_to_nearest_centroid(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    segment_sizes = dict(assignments.groupBy("segment").count().collect())

    def mean_share(segment: int) -> Column:
        segment_share = when(col("segment") == segment, col("share")).otherwise(0)
        return _round_to_long(F.sum(segment_share) / segment_sizes[segment]).alias(
            f"mean_{segment}"
        )

    members = profiles.join(assignments.select("center_id", "segment"), "center_id")
    centroids = materialize(
        members.groupBy("category").agg(*map(mean_share, segment_sizes))
    )
    squared_norms = centroids.agg(
        *(expr(f"sum(mean_{segment} * mean_{segment})") for segment in segment_sizes)
    ).first()

    def score_segment(segment: int, squared_norm: int) -> Column:
        """Return (squared distance, segment), omitting the profile's squared norm, which is constant across segments."""
        distance = squared_norm - 2 * F.sum(col("share") * col(f"mean_{segment}"))
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    nearest = array_min(array(*map(score_segment, segment_sizes, squared_norms)))[
        "segment"
    ].alias("segment")
    return (
        skew_safe_join(profiles, centroids, ["category"])
        .groupBy("center_id", "entry_count")
        .agg(nearest)
    )


def _round_to_long(value: Column) -> Column:
    return F.round(value).cast("long")
