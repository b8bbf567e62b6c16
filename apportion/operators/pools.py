"""Group cost centers into pools that share no cohorts and can be closed and audited independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from apportion.operators.graph import connected_components, with_component
from apportion.operators.joins import skew_safe_join


def allocation_pools(centers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each center's pool: its connected component in the graph of centers and cohorts linked by rules.

    Effective dates are ignored. ``pool_id`` is the pool's lowest center id. Each cohort's centers are linked
    to its lowest center id (the anchor), so the number of edges never exceeds the number of rules.
    """
    anchors = rules.groupBy("cohort_id").agg(F.min("center_id").alias("anchor"))
    edges = (
        skew_safe_join(rules, anchors, ["cohort_id"])
        .select("center_id", "anchor")
        .toDF("a", "b")
    )
    cohort_counts = anchors.groupBy(col("anchor").alias("center_id")).agg(
        count("*").alias("anchored")
    )

    members = with_component(
        centers.select(col("id").alias("center_id")),
        "center_id",
        connected_components(edges),
    )
    pools = (
        members.join(cohort_counts, "center_id", "left")
        .groupBy("component")
        .agg(
            F.min("center_id").alias("pool_id"),
            count("*").alias("center_count"),
            coalesce(F.sum("anchored"), lit(0)).alias("cohort_count"),
        )
    )
    return skew_safe_join(members, pools, ["component"]).drop("component")
