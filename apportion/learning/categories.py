"""Predict an expense's category from its vendor, description and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    xxhash64,
)

from apportion.functions.choosing import argmax
from apportion.operators.joins import skew_safe_join
from apportion.session import estimate_partition_count

WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"

# Approximate number of features per entry. Only used to estimate the partition count.
TYPICAL_FEATURE_COUNT = 10


def fit_category_votes(train_df: DataFrame) -> DataFrame:
    """Return the most frequent category (``vote``) and its ``weight`` for each feature (``clue``).

    Features are the vendor, the tokens in the vendor and description, and the amount's order of
    magnitude. The weight grows as a feature's precision approaches 1, so one highly predictive token
    outweighs many common ones. Adding 1 to the denominator smooths precision and downweights rare features.
    """
    feature_stats_df = (
        _explode_features(train_df)
        .groupBy("clue", "category")
        .count()
        .groupBy("clue")
        .agg(
            argmax("category", by="count").alias("vote"),
            (F.max("count") / (F.sum("count") + 1)).alias("precision"),
        )
    )
    # Integer sums are order-independent, so near ties resolve deterministically.
    weight = F.round(-log1p(-col("precision")) * col("precision") * 1e6).cast("long")
    return feature_stats_df.select("clue", "vote", weight.alias("weight"))


def predict_category(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit on ``train_df`` and return the stored ``category`` and ``predicted_category`` for each entry in ``df``.

    A mismatch may indicate a miscategorized entry. Entries with no known features get the most frequent category.

    Common tokens skew the join key, so a shuffle hash join avoids sorting or grouping the features by that key.
    Repartitioning by entry then colocates each entry's features and bounds the task size for summing the votes.
    """
    features_df = _explode_features(df).select(
        col("id").alias("cost_entry_id"), "category", "clue"
    )
    fallback_category = (
        train_df.groupBy("category")
        .count()
        .agg(argmax("category", by="count"))
        .scalar()
    )
    return (
        skew_safe_join(
            features_df,
            fit_category_votes(train_df).hint("shuffle_hash"),
            ["clue"],
            "left",
        )
        .repartition(
            estimate_partition_count(
                df.sparkSession, TYPICAL_FEATURE_COUNT * df.count()
            ),
            "cost_entry_id",
        )
        .groupBy("cost_entry_id", "category", "vote")
        .agg(coalesce(F.sum("weight"), lit(-1)).alias("weight"))
        .groupBy("cost_entry_id", "category")
        .agg(argmax("vote", by="weight").alias("predicted_category"))
        .withColumn(
            "predicted_category", coalesce("predicted_category", fallback_category)
        )
    )


def _explode_features(entries_df: DataFrame) -> DataFrame:
    """Explode each entry into one row per distinct feature, hashed into ``clue`` to keep keys a fixed size."""
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "vendor", "description")), lit(WORD_PATTERN), 0
    )
    vendor = concat(lit("vendor:"), "vendor")
    magnitude = concat(lit("amount:"), floor(log2(col("amount_usd") + 1)))
    features = array_distinct(concat(array(vendor, magnitude), tokens))
    return entries_df.withColumn("clue", explode(features)).withColumn(
        "clue", xxhash64("clue")
    )
