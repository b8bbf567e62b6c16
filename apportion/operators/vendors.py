"""Vendor spend analysis. Vendor names are matched exactly, except when clustering spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    transform,
    when,
    xxhash64,
)

from apportion.functions.choosing import argmax
from apportion.functions.dates import month_index, month_start
from apportion.functions.money import coalesce_to_zero, total
from apportion.functions.text import normalize_name
from apportion.operators.graph import connected_components, with_component
from apportion.operators.identity import assign_ids
from apportion.operators.joins import skew_safe_join, with_cohort, with_entry
from apportion.operators.ordering import with_running_totals
from apportion.scratch import materialize

# 2^14 registers keep a sketch below 9 KB and its standard error below 1 percent.
HLL_LG_CONFIG_K = 14


def cohort_top_vendors(
    ledger: DataFrame, entries: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each cohort's ``top_n`` vendors by allocated total, breaking ties by vendor name.

    Spark applies the rank limit in every task before the shuffle, so even a cohort with many vendors
    sends only a few rows to its window partition.
    """
    rank_window = Window.partitionBy("cohort_id").orderBy(
        desc("allocated_total"), "vendor"
    )
    return (
        with_entry(ledger, entries, "vendor")
        .groupBy("cohort_id", "vendor")
        .agg(
            total("allocated_amount").alias("allocated_total"),
            count("*").alias("entry_count"),
        )
        .withColumn("vendor_rank", row_number().over(rank_window))
        .filter(col("vendor_rank") <= top_n)
        .select("cohort_id", "vendor_rank", "vendor", "allocated_total", "entry_count")
    )


def vendor_concentration(
    entries: DataFrame, tier_a_percent: int = 80, tier_b_percent: int = 95
) -> DataFrame:
    """Rank vendors by spend and assign ABC tiers by the cumulative spend share of higher-ranked vendors."""
    vendors = entries.groupBy("vendor").agg(total("amount_usd").alias("total_spend"))
    running_total_exprs = {
        "vendor_rank": lit(1),
        "cumulative_spend": col("total_spend"),
    }
    scaled_preceding_spend = (col("cumulative_spend") - col("total_spend")) * 100
    tier = (
        when(scaled_preceding_spend < col("all_spend") * tier_a_percent, "A")
        .when(scaled_preceding_spend < col("all_spend") * tier_b_percent, "B")
        .otherwise("C")
    )
    return (
        with_running_totals(
            vendors, [], [desc("total_spend"), "vendor"], running_total_exprs
        )
        .withColumn("all_spend", entries.agg(total("amount_usd")).scalar())
        .withColumn("cumulative_spend", coalesce_to_zero("cumulative_spend"))
        .select(
            "vendor",
            "vendor_rank",
            "total_spend",
            "cumulative_spend",
            tier.alias("tier"),
        )
    )


def recurring_charges(entries: DataFrame, min_months: int = 3) -> DataFrame:
    """Find charges with the same center, vendor and amount in at least ``min_months`` consecutive months."""
    charge_key = ["center_id", "vendor", "amount_usd"]
    streak_id = month_index("month") - row_number().over(
        Window.partitionBy(*charge_key).orderBy("month")
    )
    return (
        entries.filter(col("amount_usd") > 0)
        .groupBy(*charge_key, month_start("incurred_on").alias("month"))
        .count()
        .withColumn("run", streak_id)
        .groupBy(*charge_key, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").alias("month_count"),
            F.sum("count").alias("entry_count"),
            total(col("amount_usd") * col("count")).alias("total_spend"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def vendor_sketches(
    ledger: DataFrame, entries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the vendors for each program and month."""
    # Hash the vendor name because the sketch ignores empty strings.
    return (
        with_cohort(
            with_entry(ledger, entries, xxhash64("vendor").alias("vendor")),
            cohorts,
            "program_name",
        )
        .groupBy("program_name", "month")
        .agg(hll_sketch_agg("vendor", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_vendors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vendors per program and month, plus an all-time row per program with a null month."""
    all_time = sketches.groupBy("program_name").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_time, allowMissingColumns=True).select(
        "program_name", "month", hll_sketch_estimate("sketch").alias("vendor_estimate")
    )


def vendor_name_clusters(entries: DataFrame) -> DataFrame:
    """Map each vendor spelling to its cluster's canonical (most frequent) spelling and total spend.

    Two spellings are linked if their Levenshtein distance is at most 1 after normalizing case,
    whitespace and Unicode form. Each connected component is a cluster.
    """
    spellings = materialize(
        entries.groupBy("vendor")
        .agg(count("*").alias("entry_count"), F.sum("amount_usd").alias("spend"))
        .withColumn("form", normalize_name(col("vendor")))
    )
    normalized_names = materialize(
        assign_ids(spellings.select("form").distinct(), after=0)
    )
    components = with_component(
        normalized_names,
        "id",
        connected_components(_build_single_edit_edges(normalized_names)),
    )
    spellings = skew_safe_join(spellings, components, ["form"])
    clusters = spellings.groupBy("component").agg(
        argmax("vendor", by="entry_count").alias("canonical_vendor"),
        count("*").alias("spelling_count"),
        total("spend").alias("cluster_spend"),
    )
    return skew_safe_join(spellings, clusters, ["component"]).select(
        "vendor", "canonical_vendor", "spelling_count", "cluster_spend"
    )


def _build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without pairwise comparison.

    Names that match after deleting the character at the same position differ by a substitution; each is linked
    to the lowest id in its group. A name that matches another's deletion variant differs by an insertion.

    A name's digest is the XOR of the hashes of its (character, position) pairs. Deleting a character removes one term
    and shifts all later positions, so a running XOR gives the digests of all deletion variants in linear time.
    """
    seeds = {"high": 1, "low": 2}
    character = col("character")
    position = col("place")

    def hash_name(seed: int) -> Column:
        char_hashes = transform(
            "characters", lambda char, index: xxhash64(lit(seed), char, index)
        )
        return aggregate(
            char_hashes,
            lit(0).cast("long"),
            lambda acc, char_hash: acc.bitwiseXOR(char_hash),
        )

    def hash_deletion_variant(hash_column: str) -> Column:
        char_hash, shifted_hash = (
            xxhash64(lit(seeds[hash_column]), character, index)
            for index in (position, position - 1)
        )
        suffix_window = (
            Window.partitionBy("a")
            .orderBy(position.desc())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            col(hash_column)
            .bitwiseXOR(bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(suffix_window))
            .bitwiseXOR(shifted_hash)
        )

    names = normalized_names.select(
        col("id").alias("a"),
        regexp_extract_all("form", lit("(?s)."), 0).alias("characters"),
    )
    names = names.withColumns(
        {hash_column: hash_name(seed) for hash_column, seed in seeds.items()}
    )
    variants = names.repartition("a").select(
        "a", *seeds, posexplode("characters").alias("place", "character")
    )
    variants = materialize(
        variants.select(
            "a",
            position,
            *(
                hash_deletion_variant(hash_column).alias(hash_column)
                for hash_column in seeds
            ),
        )
    )
    variant_groups = variants.groupBy(*seeds, "place").agg(
        F.min("a").alias("b"), count("*").alias("forms")
    )
    substitution_edges = skew_safe_join(
        variants, variant_groups.filter(col("forms") > 1), [*seeds, "place"]
    )
    insertion_edges = skew_safe_join(
        variants, names.select(col("a").alias("b"), *seeds), list(seeds)
    )
    return substitution_edges.select("a", "b").union(insertion_edges.select("a", "b"))
