"""Cutting the comparisons within a bucket of any size into tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

TILE_KEY = ["bucket", "low", "high"]


def replicate_to_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Repeat each of ``members`` (``bucket``, ``id``, ``family``, ``weight``) for every tile that needs it.

    A bucket is cut into blocks that weigh about ``capacity``, and a tile is a pair of them, ``low`` and ``high``.
    ``block`` tells which one a member is in. Members with the same ``family``, which may be null, are known to belong
    together. A bucket's largest family gets blocks of its own that meet only those of the rest, so a huge group of
    copies costs work in proportion to its size. Any other two members of a bucket meet in exactly one tile.
    Further columns go along with their member.
    """
    families = members.groupBy("bucket", "family").agg(F.sum("weight").alias("weight"))
    largest = F.max(when(col("family").isNotNull(), struct("weight", "family")))
    core_weight = coalesce(largest["weight"], lit(0))
    layouts = families.groupBy("bucket").agg(
        largest["family"].alias("core"),
        ceil(core_weight / capacity).alias("core_blocks"),
        ceil((F.sum("weight") - core_weight) / capacity).alias("rest_blocks"),
    )
    # Stored, the layouts have a known size, and the members need no shuffle to meet few of them.
    layouts = materialize(layouts.filter(col("rest_blocks") > 0))

    core = col("core_blocks")
    rest = col("rest_blocks")
    spread = xxhash64("id")
    in_core = coalesce(col("family") == col("core"), lit(False))
    return (
        skew_safe_join(members, layouts, ["bucket"])
        .withColumn(
            "block",
            when(in_core, rest + pmod(spread, core)).otherwise(pmod(spread, rest)),
        )
        .withColumn(
            "other",
            explode(sequence(lit(0), when(in_core, rest).otherwise(rest + core) - 1)),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*TILE_KEY, "block", *members.drop("bucket", "weight").columns)
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a tile's two blocks. On the diagonal they are the same array."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    return left, left if low == high else np.flatnonzero(block == high)
