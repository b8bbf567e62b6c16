"""Deterministic helpers for selecting values and combining conditions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def argmax(value_col: str, by: str) -> Column:
    """Aggregate to the ``value_col`` of the row with the highest numeric ``by``, breaking ties by lowest value."""
    return F.min(struct(-col(by), col(value_col).alias("value")))["value"]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))
