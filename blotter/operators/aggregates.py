"""Grouping helpers.

All of them plan as partial aggregation before the shuffle and final
aggregation after it, so a key holding a third of the rows costs one
pre-aggregated row per map task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str, name: str = "incident_count") -> DataFrame:
    """Rows per key (plain columns or computed, aliased expressions)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_and_count(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    mean_name: str = "avg_value",
    count_name: str = "row_count",
) -> DataFrame:
    """Mean of ``value`` and the row count per group, in one pass."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_by: str | None = None,
    pick: str = "min",
) -> DataFrame:
    """Reduce a table to one row per key.

    Without ``order_by`` each value column is reduced on its own by ``pick``
    (``min`` or ``max``), which skips NULLs, so a key whose values are all NULL
    keeps NULL.  With ``order_by`` the whole row with the smallest (``min``)
    or largest (``max``) ``order_by`` value is kept.
    """
    if order_by is None:
        agg = F.min if pick == "min" else F.max
        return df.groupBy(*keys).agg(*[agg(v).alias(v) for v in values])
    by = F.min_by if pick == "min" else F.max_by
    packed = F.struct(*[F.col(v) for v in values])
    reduced = df.groupBy(*keys).agg(by(packed, F.col(order_by)).alias("_kept"))
    return reduced.select(*keys, *[F.col(f"_kept.{v}").alias(v) for v in values])
