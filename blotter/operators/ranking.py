"""Numbering, per-group top-n and both-ends top-k.

Every ordering carries a tie-breaker, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[Column | str] | Column | str) -> list[Column | str]:
    if isinstance(cs, (str, Column)):
        return [cs]
    return list(cs)


def number_rows(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    name: str = "ranking",
) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in ``order_by`` order."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 3,
    name: str = "ranking",
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with their number.

    A literal ``n`` lets Catalyst insert a per-group limit
    (``WindowGroupLimit``) below the window, so each task keeps at most ``n``
    rows per group before the sort.
    """
    return number_rows(df, partition_by, order_by, name).where(F.col(name) <= F.lit(n))


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (a distributed top-k)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def bottom_k(df: DataFrame, by: str, tie_break: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the lowest ``by`` (ties by ``tie_break``); NULLs come last."""
    return top_k(df, [F.col(by).asc_nulls_last(), *[F.col(c).asc() for c in tie_break]], k)


def extremes(
    df: DataFrame,
    by: str,
    tie_break: Sequence[str],
    k: int = 3,
    end_name: str = "income_end",
    rank_name: str = "area_rank",
    labels: tuple[str, str] = ("highest", "lowest"),
) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``by``, tagged and numbered.

    Rows whose ``by`` is NULL are at neither end.  Ties are broken by
    ``tie_break`` ascending at both ends, and a row can appear at both ends
    when there are fewer than ``2k`` rows.  Each end is a top-k
    (``TakeOrderedAndProject``), so only ``k`` rows per task reach the final
    merge; the numbering then runs over ``k`` rows.
    """
    known = df.where(F.col(by).isNotNull())
    ties = [F.col(c).asc() for c in tie_break]
    high_order = [F.col(by).desc(), *ties]
    low_order = [F.col(by).asc(), *ties]
    high = top_k(known, high_order, k).withColumn(end_name, F.lit(labels[0]))
    low = top_k(known, low_order, k).withColumn(end_name, F.lit(labels[1]))
    high = high.withColumn(rank_name, F.row_number().over(Window.partitionBy(end_name).orderBy(*high_order)))
    low = low.withColumn(rank_name, F.row_number().over(Window.partitionBy(end_name).orderBy(*low_order)))
    return high.unionByName(low)


def extremes_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    by: str,
    tie_break: Sequence[str],
    k: int = 3,
    end_name: str = "income_end",
    rank_name: str = "area_rank",
    labels: tuple[str, str] = ("highest", "lowest"),
) -> DataFrame:
    """Keep the rows of the ``k`` highest and ``k`` lowest keys of each group.

    A key is the pair (``by``, ``tie_break``); several rows may share a key
    (say one row per ZIP code and descent) and all of them are kept, tagged
    with the end and the key's rank 1..k at that end.  A key can be at both
    ends, and then its rows appear twice.  Rows whose ``by`` is NULL are at
    neither end.

    Both rankings are ``dense_rank`` windows over the same sorted group, and
    the tags are exploded in the same pass, so the input is computed once.
    Each group of ``partition_by`` is sorted in one task: use it where a
    group is bounded (for instance by the size of a fixed dimension table);
    ``extremes`` is the top-k form for unbounded inputs.
    """
    known = df.where(F.col(by).isNotNull())
    ties = [F.col(c).asc() for c in tie_break]
    part = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    high = F.dense_rank().over(part.orderBy(F.col(by).desc(), *ties))
    low = F.dense_rank().over(part.orderBy(F.col(by).asc(), *ties))
    ranked = known.withColumns({"_high": high, "_low": low})
    tags = F.array(
        F.when(F.col("_high") <= k, F.struct(F.lit(labels[0]).alias("end"), F.col("_high").alias("rank"))),
        F.when(F.col("_low") <= k, F.struct(F.lit(labels[1]).alias("end"), F.col("_low").alias("rank"))),
    )
    kept = ranked.where((F.col("_high") <= k) | (F.col("_low") <= k))
    exploded = kept.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_tag"))
    return exploded.select(
        *[c for c in df.columns],
        F.col("_tag.end").alias(end_name),
        F.col("_tag.rank").cast("int").alias(rank_name),
    )
