"""Equi-joins with a selectable physical strategy.

The strategy is a hint on the right side and never changes the rows:

* ``auto``           Catalyst and adaptive execution choose (the default);
* ``broadcast``      the right side is copied to every task (``BroadcastHashJoin``);
* ``merge``          both sides are shuffled and sorted (``SortMergeJoin``);
* ``shuffle_hash``   both sides are shuffled, the right one hashed (``ShuffledHashJoin``);
* ``nested_loop``    every pair is compared (``CartesianProduct``); its cost is
  the product of the input sizes, so it is for comparison runs only, and
  Spark honours it for inner joins only.

``sized_broadcast`` is how jobs broadcast in production: a side is broadcast
only after counting that it holds at most a given number of rows, and that
the bytes of those rows stay under a bound; otherwise the join stays a
shuffle join that adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

STRATEGY_HINTS: dict[str, str | None] = {
    "auto": None,
    "broadcast": "broadcast",
    "merge": "merge",
    "shuffle_hash": "shuffle_hash",
    "nested_loop": "shuffle_replicate_nl",
    "shuffle_replicate_nl": "shuffle_replicate_nl",
}

# Dimensions up to this many rows, and up to this many bytes of measured row
# size, are broadcast by ``sized_broadcast``.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def with_strategy(df: DataFrame, strategy: str) -> DataFrame:
    """Attach the join hint for ``strategy`` to ``df``."""
    if strategy not in STRATEGY_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {sorted(STRATEGY_HINTS)}")
    hint = STRATEGY_HINTS[strategy]
    return df if hint is None else df.hint(hint)


def sized_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    within: DataFrame | None = None,
) -> DataFrame:
    """``df`` marked for broadcast if it is proven small, else unchanged.

    One aggregate counts its rows and sums their size: the byte length of
    every text and binary value, and eight bytes for every other value.  The
    side is broadcast only when both are within bounds; a side over either
    bound joins by shuffle.

    ``within`` names a stored table of short values that has at least as many
    rows as ``df``.  Then only that table is counted, which Parquet answers
    from its footers, and ``df`` isn't computed for the check.
    """
    if within is not None:
        return F.broadcast(df) if within.count() <= max_rows else df
    n, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def row_bytes(df: DataFrame) -> Column:
    """The approximate in-memory size of a row of ``df``, in bytes."""
    terms = [F.lit(0)]
    for field in df.schema.fields:
        value = df[field.name]
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(F.coalesce(F.octet_length(value), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)))
        else:
            terms.append(F.lit(8))
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("bigint")


def join_tables(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    strategy: str = "auto",
    key_type: str | None = None,
) -> DataFrame:
    """Equi-join ``left`` and ``right``.

    ``on`` is a list of column names present on both sides (the key appears
    once in the result), or a mapping ``{left_column: right_column}``.
    ``key_type`` casts both keys first (``try_cast``), so ``"07"`` meets 7.
    """
    if strategy in ("nested_loop", "shuffle_replicate_nl") and how != "inner":
        raise ValueError("the nested-loop strategy is honoured for inner joins only")
    right = with_strategy(right, strategy)
    if isinstance(on, Mapping):
        pairs = list(on.items())
    else:
        pairs = [(c, c) for c in on]
        if key_type is None:
            return left.join(right, list(on), how)
    cond: Column | None = None
    for a, b in pairs:
        lk, rk = left[a], right[b]
        if key_type is not None:
            lk, rk = lk.try_cast(key_type), rk.try_cast(key_type)
        term = lk == rk
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    if not isinstance(on, Mapping):
        joined = joined.drop(*[right[c] for c in on])
    return joined


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    on_missing: str = "drop",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    message: str = "no dimension row for key",
) -> DataFrame:
    """Attach one row of a small table to each fact row.

    ``dim`` must already hold one row per key (see ``one_per_key``).  It is
    broadcast after its size is checked.  ``on_missing`` decides what happens
    to a fact without a dimension row: ``drop`` it, ``keep`` it with NULLs,
    or ``error``, which fails the job.
    """
    if on_missing not in ("drop", "keep", "error"):
        raise ValueError("on_missing must be 'drop', 'keep' or 'error'")
    small = sized_broadcast(dim, max_rows)
    how = "inner" if on_missing == "drop" else "left"
    joined = join_tables(facts, small, on, how=how)
    if on_missing == "error":
        right_key = small[next(iter(on.values()))]
        left_key = facts[next(iter(on.keys()))]
        joined = joined.where(
            F.when(
                right_key.isNull(),
                F.raise_error(F.concat(F.lit(f"{message}: "), F.coalesce(left_key.cast("string"), F.lit("NULL")))),
            ).otherwise(F.lit(True))
        )
    return joined


def since_join(facts: DataFrame, history: DataFrame, on: str, at: str, since: str) -> DataFrame:
    """Attach to each fact the latest ``history`` row of its ``on`` key that is not after it.

    ``history`` has at most one row per key and ``since``.  Each of them holds until the
    key's next one, so a fact meets one row at most; facts before the first are dropped.
    """
    until = F.lead(since).over(Window.partitionBy(on).orderBy(since))
    held = sized_broadcast(history.withColumn("_until", until))
    holds = (facts[on] == held[on]) & (facts[at] >= held[since]) & (held["_until"].isNull() | (facts[at] < held["_until"]))
    return facts.join(held, holds).drop(held[on], held[since], held["_until"])
