"""Relational building blocks: joins, grouping, ranking and nearest neighbour."""

from blotter.operators.aggregates import count_by, mean_and_count, one_per_key
from blotter.operators.components import components
from blotter.operators.itemsets import frequent_sets
from blotter.operators.joins import (
    STRATEGY_HINTS,
    join_tables,
    lookup,
    row_bytes,
    since_join,
    sized_broadcast,
    with_strategy,
)
from blotter.operators.nearest import nearest_neighbour
from blotter.operators.outlines import with_outlines
from blotter.operators.ranking import (
    bottom_k,
    extremes,
    extremes_per_group,
    number_rows,
    top_k,
    top_n_per_group,
)

__all__ = [
    "STRATEGY_HINTS",
    "bottom_k",
    "components",
    "count_by",
    "extremes",
    "extremes_per_group",
    "frequent_sets",
    "join_tables",
    "lookup",
    "mean_and_count",
    "nearest_neighbour",
    "number_rows",
    "one_per_key",
    "row_bytes",
    "since_join",
    "sized_broadcast",
    "top_k",
    "top_n_per_group",
    "with_outlines",
    "with_strategy",
]
