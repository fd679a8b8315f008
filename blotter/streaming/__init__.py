"""Streaming jobs over export files that keep arriving."""

from blotter.streaming.jobs import (
    busiest_months_streaming,
    export_stream,
    ingest_exports,
    latest_groups,
    run_until_caught_up,
    station_distance_streaming,
    street_day_part_streaming,
)

__all__ = [
    "busiest_months_streaming",
    "export_stream",
    "ingest_exports",
    "latest_groups",
    "run_until_caught_up",
    "station_distance_streaming",
    "street_day_part_streaming",
]
