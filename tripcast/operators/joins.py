"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The dimension-like sides broadcast here (zones, hourly weather, per-hour
# aggregates) grow with the calendar or the zone list, never with trip volume;
# the check keeps that promise honest if an input is not what it should be.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner falls back to a
    shuffled join (with adaptive execution still free to re-plan at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
