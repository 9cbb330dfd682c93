"""Join helper: a broadcast hint for sides that can't grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (a capped panel, K classes).

    Other sides carry no hint: the planner and adaptive execution choose by
    their measured size.
    """
    return F.broadcast(df)
