"""Joins against small tables, broadcast only after their rows have been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, derived: bool = True, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else left to a shuffled join.

    A derived frame is checkpointed first, so that counting it does not compute it
    twice. Pass ``derived=False`` for a stored table, whose footers hold the count.
    """
    if derived:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df
