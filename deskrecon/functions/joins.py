"""Helpers for small tables that several joins share: written once, and broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskrecon.session import checkpoint_dir


def written_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the session's shared checkpoint folder, so later uses only read it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it really has at most ``max_rows`` rows.

    The side is written once to the session's shared checkpoint folder and
    counted there, so no cached copy outlives the call. Within the bound it is marked for a
    broadcast hash join, so the large side of the join is not shuffled;
    beyond it the frame is returned unmarked and the planner falls back to a
    shuffled join.
    """
    df = written_once(df)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
