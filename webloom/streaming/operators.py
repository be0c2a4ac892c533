"""Streaming forms of the swipe, throttle and panel-episode operators.

Each takes a streaming DataFrame of events (with ``event_id``, ``ts`` and
``received_at``), puts a watermark on ``received_at`` and returns the stream
of results, ready for ``writeStream`` in append mode. With no late rows, the
output equals the batch operator in :mod:`webloom.operators.events` (for
episodes: its closed episodes). Rows arriving more than an hour after their
``ts`` are left out.

The watermark moves with the rows that pass the operator's filters on columns
other than ``received_at``, since Spark applies such filters first; to close
a finite stream, append a row on a spare key that passes them, with a
far-future ``received_at`` and ``ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.operators.events import HOLD_US, hold_micros, swipe_hit
from webloom.streaming.folds import EpisodeFold, SwipeFold, ThrottleFold, apply_fold, on_time

WATERMARK = "10 minutes"


def stream_swipes(
    touches: DataFrame,
    key: str = "view_id",
    side: str = "left",
    watermark: str = WATERMARK,
    boundary: float = 20,
    delta: float = 50,
) -> DataFrame:
    """Swipes to ``side`` from a stream of ``touchstart``/``touchmove`` rows with a ``touch`` struct."""
    swipe_hit(side, F.lit(0.0), F.lit(0.0))
    rows = on_time(touches.withWatermark("received_at", watermark))
    rows = rows.where(F.col("event_type").isin("touchstart", "touchmove"))
    rows = rows.select(key, "event_id", "ts", "received_at", "event_type", "touch.x", "touch.y")
    return apply_fold(rows, SwipeFold(side, boundary, delta, key=key))


def stream_throttle(
    events: DataFrame, key: str = "view_id", hold: int | dt.timedelta = HOLD_US, watermark: str = WATERMARK
) -> DataFrame:
    """Events kept by a hold per key that runs from the last kept event."""
    rows = on_time(events.withWatermark("received_at", watermark))
    return apply_fold(rows.select(key, "event_id", "ts", "received_at"), ThrottleFold(hold_micros(hold), key=key))


def stream_visibility_episodes(
    actions: DataFrame, key: str = "view_id", action: Column | None = None, watermark: str = WATERMARK
) -> DataFrame:
    """Episodes from show, hide and toggle events, each emitted when it closes.

    ``action`` (default: the ``action`` column) gives ``'show'``, ``'hide'``,
    ``'toggle'`` or null per row.
    """
    act = F.col("action") if action is None else action
    rows = on_time(actions.withWatermark("received_at", watermark)).withColumn("act", act)
    rows = rows.where(F.col("act").isin("show", "hide", "toggle"))
    return apply_fold(rows.select(key, "event_id", "ts", "received_at", "act"), EpisodeFold(key=key))
