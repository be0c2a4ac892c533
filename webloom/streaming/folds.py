"""Per-key sequential rules over a live event stream, with exactly the batch results.

Each rule is a small fold (:class:`Fold`): a state carried from event to
event and the rows it emits. :func:`apply_fold` runs it with
``applyInPandasWithState`` over rows grouped by key:

- The watermark is on ``received_at``. A row is on time when it arrives at
  most an hour after its ``ts`` (:data:`LATE_US`), so once the watermark is past
  ``t + 1 h`` no on-time row with ``ts <= t`` can still arrive. Rows are
  buffered per key until then and folded in ``(ts, event_id)`` order, which
  makes the output the same as the batch rule on the on-time rows.
- A repeated ``event_id`` still in the buffer is dropped; a copy of a row that
  was already folded arrives behind the watermark and is dropped too.
- An event-time timeout wakes a key when its oldest buffered row becomes
  final, so rows are folded even if the key gets no new data.

Only the state of a key's last hour or so is kept: the buffer, plus the fold's
own carried value. Once neither matters to later rows, the key's state is removed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

LATE_US = 3_600_000_000  # an event arriving more than an hour after its ts is late

STATE = T.StructType([T.StructField("buffer", T.StringType()), T.StructField("carry", T.StringType())])


class Fold:
    """A sequential rule: ``start()`` gives the initial carry, ``step`` folds one row."""

    key: list[str]
    columns: list[str]  # columns of each buffered row besides event_id, ts_us and received_us
    output: T.StructType  # times as microseconds; the fields named in ``times`` become timestamps
    times: tuple[str, ...] = ()

    def start(self):
        return None

    def step(self, key: tuple, carry, row: dict) -> tuple[object, list[tuple]]:
        raise NotImplementedError

    def needed_until(self, carry) -> int | None:
        """Time in microseconds from which rows no longer depend on ``carry``; None if they always may."""
        return 0 if carry == self.start() else None


def _make_func(fold: Fold) -> Callable:
    cols = fold.columns
    names = [f.name for f in fold.output.fields]

    def func(key, pdfs: Iterator[pd.DataFrame], state):
        buffer, carry = [], fold.start()
        if state.exists:
            raw_buffer, raw_carry = state.get
            buffer, carry = json.loads(raw_buffer), json.loads(raw_carry)
        wm_us = state.getCurrentWatermarkMs() * 1000
        if not state.hasTimedOut:
            seen = {r["event_id"] for r in buffer}
            for pdf in pdfs:
                pdf = pdf.astype(object).where(pdf.notna(), None)
                for row in pdf.to_dict("records"):
                    if row["event_id"] in seen or (wm_us > 0 and row["received_us"] < wm_us):
                        continue
                    seen.add(row["event_id"])
                    del row["received_us"], row["received_at"]
                    for k in fold.key:
                        row.pop(k, None)
                    buffer.append(row)
        cutoff = wm_us - LATE_US
        ready = sorted((r for r in buffer if r["ts_us"] < cutoff), key=lambda r: (r["ts_us"], r["event_id"]))
        rest = [r for r in buffer if r["ts_us"] >= cutoff]
        out = []
        for row in ready:
            carry, emitted = fold.step(key, carry, row)
            out.extend(emitted)
        needed = fold.needed_until(carry)
        if not rest and needed is not None and needed <= cutoff:
            if state.exists:
                state.remove()
        else:
            state.update((json.dumps(rest), json.dumps(carry)))
            wake = [r["ts_us"] for r in rest] or ([needed] if needed is not None else [])
            if wake:
                state.setTimeoutTimestamp(max((min(wake) + LATE_US) // 1000 + 1, wm_us // 1000 + 1))
        yield pd.DataFrame(out, columns=names)

    return func


def on_time(df: DataFrame) -> DataFrame:
    """Rows with an event time that arrived at most an hour after it."""
    lag = F.unix_micros("received_at") - F.unix_micros("ts")
    return df.where(F.col("ts").isNotNull() & (lag <= LATE_US))


def apply_fold(rows: DataFrame, fold: Fold) -> DataFrame:
    """Run ``fold`` per key over a stream that has a watermark on ``received_at``.

    ``rows`` needs the key columns, ``event_id``, ``ts``, ``received_at`` and
    the fold's columns, and should hold on-time rows only. Times cross into
    Python as microseconds and come back as timestamps.
    """
    rows = rows.select(
        *fold.key,
        "event_id",
        F.unix_micros("ts").alias("ts_us"),
        F.unix_micros("received_at").alias("received_us"),
        "received_at",  # the watermark column must reach the stateful operator
        *fold.columns,
    )
    out = rows.groupBy(*fold.key).applyInPandasWithState(
        _make_func(fold), fold.output, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    times = {name: F.timestamp_micros(F.col(name)).alias(name) for name in fold.times}
    return out.select(*[times.get(f.name, F.col(f.name)) for f in fold.output.fields])


def _keyed(key: str, fields: list[T.StructField]) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType()), *fields])


class SwipeFold(Fold):
    """Left (or other) swipes from the latest touch start; see :func:`webloom.operators.events.detect_swipes`."""

    key = ["view_id"]
    columns = ["event_type", "x", "y"]
    output = _keyed(
        "view_id",
        [
            T.StructField("start_event_id", T.LongType()),
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.LongType()),
            T.StructField("side", T.StringType()),
            T.StructField("dx", T.DoubleType()),
            T.StructField("dy", T.DoubleType()),
        ],
    )
    times = ("ts",)

    def __init__(self, side: str = "left", boundary: float = 20, delta: float = 50, key: str = "view_id"):
        self.side, self.boundary, self.delta = side, boundary, delta
        self.key = [key]
        self.output = _keyed(key, list(SwipeFold.output.fields[1:]))

    def hit(self, dx: float, dy: float) -> bool:
        b, d = self.boundary, self.delta
        return {
            "left": abs(dy) < b and dx > d,
            "right": abs(dy) < b and dx < -d,
            "top": abs(dx) < b and dy > d,
            "bottom": abs(dx) < b and dy < -d,
        }[self.side]

    def step(self, key, carry, row):
        x, y = row["x"], row["y"]
        if row["event_type"] == "touchstart":
            return ([row["event_id"], x, y] if x is not None and y is not None else None), []
        if carry is not None and x is not None and y is not None:
            dx, dy = carry[1] - x, carry[2] - y
            if self.hit(dx, dy):
                return None, [(key[0], carry[0], row["event_id"], row["ts_us"], self.side, dx, dy)]
        return carry, []


class ThrottleFold(Fold):
    """Keep an event, then drop the key's events until ``hold_us`` has passed since the last kept one."""

    key = ["view_id"]
    columns: list[str] = []
    output = T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("view_id", T.LongType()),
            T.StructField("ts", T.LongType()),
        ]
    )
    times = ("ts",)

    def __init__(self, hold_us: int = 600_000, key: str = "view_id"):
        self.hold_us = hold_us
        self.key = [key]
        fields = list(ThrottleFold.output.fields)
        self.output = T.StructType([fields[0], T.StructField(key, T.LongType()), fields[2]])

    def step(self, key, carry, row):
        if carry is None or row["ts_us"] - carry >= self.hold_us:
            return row["ts_us"], [(row["event_id"], key[0], row["ts_us"])]
        return carry, []

    def needed_until(self, carry):
        return 0 if carry is None else carry + self.hold_us


class EpisodeFold(Fold):
    """Open-to-close episodes from ``act`` (``show``, ``hide`` or ``toggle``); emitted when they close."""

    key = ["view_id"]
    columns = ["act"]
    output = T.StructType(
        [
            T.StructField("view_id", T.LongType()),
            T.StructField("open_event_id", T.LongType()),
            T.StructField("opened_at", T.LongType()),
            T.StructField("close_event_id", T.LongType()),
            T.StructField("closed_at", T.LongType()),
            T.StructField("duration_us", T.LongType()),
        ]
    )
    times = ("opened_at", "closed_at")

    def __init__(self, key: str = "view_id"):
        self.key = [key]
        self.output = _keyed(key, list(EpisodeFold.output.fields[1:]))

    def step(self, key, carry, row):
        act = row["act"]
        if carry is None:
            return ([row["event_id"], row["ts_us"]] if act in ("toggle", "show") else None), []
        if act in ("toggle", "hide"):
            open_id, opened = carry
            out = (key[0], open_id, opened, row["event_id"], row["ts_us"], row["ts_us"] - opened)
            return None, [out]
        return carry, []
