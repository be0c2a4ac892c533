"""The hold after an accepted event, worked out for many short runs of events at once.

An accepted event locks its key for a while. Which event is accepted next depends on
the accepted one alone, so each event points to its successor. Followed from the end, these
pointers tell for every event where a run that starts with it ends, and runs that meet share
the rest of their way. All runs of an Arrow batch are handled together.

Events are opens and closes of something that is shown or not. An unlocked open is always accepted, an
unlocked close only while it is shown; otherwise it is idle and sets no lock.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STATUSES = ("locked", "accepted", "idle")
EXITS = "array<struct<at:int,us:long,entry_shown:boolean,lock:long,shown:boolean>>"
OUTCOMES = "array<struct<status:string,end_us:long>>"
_NEVER = np.iinfo(np.int64).min


class _Runs:
    """Ascending times in microseconds of many runs, one after the other, and which events are opens."""

    def __init__(self, us: pa.ListArray, opens: pa.ListArray, hold_us: int):
        self.offsets = us.offsets.to_numpy().astype(np.int64) - us.offsets[0].as_py()
        self.us, self.opens = us.flatten().to_numpy(), opens.flatten().to_numpy(zero_copy_only=False)
        self.sizes = np.diff(self.offsets)
        self.run = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.end = self.offsets[1:][self.run]
        # Runs are laid out so far apart that the end of one is not within the hold of the next.
        since = self.us - self.us[self.offsets[:-1][self.run]] if len(self.us) else self.us
        place = self.run * (since.max(initial=0) + hold_us + 1) + since
        self.unlocked = np.searchsorted(place, place + hold_us)

    def step(self, at: np.ndarray, shown: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each unlocked event is accepted, the next unlocked one, and whether the image is shown then."""
        accepted = self.opens[at] | shown
        return accepted, np.where(accepted, self.unlocked[at], at + 1), accepted & self.opens[at]


def run_exits(hold_us: int, us: Column, opens: Column, entries: Column) -> Column:
    """For each of the first ``entries`` events of a run, taken as its first unlocked one: how the run ends.

    Gives its place ``at`` and time ``us``, ``entry_shown`` (both cases), the last accepted
    time ``lock``, and whether the image is ``shown`` at the end.
    """

    def exits(us: pa.Array, opens: pa.Array, entries: pa.Array) -> pa.Array:
        runs = _Runs(us, opens, hold_us)
        n = len(runs.us)
        at, shown = np.tile(np.arange(n), 2), np.repeat([False, True], n)
        accepted, following, shown_then = runs.step(at, shown)
        over = following >= runs.end[at]
        # Nodes: every event, not shown and shown, then the two ways to end.
        pointer = np.concatenate([np.where(over, 2 * n + shown_then, following + n * shown_then), [2 * n, 2 * n + 1]]).astype(np.int64)
        lock = np.concatenate([np.where(accepted, runs.us[at], _NEVER), [_NEVER, _NEVER]])
        while (pointer[: 2 * n] < 2 * n).any():
            lock = np.where(lock[pointer] != _NEVER, lock[pointer], lock)
            pointer = pointer[pointer]
        wanted = np.minimum(entries.to_numpy(), runs.sizes)
        starts = np.repeat(runs.offsets[:-1], 2 * wanted)
        ends = np.cumsum(2 * wanted)
        number = np.arange(len(starts)) - np.repeat(ends - 2 * wanted, 2 * wanted)
        half = np.repeat(wanted, 2 * wanted)
        place, entry_shown = number % np.maximum(half, 1), number >= half
        node = starts + place + n * entry_shown
        columns = [
            pa.array(place, pa.int32()), pa.array(runs.us[starts + place]), pa.array(entry_shown),
            pa.array(lock[node], mask=lock[node] == _NEVER), pa.array(pointer[node] == 2 * n + 1),
        ]
        rows = pa.StructArray.from_arrays(columns, ["at", "us", "entry_shown", "lock", "shown"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), rows)

    return F.arrow_udf(exits, EXITS)(us, opens, entries)


def run_outcomes(hold_us: int, us: Column, opens: Column, at: Column, shown: Column) -> Column:
    """The ``status`` of every event of a run whose first unlocked event is ``at`` (-1: all are locked).

    ``end_us`` is the time of the next accepted event of the run, on accepted events that have one.
    """

    def outcomes(us: pa.Array, opens: pa.Array, at: pa.Array, shown: pa.Array) -> pa.Array:
        runs = _Runs(us, opens, hold_us)
        status, end_us = np.zeros(len(runs.us), np.int8), np.full(len(runs.us), _NEVER)
        first = at.to_numpy()
        run = np.flatnonzero(first >= 0)
        now, showing = runs.offsets[run] + first[run], shown.to_numpy(zero_copy_only=False)[run]
        last = np.full(len(run), -1)
        while len(now):
            accepted, following, shown_then = runs.step(now, showing)
            status[now] = np.where(accepted, 1, 2)
            ended = accepted & (last >= 0)
            end_us[last[ended]] = runs.us[now[ended]]
            last = np.where(accepted, now, last)
            more = following < runs.end[now]
            now, showing, last = following[more], shown_then[more], last[more]
        names = pa.array(STATUSES).take(pa.array(status))
        rows = pa.StructArray.from_arrays([names, pa.array(end_us, mask=end_us == _NEVER)], ["status", "end_us"])
        return pa.ListArray.from_arrays(pa.array(runs.offsets, pa.int32()), rows)

    return F.arrow_udf(outcomes, OUTCOMES)(us, opens, at, shown)
