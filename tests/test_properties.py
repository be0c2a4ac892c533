"""Property tests: the sequential operators equal plain models on generated inputs.

Inputs are made up for the tests: a few keys, timestamps with many ties,
input shuffled over several partition counts, and buckets and chunks far
smaller than the defaults, so that every carry across buckets and chunks is
exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from webloom.operators.events import detect_swipes, throttle_events, visibility_episodes
from webloom.operators.ordering import pin_rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])

events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from([0, 100, 100, 400, 599, 600, 601, 1300, 2000])),
    min_size=1,
    max_size=40,
)


def _timeline(steps):
    """Event rows (event_id, key, ms) from per-event (key, gap) pairs; ids are unique, times tie often."""
    out, clock = [], {}
    for i, (key, gap) in enumerate(steps):
        clock[key] = clock.get(key, 0) + gap
        out.append((1000 - i, key, clock[key]))
    return out


def _ts(ms):
    return T0 + dt.timedelta(milliseconds=ms)


@SETTINGS
@given(steps=events, parts=st.sampled_from([1, 3, 7]))
def test_throttle_property(spark, steps, parts):
    rows = _timeline(steps)
    df = spark.createDataFrame([(e, k, _ts(ms)) for e, k, ms in rows], "event_id long, view_id long, ts timestamp")
    got = throttle_events(df.repartition(parts), hold=600_000, bucket_us=500_000, chunk_us=700_000)
    expected = set()
    for key in {k for _, k, _ in rows}:
        last = None
        for e, _, ms in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if last is None or (ms - last) * 1000 >= 600_000:
                expected.add(e)
                last = ms
    assert sorted(r.event_id for r in got.collect()) == sorted(expected)


@SETTINGS
@given(steps=events, acts=st.lists(st.sampled_from(["show", "hide", "toggle", "other"]), min_size=40, max_size=40))
def test_episodes_property(spark, steps, acts):
    rows = [(e, k, ms, acts[i]) for i, (e, k, ms) in enumerate(_timeline(steps))]
    df = spark.createDataFrame(
        [(e, k, _ts(ms), a) for e, k, ms, a in rows], "event_id long, view_id long, ts timestamp, action string"
    )
    got = visibility_episodes(df.repartition(3), bucket_us=300_000)
    expected = set()
    for key in {r[1] for r in rows}:
        shown, opened = False, None
        for e, _, ms, a in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if a in ("show", "toggle") and not shown:
                shown, opened = True, e
            elif shown and a in ("hide", "toggle"):
                expected.add((key, opened, e))
                shown = False
        if shown:
            expected.add((key, opened, None))
    assert {(r.view_id, r.open_event_id, r.close_event_id) for r in got.collect()} == expected


@SETTINGS
@given(
    steps=events,
    moves=st.lists(
        st.tuples(st.booleans(), st.sampled_from([None, 0.0, 30.0, 49.0, 51.0, 100.0]), st.sampled_from([None, 0.0, 19.0, 20.0])),
        min_size=40,
        max_size=40,
    ),
)
def test_swipes_property(spark, steps, moves):
    rows = []
    for i, (e, k, ms) in enumerate(_timeline(steps)):
        is_start, x, y = moves[i]
        touch = None if x is None and y is None else (100.0 - (x or 0.0) if x is not None else None, 100.0 + (y or 0.0) if y is not None else None)
        rows.append((e, k, ms, "touchstart" if is_start else "touchmove", touch))
    df = spark.createDataFrame(
        [(e, k, _ts(ms), kind, touch) for e, k, ms, kind, touch in rows],
        "event_id long, view_id long, ts timestamp, event_type string, touch struct<x: double, y: double>",
    )
    got = detect_swipes(df.repartition(7), "view_id", "left", bucket_us=400_000)
    expected = set()
    for key in {r[1] for r in rows}:
        start = None
        for e, _, _, kind, touch in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            ok = touch is not None and touch[0] is not None and touch[1] is not None
            if kind == "touchstart":
                start = (e, touch[0], touch[1]) if ok else None
            elif start is not None and ok:
                dx, dy = start[1] - touch[0], start[2] - touch[1]
                if abs(dy) < 20 and dx > 50:
                    expected.add((key, start[0], e))
                    start = None
    assert {(r.view_id, r.start_event_id, r.event_id) for r in got.collect()} == expected


@SETTINGS
@given(
    lists=st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 60), st.sampled_from([True, False, None])), min_size=1, max_size=40
    )
)
def test_pin_rows_property(spark, lists):
    seen, rows = set(), []
    for i, (group, pos, pinned) in enumerate(lists):
        if (group, pos) not in seen:
            seen.add((group, pos))
            rows.append((group, pos, pinned, i))
    df = spark.createDataFrame(rows, "g long, pos long, pinned boolean, id long")
    got = {r.id: r.new_pos for r in pin_rows(df.repartition(3), "g", "pos", "pinned", "id", rows_per_bucket=3).collect()}
    for group in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1], r[3]))
        order = [r for r in reversed(members) if r[2]] + [r for r in members if not r[2]]
        assert [got[r[3]] for r in order] == list(range(1, len(order) + 1))
