"""Streaming operators on a made-up event stream equal the batch operators, across micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from webloom.operators.events import throttle_events, visibility_episodes
from webloom.streaming.operators import stream_throttle, stream_visibility_episodes

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _rows():
    # Made-up events of two widgets, in three arrival batches; the second batch brings rows out of order.
    ms = dt.timedelta(milliseconds=1)
    batches = [
        [(1, 10, 0, "show"), (2, 10, 400, "toggle"), (3, 20, 0, "toggle")],
        [(5, 10, 1400, "hide"), (4, 10, 800, "toggle"), (6, 20, 1200, "show")],
        [(7, 20, 1300, "hide"), (8, 10, 1400, "toggle"), (9, 20, 5000, "toggle")],
    ]
    out = []
    for i, batch in enumerate(batches):
        for event_id, key, t, action in batch:
            ts = T0 + t * ms
            out.append((i, event_id, key, ts, ts + dt.timedelta(seconds=i), action))
    return out


def test_stream_operators_equal_batch(spark):
    schema = "event_id long, widget long, ts timestamp, received_at timestamp, action string"
    rows = _rows()
    folder = tempfile.mkdtemp(prefix="stream-ops-")
    source = os.path.join(folder, "in")
    for i in range(3):
        part = [r[1:] for r in rows if r[0] == i]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
    # End-of-input marker on a spare key moves the watermark past every row.
    end = T0 + dt.timedelta(days=1)
    spark.createDataFrame([(99, 0, end, end, "hide")], schema).coalesce(1).write.mode("append").parquet(source)
    batch = spark.read.parquet(source).where("widget > 0")

    def run(out, name):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        q = (
            out(stream).writeStream.format("parquet").option("path", os.path.join(folder, name))
            .option("checkpointLocation", os.path.join(folder, name + "_ck")).trigger(availableNow=True).start()
        )
        q.awaitTermination()
        return spark.read.parquet(os.path.join(folder, name)).where("widget > 0")

    got = run(lambda s: stream_throttle(s, key="widget", hold=dt.timedelta(milliseconds=600)), "throttle")
    expected = throttle_events(batch, key="widget", hold=dt.timedelta(milliseconds=600))
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in expected.collect())

    # Keys without a recent event leave no state behind; the end marker's own key is still open.
    state = spark.read.format("statestore").load(os.path.join(folder, "throttle_ck"))
    assert {r.key.widget for r in state.select("key").collect()} <= {0}

    got = run(lambda s: stream_visibility_episodes(s, key="widget"), "episodes")
    expected = visibility_episodes(batch, key="widget").where(F.col("close_event_id").isNotNull())
    cols = ["widget", "open_event_id", "close_event_id", "duration_us"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in expected.select(*cols).collect())


def test_stream_swipes_equal_batch(spark):
    from webloom.operators.events import detect_swipes
    from webloom.streaming.operators import stream_swipes

    # Made-up touches of two widgets in two arrival files, plus an end marker on a spare key.
    schema = "event_id long, widget long, ts timestamp, received_at timestamp, event_type string, touch struct<x: double, y: double>"
    ms = dt.timedelta(milliseconds=1)
    rows = [
        (1, 1, 0, "touchstart", (100.0, 100.0)), (2, 1, 50, "touchmove", (60.0, 100.0)), (3, 1, 90, "touchmove", (40.0, 110.0)),
        (4, 1, 95, "touchmove", (30.0, 100.0)), (5, 2, 0, "touchstart", (10.0, 10.0)), (6, 2, 40, "touchmove", (-50.0, 15.0)),
        (7, 1, 200, "touchstart", None), (8, 1, 250, "touchmove", (0.0, 100.0)),
    ]
    folder = tempfile.mkdtemp(prefix="stream-swipes-")
    source = os.path.join(folder, "in")
    for part in (rows[:4], rows[4:]):
        data = [(e, w, T0 + t * ms, T0 + t * ms, kind, touch) for e, w, t, kind, touch in part]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(source)
    end = T0 + dt.timedelta(days=1)
    spark.createDataFrame([(99, 0, end, end, "touchstart", (0.0, 0.0))], schema).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    q = (
        stream_swipes(stream, key="widget", side="left").writeStream.format("parquet")
        .option("path", os.path.join(folder, "out")).option("checkpointLocation", os.path.join(folder, "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(folder, "out")).where("widget > 0")
    expected = detect_swipes(spark.read.parquet(source).where("widget > 0"), key="widget", side="left")
    cols = ["widget", "start_event_id", "event_id", "dx", "dy"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in expected.select(*cols).collect())
    assert sorted(r.event_id for r in got.collect()) == [3, 6]
