"""Event operators against the sequential versions, on whole tables including the odd copy."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import sequential as seq
from webloom.plans import events as E

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = data_dir(request.param)
    return root, seq.clean_events(f"{root}/ui_events.parquet")


def panels(root):
    sites = {r["site_id"]: r["panel_id"] for r in pq.read_table(f"{root}/sites.parquet").to_pylist()}
    return {r["page_id"]: sites.get(r["site_id"]) for r in pq.read_table(f"{root}/site_pages.parquet", columns=["page_id", "site_id"]).to_pylist()}


@pytest.mark.parametrize("side", ["left", "right", "top", "bottom"])
def test_swipes(spark, folder, side):
    root, rows = folder
    got = E.swipes(spark, root, side).collect()
    assert {(r.view_id, r.start_event_id, r.event_id, r.dx, r.dy) for r in got} == seq.swipes(rows, side)
    assert len(got) == len({r.event_id for r in got})


def test_throttle(spark, folder):
    root, rows = folder
    got = E.throttle_clicks(spark, root).collect()
    assert sorted(r.event_id for r in got) == sorted(seq.throttle(rows))


def test_panel_episodes(spark, folder):
    root, rows = folder
    got = E.panel_visibility_episodes(spark, root).collect()
    assert {(r.view_id, r.open_event_id, r.close_event_id) for r in got} == seq.panel_episodes(rows, panels(root))


def test_panel_all_hides(spark, folder):
    root, rows = folder
    left = {s[2] for s in seq.swipes(rows, "left")}
    got = E.panel_visibility_all_hides(spark, root).collect()
    expected = seq.panel_episodes(rows, panels(root), all_hides=True, left_swipes=left)
    assert {(r.view_id, r.open_event_id, r.close_event_id) for r in got} == expected


def test_lightbox(spark, folder):
    root, rows = folder
    views, steps = seq.lightbox(rows)
    got = E.lightbox_image_views(spark, root).select(
        "open_event_id", F.unix_micros("closed_at").alias("closed_us")
    ).collect()
    assert {(r.open_event_id, r.closed_us) for r in got} == views
    rej = E.gallery_lock_rejections(spark, root).agg(F.sum("locked"), F.sum("idle_closes")).first()
    assert (rej[0], rej[1]) == (
        sum(1 for s in steps.values() if s == "locked"),
        sum(1 for s in steps.values() if s == "idle"),
    )


def test_device_classes(spark):
    from webloom.plans.events import device_classes

    # Made-up user agents for the test.
    uas = [
        "Mozilla/5.0 (PhoneOS 17_2; rv:99.0) Ferrobrowse/8.3",
        "Mozilla/5.0 (Linux x86_64; rv:83.0) Lanternview/5.9 ext-a/1",
        "Mozilla/5.0 (Kiosk 4.2; rv:71.0) Quillfox/33.7",
        "curl/8.0",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in uas], "ua string")
    b, o, m = device_classes(F.col("ua"))
    got = [tuple(r) for r in df.select(b, o, m).collect()]
    assert got == [
        ("ferrobrowse", "phoneos", True),
        ("lanternview", "linux-x86_64", False),
        ("quillfox", "kiosk", False),
        ("other", "other", False),
        ("unknown", "unknown", False),
    ]


def test_throttle_across_many_chunks(spark):
    import datetime as dt
    import random

    from webloom.operators.events import throttle_events

    # Made-up click stream: long bursts (gaps under the hold), ties, and a few pauses.
    rng = random.Random(7)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, t, eid = [], 0, 0
    for view in (1, 2):
        for _ in range(400):
            t += rng.choice([0, 50, 120, 300, 550, 550, 599, 600, 2500])
            eid += 1
            rows.append((eid, view, t0 + dt.timedelta(milliseconds=t)))
    df = spark.createDataFrame(rows, "event_id long, view_id long, ts timestamp")
    got = throttle_events(df, "view_id", 600_000, chunk_us=1_000_000, bucket_us=700_000)
    expected = set()
    for view in (1, 2):
        last = None
        for e, v, ts in sorted((r for r in rows if r[1] == view), key=lambda r: (r[2], r[0])):
            us = int(ts.timestamp() * 1_000_000)
            if last is None or us - last >= 600_000:
                expected.add(e)
                last = us
    assert sorted(r.event_id for r in got.collect()) == sorted(expected)


def test_lightbox_across_many_chunks(spark):
    import datetime as dt
    import random

    from webloom.operators.events import lightbox_steps

    # Made-up gallery attempts: opens, clicks and Escape on the open image, in long dense runs.
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, t, eid = [], 0, 0
    for view, gallery in ((1, 0), (1, 1), (2, None)):
        for _ in range(300):
            t += rng.choice([0, 40, 150, 300, 450, 599, 600, 700, 3000])
            eid += 1
            kind = rng.choice(["open", "open", "click", "esc"])
            area = "gallery" if kind == "open" else "modal"
            rows.append({
                "event_id": eid, "view_id": view, "gallery_ix": gallery, "page_id": 5,
                "event_type": "keypress" if kind == "esc" else "click", "area": area,
                "href": "/m/a.jpg" if kind == "open" else None, "key_code": 27 if kind == "esc" else None,
                "ts": t0 + dt.timedelta(milliseconds=t),
            })
    schema = "event_id long, view_id long, gallery_ix int, page_id long, event_type string, area string, href string, key_code int, ts timestamp"
    df = spark.createDataFrame([tuple(r[c] for c in ("event_id", "view_id", "gallery_ix", "page_id", "event_type", "area", "href", "key_code", "ts")) for r in rows], schema)
    got = {r.event_id: r.status for r in lightbox_steps(df, chunk_us=1_000_000, bucket_us=900_000).collect()}
    for r in rows:
        r["us"] = int(r["ts"].timestamp() * 1_000_000)
    _, expected = seq.lightbox(sorted(rows, key=lambda r: (r["us"], r["event_id"])))
    assert got == expected


def test_panel_by_site_settings(spark, folder):
    root, rows = folder
    pages = {r["page_id"]: r["site_id"] for r in pq.read_table(f"{root}/site_pages.parquet", columns=["page_id", "site_id"]).to_pylist()}
    settings = {r["site_id"]: r for r in pq.read_table(f"{root}/panel_settings.parquet").to_pylist()}
    swiped = {side: {s[2] for s in seq.swipes(rows, side)} for side in ("left", "right", "top", "bottom")}
    names, expected = panels(root), set()
    for view, events in seq.by_key(rows, lambda r: r["view_id"]).items():
        opened = None
        for r in events:
            own = settings.get(pages.get(r["page_id"]), {})
            self_link = r["event_type"] == "click" and r["href"] == "#" + (names.get(r["page_id"]) or "menu")
            cause = None
            if self_link:
                cause = "self_link" if r["area"] == "panel" else "toggle"
            elif r["event_type"] in ("click", "touchend") and r["area"] == "page":
                cause = "page"
            elif r["event_type"] == "click" and r["area"] == "panel" and r["href"] not in (None, "", "#") and own.get("hide_on_click"):
                cause = "link"
            elif r["event_type"] == "keydown" and r["key_code"] == 27 and own.get("hide_on_escape"):
                cause = "escape"
            elif own.get("hide_on_swipe") and r["event_id"] in swiped.get(own["side"], ()):
                cause = "swipe"
            if cause == "toggle" and opened is None:
                opened = r["event_id"]
            elif cause and opened is not None:
                leaves = r["us"] + 1000 * ((own["delay_ms"] or 0) + 10) if cause == "link" else None
                expected.add((view, opened, r["event_id"], cause, leaves))
                opened = None
        if opened is not None:
            expected.add((view, opened, None, None, None))
    got = E.panel_visibility_by_site_settings(spark, root).withColumn("leaves", F.unix_micros("leaves_at")).collect()
    assert {(r.view_id, r.open_event_id, r.close_event_id, r.closed_by, r.leaves) for r in got} == expected and len(got) == len(expected)


def test_form_submission_journeys(spark, folder):
    root, rows = folder
    times = {r["event_id"]: r for r in rows}
    opens = [times[e[1]] for e in seq.panel_episodes(rows, panels(root))]
    images = [times[v[0]] for v in seq.lightbox(rows)[0]]
    by_session = [seq.by_key(part, lambda r: r["session_id"]) for part in (rows, opens, images)]
    posts = {}
    for r in pq.read_table(f"{root}/form_submissions.parquet").to_pylist():
        key = (r["submission_id"], r["form_id"], r["session_id"])
        posts[key] = min(posts.get(key, 1 << 62), seq.us(r["submitted_at"]))
    expected = set()
    for key, at in posts.items():
        before, panel, image = ([r for r in part.get(key[2], ()) if r["us"] <= at] for part in by_session)
        on_page = [r["page_id"] for r in before if r["page_id"] is not None]
        start = at - before[0]["us"] if before else None
        expected.add((*key, at, len({r["view_id"] for r in before}), len(panel), len(image), on_page[-1] if on_page else None, start))
    got = E.form_submission_journeys(spark, root).withColumn("submitted_at", F.unix_micros("submitted_at")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(r.image_views and r.panel_opens for r in got)
