"""Plain sequential versions of the event rules, written straight from their definitions.

They walk each key's events one by one in ``(ts, event_id)`` order, the way a
browser handles them, and serve as the expected results for the Spark
operators.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

MEDIA = re.compile(r"\.(jpg|gif|png|mp4)\Z")


def us(ts) -> int:
    return int(ts.timestamp() * 1_000_000) if hasattr(ts, "timestamp") else int(ts)


def clean_events(path: str) -> list[dict]:
    """Rows with a ts, one per event_id, sorted by (ts, event_id)."""
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["ts"] is None or r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        r["us"] = us(r["ts"])
        out.append(r)
    out.sort(key=lambda r: (r["us"], r["event_id"]))
    return out


def by_key(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def swipes(rows, side):
    out = set()
    touches = [r for r in rows if r["area"] == "panel" and r["event_type"] in ("touchstart", "touchmove")]
    for view, g in by_key(touches, lambda r: r["view_id"]).items():
        start = None
        for r in g:
            t = r["touch"]
            ok = t is not None and t["x"] is not None and t["y"] is not None
            if r["event_type"] == "touchstart":
                start = (r["event_id"], t["x"], t["y"]) if ok else None
            elif start is not None and ok:
                dx, dy = start[1] - t["x"], start[2] - t["y"]
                hit = {
                    "left": abs(dy) < 20 and dx > 50,
                    "right": abs(dy) < 20 and dx < -50,
                    "top": abs(dx) < 20 and dy > 50,
                    "bottom": abs(dx) < 20 and dy < -50,
                }[side]
                if hit:
                    out.add((view, start[0], r["event_id"], dx, dy))
                    start = None
    return out


def throttle(rows, hold_us=600_000):
    out = set()
    clicks = [r for r in rows if r["event_type"] == "click"]
    for view, g in by_key(clicks, lambda r: r["view_id"]).items():
        last = None
        for r in g:
            if last is None or r["us"] - last >= hold_us:
                out.add(r["event_id"])
                last = r["us"]
    return out


def panel_episodes(rows, panels, all_hides=False, left_swipes=frozenset()):
    """Episodes (view, open id, close id or None); ``panels`` maps page_id to panel id."""
    out = set()
    for view, g in by_key(rows, lambda r: r["view_id"]).items():
        shown, open_id = False, None
        for r in g:
            p = panels.get(r["page_id"]) or "menu"
            et, area, href = r["event_type"], r["area"], r["href"]
            act = None
            if et == "click" and href == "#" + p:
                act = "hide" if area == "panel" else "toggle"
            elif et in ("click", "touchend") and area == "page":
                act = "hide"
            elif all_hides and (
                (et == "click" and area == "panel" and href not in (None, "", "#"))
                or (et == "keydown" and r["key_code"] == 27)
                or r["event_id"] in left_swipes
            ):
                act = "hide"
            if act == "toggle" and not shown:
                shown, open_id = True, r["event_id"]
            elif shown and act in ("toggle", "hide"):
                out.add((view, open_id, r["event_id"]))
                shown, open_id = False, None
        if shown:
            out.add((view, open_id, None))
    return out


def lightbox(rows, hold_us=600_000):
    """(views, steps): views as (open id, closed_at us or None); steps as event id -> status."""
    views, steps = set(), {}
    attempts = []
    for r in rows:
        if r["event_type"] == "click" and r["area"] == "gallery" and r["href"] is not None and MEDIA.search(r["href"]):
            attempts.append((r, "open"))
        elif r["area"] == "modal" and (r["event_type"] == "click" or (r["event_type"] == "keypress" and r["key_code"] == 27)):
            attempts.append((r, "close"))
    for _, g in by_key(attempts, lambda a: (a[0]["view_id"], a[0]["gallery_ix"])).items():
        lock, shown = None, None
        for r, kind in g:
            if lock is not None and r["us"] - lock < hold_us:
                steps[r["event_id"]] = "locked"
                continue
            if kind == "open":
                if shown is not None:
                    views.add((shown, r["us"]))
                shown, lock = r["event_id"], r["us"]
                steps[r["event_id"]] = "accepted"
            elif shown is not None:
                views.add((shown, r["us"]))
                shown, lock = None, r["us"]
                steps[r["event_id"]] = "accepted"
            else:
                steps[r["event_id"]] = "idle"
        if shown is not None:
            views.add((shown, None))
    return views, steps
