"""Interaction-log rules of the template's panel and lightbox, replayed over event tables.

All rules are sequential per key (a page view or a gallery), ordered by
``(ts, event_id)``. They are written as running sums and carried values
(:mod:`webloom.operators.ordered`), so a busy key is split across tasks:

- swipes: a move is matched to the latest touch start before it (a carried
  value); the first qualifying move of each start is the swipe.
- throttle: an event at least ``hold`` after its predecessor is always
  accepted, so events split into independent bursts, which are worked out a
  minute at a time (:mod:`webloom.operators.holds`).
- panel episodes: the state after each event is the last hide flipped once per
  toggle since (:func:`webloom.operators.ordered.toggle_state`); each open ends
  with the next hide or toggle.
- lightbox: attempts split into bursts the same way; the entering state of each
  burst is a two-state switch over bursts, because a burst either sets what is
  shown, keeps it or flips it.

Inputs are raw rows; rows with null ``ts`` are dropped and a repeated
``event_id`` counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webloom.operators.holds import run_exits, run_outcomes
from webloom.operators.links import is_media
from webloom.operators.ordered import BUCKET_US, ordered_scan, toggle_state

HOLD_US = 600_000  # lightbox lock after an accepted open or close: 600 ms
ESCAPE = 27
SIDES = ("left", "right", "top", "bottom")


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def hold_micros(hold: int | dt.timedelta) -> int:
    """A hold given as a ``timedelta`` or as whole microseconds, in microseconds."""
    if isinstance(hold, dt.timedelta):
        return hold // dt.timedelta(microseconds=1)
    return int(hold)


def swipe_hit(side: str | Column, dx: Column, dy: Column, boundary: float = 20, delta: float = 50) -> Column:
    """Whether a move with offsets ``dx``, ``dy`` (left and up positive) completes a swipe to ``side``, which may be a column."""
    if isinstance(side, Column):
        hits = [(side == s) & swipe_hit(s, dx, dy, boundary, delta) for s in SIDES]
        return F.coalesce(hits[0] | hits[1] | hits[2] | hits[3], F.lit(False))
    if side == "left":
        return (F.abs(dy) < boundary) & (dx > delta)
    if side == "right":
        return (F.abs(dy) < boundary) & (dx < -delta)
    if side == "top":
        return (F.abs(dx) < boundary) & (dy > delta)
    if side == "bottom":
        return (F.abs(dx) < boundary) & (dy < -delta)
    raise ValueError(f"unknown swipe side {side!r}; expected one of {SIDES}")


def detect_swipes(
    touches: DataFrame,
    key: str = "view_id",
    side: str | Column = "left",
    boundary: float = 20,
    delta: float = 50,
    bucket_us: int = BUCKET_US,
) -> DataFrame:
    """Moves that complete a swipe from the latest touch start: ``key, start_event_id, event_id, ts, side, dx, dy``.

    ``touches`` has ``key, event_id, ts, event_type ('touchstart'/'touchmove'), touch struct<x, y>``.
    A start with a null struct or coordinate clears the start; a hit clears it too,
    so each start gives at most one swipe. ``side`` may be a column that is constant within each key.
    """
    swipe_hit(side, F.lit(0.0), F.lit(0.0))  # validates side
    touches = touches.withColumn("side", side if isinstance(side, Column) else F.lit(side))
    rows = touches.where(F.col("ts").isNotNull() & F.col("event_type").isin("touchstart", "touchmove"))
    rows = rows.select(key, "event_id", "ts", "event_type", "touch", "side")
    start = F.when(
        F.col("event_type") == "touchstart",
        F.struct(F.col("event_id").alias("id"), F.col("touch.x").alias("x"), F.col("touch.y").alias("y")),
    )
    rows = ordered_scan(rows, [key], "ts", "event_id", {"start": ("last", start)}, bucket_us, dedupe="event_id")
    moves = rows.where(
        (F.col("event_type") == "touchmove")
        & F.col("start.x").isNotNull()
        & F.col("start.y").isNotNull()
        & F.col("touch.x").isNotNull()
        & F.col("touch.y").isNotNull()
    )
    moves = moves.select(
        key,
        "ts",
        "event_id",
        F.col("start.id").alias("start_event_id"),
        (F.col("start.x") - F.col("touch.x")).alias("dx"),
        (F.col("start.y") - F.col("touch.y")).alias("dy"),
        "side",
    )
    to = F.col("side") if isinstance(side, Column) else side
    hits = moves.where(swipe_hit(to, F.col("dx"), F.col("dy"), boundary, delta))
    first = hits.groupBy(key, "start_event_id").agg(F.min(F.struct("ts", "event_id", "side", "dx", "dy")).alias("m"))
    return first.select(key, "start_event_id", "m.event_id", "m.ts", "m.side", "m.dx", "m.dy")


CHUNK_US = 60_000_000  # bursts are worked out in one-minute chunks


def _held(
    rows: DataFrame, key: list[str], opens: str | None, keep: tuple[str, ...], hold_us: int, bucket_us: int, chunk_us: int
) -> DataFrame:
    """Add to every row its ``status`` under the hold of its key, and ``end_us``, the time of the next accepted row.

    ``opens`` names the flag of rows that are accepted whenever the key is unlocked; other rows also need
    something to be shown (see :mod:`webloom.operators.holds`). Without it all rows are of the first kind.
    Copies of a row (by ``event_id``) count once.

    Rows are shuffled once, into chunks of ``chunk_us``. The first unlocked row of a chunk is one of its few rows in
    the first ``hold_us``, or the first after that, so the end of the chunk is worked out for each of those, with something
    shown and without. Chunks that follow each other within the hold form a burst and are chained through these
    small maps; each burst's effect on what is shown (it sets, keeps or flips it) gives the state in which
    the next one starts. No array holds more than one chunk of rows.
    """
    # The key as one struct is never null itself, so that rows with a null key meet by plain equality.
    rows = rows.withColumns({"_of": F.struct(*key), "chunk": F.floor(_micros("ts") / F.lit(chunk_us)).cast("long")})
    item = F.struct(_micros("ts").alias("us"), "event_id", "ts", *keep)
    by_chunk = rows.groupBy("_of", "chunk").agg(F.array_sort(F.collect_list(item)).alias("_all"))
    once = F.filter("_all", lambda e, i: (i == 0) | (F.get("_all", i - 1)["event_id"] != e["event_id"]))
    by_chunk = by_chunk.select("_of", "chunk", once.alias("evs"))
    us = F.transform("evs", lambda e: e["us"])
    flags = F.transform("evs", lambda e: e[opens] if opens else F.lit(True))

    first = F.get("evs", 0)
    early = F.size(F.filter("evs", lambda e: e["us"] < (F.col("chunk") * chunk_us + hold_us)))
    maps = by_chunk.select(
        "_of", "chunk", first.alias("first"), F.get("evs", F.size("evs") - 1)["us"].alias("last_us"),
        run_exits(hold_us, us, flags, (early + 1).cast("long")).alias("m"),
    )
    in_order = Window.partitionBy("_of").orderBy("chunk")
    gap = F.col("first.us") - F.lag("last_us").over(in_order)
    maps = maps.withColumn("_starts", F.coalesce(gap >= hold_us, F.lit(True)).cast("int"))
    per_burst = maps.withColumn("burst", F.sum("_starts").over(in_order)).groupBy("_of", "burst").agg(
        F.min(F.struct("first.ts", "first.event_id")).alias("first"),
        F.array_sort(F.collect_list(F.struct("chunk", "m"))).alias("chunks"),
    )
    picks_type = "array<struct<chunk:long,at:int,entry_shown:boolean,entry_us:long>>"

    def chain(shown: bool) -> Column:
        def step(acc, ch):
            fits = F.filter(
                ch["m"],
                lambda x: (x["entry_shown"] == acc["shown"])
                & (acc["lock"].isNull() | (x["us"] >= acc["lock"] + hold_us)),
            )
            pick = F.get(fits, 0)
            chosen = F.struct(
                ch["chunk"].alias("chunk"),
                F.coalesce(pick["at"], F.lit(-1)).alias("at"),
                acc["shown"].alias("entry_shown"),
                pick["us"].alias("entry_us"),
            )
            return F.struct(
                F.coalesce(pick["lock"], acc["lock"]).alias("lock"),
                F.coalesce(pick["shown"], acc["shown"]).alias("shown"),
                F.array_append(acc["picks"], chosen).alias("picks"),
            )

        init = F.struct(
            F.lit(None).cast("long").alias("lock"), F.lit(shown).alias("shown"), F.array().cast(picks_type).alias("picks")
        )
        return F.aggregate("chunks", init, step)

    bursts = per_burst.select("_of", "first.ts", "first.event_id", "chunks").withColumn("from_closed", chain(False))
    if opens:
        bursts = bursts.withColumn("from_shown", chain(True)).drop("chunks")
        # A burst maps the entering state to its leaving state: a constant, the identity or a flip.
        h, s_ = F.col("from_closed.shown"), F.col("from_shown.shown")
        effect = F.when(h == s_, F.when(h, "show").otherwise("hide")).when(h, "toggle")
        bursts = toggle_state(
            bursts, ["_of"], "ts", "event_id", effect, bucket_us, extra={"next_burst_us": ("next", _micros("ts"))}
        )
        picks = F.when(F.col("shown_before"), F.col("from_shown.picks")).otherwise(F.col("from_closed.picks"))
    else:
        bursts = bursts.withColumn("next_burst_us", F.lit(None).cast("long"))
        picks = F.col("from_closed.picks")
    # Where the next chunk has an unlocked row, that is the next accepted one after the end of this chunk.
    picks = F.transform(
        picks,
        lambda p, i: p.withField(
            "next_entry_us", F.when(F.get(picks, i + 1)["at"] >= 0, F.get(picks, i + 1)["entry_us"])
        ),
    )
    chosen = bursts.select("_of", "next_burst_us", F.inline(picks))
    joined = by_chunk.join(chosen, ["_of", "chunk"])
    joined = joined.withColumn("_outcomes", run_outcomes(hold_us, us, flags, F.col("at"), F.col("entry_shown")))
    steps = F.zip_with("evs", "_outcomes", lambda e, o: F.struct(e["event_id"], e["ts"], *[e[c] for c in keep], o["status"], o["end_us"]))
    later = F.coalesce("next_entry_us", "next_burst_us").alias("_later")
    return joined.select("_of.*", later, F.inline(steps)).withColumn("end_us", F.coalesce("end_us", "_later")).drop("_later")


def throttle_steps(
    events: DataFrame,
    key: str = "view_id",
    hold: int | dt.timedelta = HOLD_US,
    keep: tuple[str, ...] = (),
    bucket_us: int = BUCKET_US,
    chunk_us: int = CHUNK_US,
) -> DataFrame:
    """Every event once, with ``accepted``: ``event_id, key, ts``, the ``keep`` columns and whether the hold let it pass.

    The rule is that of :func:`throttle_events`, which keeps the accepted ones.
    """
    rows = events.where(F.col("ts").isNotNull()).select("event_id", key, "ts", *keep)
    steps = _held(rows, [key], None, keep, hold_micros(hold), bucket_us, chunk_us)
    return steps.select("event_id", key, "ts", *keep, (F.col("status") == "accepted").alias("accepted"))


def throttle_events(
    events: DataFrame,
    key: str = "view_id",
    hold: int | dt.timedelta = HOLD_US,
    keep: tuple[str, ...] = (),
    bucket_us: int = BUCKET_US,
    chunk_us: int = CHUNK_US,
) -> DataFrame:
    """Accepted events ``event_id, key, ts`` (plus ``keep`` columns): keep one, then drop the key's events until ``hold`` has passed.

    ``hold`` is a ``timedelta`` or whole microseconds (default 600 ms). The
    hold runs from the last accepted event; a dropped event does not extend
    it, and an event exactly ``hold`` later is accepted.
    """
    return throttle_steps(events, key, hold, keep, bucket_us, chunk_us).where("accepted").drop("accepted")


def panel_causes(panel_col: str = "panel_id", on_click: Column | bool = False, on_escape: Column | bool = False) -> Column:
    """What each event means for the slide-out panel, or null.

    ``'toggle'``: a click on ``#<panel>``; ``'self_link'``: the same inside the panel, which hides it; ``'page'``: any
    other click or a touchend on the page. ``'link'`` (a panel link that navigates) and ``'escape'`` (an
    Escape keydown) count only where ``on_click`` and ``on_escape`` are true.
    """
    on_click, on_escape = (c if isinstance(c, Column) else F.lit(c) for c in (on_click, on_escape))
    panel_href = F.concat(F.lit("#"), F.coalesce(F.col(panel_col), F.lit("menu")))
    click = F.col("event_type") == "click"
    self_link = click & F.coalesce(F.col("href") == panel_href, F.lit(False))
    in_panel = F.col("area") == "panel"
    navigates = F.col("href").isNotNull() & ~F.col("href").isin("", "#")
    return (
        F.when(self_link & in_panel, "self_link")
        .when(self_link, "toggle")
        .when((click | (F.col("event_type") == "touchend")) & (F.col("area") == "page"), "page")
        .when(on_click & click & in_panel & navigates, "link")
        .when(on_escape & (F.col("event_type") == "keydown") & (F.col("key_code") == ESCAPE), "escape")
    )


def panel_action(cause: Column) -> Column:
    """``'toggle'`` or ``'hide'`` for the causes of :func:`panel_causes` and for swipes."""
    return F.when(cause == "toggle", "toggle").when(cause.isNotNull(), "hide")


def visibility_episodes(
    actions: DataFrame,
    key: str = "view_id",
    action: Column | None = None,
    bucket_us: int = BUCKET_US,
    of_open: tuple[str, ...] = (),
    of_close: tuple[str, ...] = (),
) -> DataFrame:
    """Open-to-close episodes: ``key, open_event_id, opened_at, close_event_id, closed_at, duration_us``.

    The columns ``of_open`` of the opening event and ``of_close`` of the closing one come last.

    ``action`` (default: the ``action`` column) maps each event to ``'show'``,
    ``'hide'``, ``'toggle'`` or null; other values are ignored. Rows with null
    ``ts`` are dropped and a repeated ``event_id`` counts once. An episode
    still open has null close columns.
    """
    events = actions
    if action is None:
        action = F.when(F.col("action").isin("show", "hide", "toggle"), F.col("action"))
    rows = events.where(F.col("ts").isNotNull()).withColumn("_action", action)
    rows = rows.where(F.col("_action").isNotNull()).select(key, "event_id", "ts", "_action", *dict.fromkeys(of_open + of_close))
    # While it is shown, the next hide or toggle closes it, whatever came before.
    close = F.when(F.col("_action") != "show", F.struct(F.col("event_id").alias("id"), "ts", *of_close))
    rows = toggle_state(rows, [key], "ts", "event_id", F.col("_action"), bucket_us, "event_id", {"close": ("next", close)})
    opens = rows.where(~F.col("shown_before") & F.col("shown_after"))
    return opens.select(
        key,
        F.col("event_id").alias("open_event_id"),
        F.col("ts").alias("opened_at"),
        F.col("close.id").alias("close_event_id"),
        F.col("close.ts").alias("closed_at"),
        (F.unix_micros(F.col("close.ts")) - _micros("ts")).alias("duration_us"),
        *of_open,
        *[f"close.{c}" for c in of_close],
    )


def lightbox_attempts(events: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Open and close attempts of gallery lightboxes: ``view_id, gallery_ix, event_id, ts, kind, href`` and ``keep``.

    An open is a click on a gallery anchor whose href is lightbox media; a close
    is a click inside the open lightbox or Escape pressed there.
    """
    click = F.col("event_type") == "click"
    opens = click & (F.col("area") == "gallery") & is_media(F.col("href"))
    closes = (F.col("area") == "modal") & (
        click | ((F.col("event_type") == "keypress") & F.coalesce(F.col("key_code") == ESCAPE, F.lit(False)))
    )
    kind = F.when(opens, "open").when(closes, "close")
    rows = events.where(F.col("ts").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return rows.select("view_id", "gallery_ix", "event_id", "ts", "kind", "href", *keep)


def lightbox_steps(
    events: DataFrame,
    hold_us: int | dt.timedelta = HOLD_US,
    bucket_us: int = BUCKET_US,
    chunk_us: int = CHUNK_US,
    keep: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """Every lightbox attempt with its outcome: ``view_id, gallery_ix, event_id, ts, kind, href, <keep>, status, ends_at``.

    ``ends_at`` is set on accepted opens: when the image stops being shown (the
    gallery's next accepted attempt), null if it never does.

    ``status`` is ``accepted``, ``locked`` (less than ``hold_us`` after the
    gallery's last accepted attempt) or ``idle`` (an unlocked close while no
    image is shown). A gallery starts closed; rejected attempts set no lock.
    """
    key = ["view_id", "gallery_ix"]
    rows = lightbox_attempts(events, keep).withColumn("opens", F.col("kind") == "open")
    steps = _held(rows, key, "opens", ("kind", "href", *keep, "opens"), hold_micros(hold_us), bucket_us, chunk_us)
    shown = F.col("opens") & (F.col("status") == "accepted")
    return steps.withColumn("ends_at", F.when(shown, F.timestamp_micros("end_us"))).drop("opens", "end_us")


def lightbox_views(
    events: DataFrame,
    hold_us: int | dt.timedelta = HOLD_US,
    bucket_us: int = BUCKET_US,
    chunk_us: int = CHUNK_US,
    keep: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """One row per accepted open: ``view_id, gallery_ix, open_event_id, opened_at, href, closed_at, dwell_us, <keep>``.

    ``closed_at`` is the time of the gallery's next accepted attempt (a close,
    or an open that replaces the image), null if none.
    """
    key = ["view_id", "gallery_ix"]
    steps = lightbox_steps(events, hold_us, bucket_us, chunk_us, keep)
    opens = steps.where((F.col("status") == "accepted") & (F.col("kind") == "open"))
    return opens.select(
        *key,
        F.col("event_id").alias("open_event_id"),
        F.col("ts").alias("opened_at"),
        "href",
        F.col("ends_at").alias("closed_at"),
        (F.unix_micros(F.col("ends_at")) - _micros("ts")).alias("dwell_us"),
        *keep,
    )
