"""Jobs over the browser interaction log: swipes, throttled clicks, panel and lightbox episodes, reports.

Every job takes ``(spark, root)`` and returns a DataFrame. Scans project only
the columns a job uses and filter by event type first, so Parquet reads little.
Page-to-site lookups are joins on ``page_id``; the adaptive planner broadcasts
the lookup when it is small and splits a hot page's partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.operators.bands import SCRIPT_BANDS, first_band
from webloom.operators.events import (
    HOLD_US,
    SIDES,
    detect_swipes,
    lightbox_steps,
    lightbox_views,
    panel_action,
    panel_causes,
    throttle_events,
    throttle_steps,
    visibility_episodes,
)
from webloom.operators.ordered import ordered_scan
from webloom.sources.storage import output_path, write_table
from webloom.sources.tables import read_table

HOUR_US = 3_600_000_000
TOUCH_TYPES = ("touchstart", "touchmove")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ui_events")


def page_sites(spark: SparkSession, root: str) -> DataFrame:
    """``page_id -> site_id, panel_id, theme_id`` for every crawled page (page ids are unique)."""
    pages = read_table(spark, root, "site_pages").select("page_id", "site_id")
    sites = read_table(spark, root, "sites").select("site_id", "panel_id", "theme_id")
    return pages.join(sites, "site_id", "left")


def _with_panel(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    lookup = page_sites(spark, root).select("page_id", "panel_id")
    return rows.join(lookup, "page_id", "left")


# -- swipes ----------------------------------------------------------------------


def swipes(spark: SparkSession, root: str, side: str) -> DataFrame:
    """Swipes to ``side`` on the slide-out panel, one row per completing move."""
    touches = events(spark, root).where(F.col("event_type").isin(*TOUCH_TYPES) & (F.col("area") == "panel"))
    return detect_swipes(touches, "view_id", side).select("view_id", "start_event_id", "event_id", "ts", "side", "dx", "dy")


def detect_swipes_left(spark: SparkSession, root: str) -> DataFrame:
    """Left swipes on the slide-out panel."""
    return swipes(spark, root, "left")


def detect_swipes_right(spark: SparkSession, root: str) -> DataFrame:
    """Right swipes on the slide-out panel."""
    return swipes(spark, root, "right")


def detect_swipes_top(spark: SparkSession, root: str) -> DataFrame:
    """Top swipes on the slide-out panel."""
    return swipes(spark, root, "top")


def detect_swipes_bottom(spark: SparkSession, root: str) -> DataFrame:
    """Bottom swipes on the slide-out panel."""
    return swipes(spark, root, "bottom")


# -- clicks ----------------------------------------------------------------------


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return events(spark, root).where((F.col("event_type") == "click") & F.col("ts").isNotNull())


def throttle_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks kept by the 600 ms hold per page view."""
    return throttle_events(clicks(spark, root), "view_id", HOLD_US)


def click_throttle_drop_share(spark: SparkSession, root: str) -> DataFrame:
    """Per site: clicks, clicks the 600 ms hold accepts, and the share it swallows."""
    steps = throttle_steps(clicks(spark, root), "view_id", HOLD_US, keep=("page_id",)).where(F.col("page_id").isNotNull())
    per_page = steps.groupBy("page_id").agg(F.count(F.lit(1)).alias("clicks"), F.count_if("accepted").alias("accepted"))
    per_page = per_page.join(page_sites(spark, root).select("page_id", "site_id"), "page_id")
    per_site = per_page.groupBy("site_id").agg(F.sum("clicks").alias("clicks"), F.sum("accepted").alias("accepted"))
    return per_site.withColumn("dropped_share", (F.col("clicks") - F.col("accepted")) / F.col("clicks"))


def panel_link_navigations(spark: SparkSession, root: str) -> DataFrame:
    """Navigations started by clicks on panel links, leaving 10 ms after the click."""
    rows = clicks(spark, root).where(F.col("area") == "panel").dropDuplicates(["event_id"])
    rows = _with_panel(spark, root, rows.select("event_id", "view_id", "page_id", "href", "target", "ts"))
    panel_href = F.concat(F.lit("#"), F.coalesce(F.col("panel_id"), F.lit("menu")))
    navigates = F.col("href").isNotNull() & ~F.col("href").isin("", "#") & (F.col("href") != panel_href)
    window = F.when(F.coalesce(F.col("target") == "_blank", F.lit(False)), "new_window").otherwise("same_window")
    return rows.where(navigates).select(
        "event_id",
        "view_id",
        "href",
        window.alias("window"),
        (F.col("ts") + F.expr("INTERVAL 10 MILLISECONDS")).alias("leaves_at"),
    )


# -- panel episodes --------------------------------------------------------------


def _panel_events(spark: SparkSession, root: str, *types: str) -> DataFrame:
    rows = events(spark, root).where(F.col("event_type").isin("click", "touchend", *types) & F.col("ts").isNotNull())
    return rows.select("event_id", "view_id", "session_id", "page_id", "event_type", "area", "href", "key_code", "ts")


def panel_episodes(spark: SparkSession, root: str, of_open: tuple[str, ...] = ()) -> DataFrame:
    """Panel episodes with the default options, and columns of the opening event."""
    return visibility_episodes(_with_panel(spark, root, _panel_events(spark, root)), action=panel_action(panel_causes()), of_open=of_open)


def panel_visibility_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Open-to-close episodes of the slide-out panel with the default options."""
    return panel_episodes(spark, root)


def panel_visibility_all_hides(spark: SparkSession, root: str) -> DataFrame:
    """Panel episodes when link clicks, Escape and left swipes also close the panel."""
    rows = _with_panel(spark, root, _panel_events(spark, root, "keydown"))
    rows = rows.select("view_id", "event_id", "ts", panel_action(panel_causes(on_click=True, on_escape=True)).alias("action"))
    left = detect_swipes_left(spark, root).select("view_id", "event_id", "ts", F.lit("hide").alias("action"))
    return visibility_episodes(rows.where(F.col("action").isNotNull()).unionByName(left))


def panel_visibility_by_site_settings(spark: SparkSession, root: str) -> DataFrame:
    """Panel episodes under the hide options that each site has set, with what closed the panel.

    A click on a panel link leaves the page once the panel's transition is over; ``leaves_at`` says when.
    """
    pages = page_sites(spark, root).select("page_id", "site_id", "panel_id")
    settings = pages.join(read_table(spark, root, "panel_settings"), "site_id", "left")
    rows = _panel_events(spark, root, "keydown").join(settings, "page_id", "left")
    on = {c: F.coalesce(c, F.lit(False)) for c in ("hide_on_click", "hide_on_escape", "hide_on_swipe")}
    cause = panel_causes(on_click=on["hide_on_click"], on_escape=on["hide_on_escape"])
    rows = rows.select("view_id", "event_id", "ts", cause.alias("closed_by"), "delay_ms")

    touches = events(spark, root).where(F.col("event_type").isin(*TOUCH_TYPES) & (F.col("area") == "panel"))
    sides = settings.where(on["hide_on_swipe"] & F.col("side").isin(*SIDES)).select("page_id", F.col("side").alias("to"))
    swiped = detect_swipes(touches.join(sides, "page_id", "left"), "view_id", F.col("to"))
    swiped = swiped.select("view_id", "event_id", "ts", F.lit("swipe").alias("closed_by"), F.lit(None).cast("int").alias("delay_ms"))

    causes = rows.where(F.col("closed_by").isNotNull()).unionByName(swiped)
    episodes = visibility_episodes(causes, action=panel_action(F.col("closed_by")), of_close=("closed_by", "delay_ms"))
    wait_us = (F.coalesce("delay_ms", F.lit(0)).cast("long") + 10) * 1000
    leaves = F.when(F.col("closed_by") == "link", F.timestamp_micros(F.unix_micros("closed_at") + wait_us))
    return episodes.withColumn("leaves_at", leaves).drop("delay_ms")


def episode_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How long the panel stays open, in five fixed buckets."""
    closed = panel_visibility_episodes(spark, root).where(F.col("duration_us").isNotNull())
    d = F.col("duration_us")
    second = 1_000_000
    bucket = (
        F.when(d < second, "0-1s")
        .when(d < 10 * second, "1-10s")
        .when(d < 60 * second, "10-60s")
        .when(d < 600 * second, "1-10min")
        .otherwise("10min+")
    )
    counts = closed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    names = ["0-1s", "1-10s", "10-60s", "1-10min", "10min+"]
    all_buckets = spark.createDataFrame([(b,) for b in names], "bucket string")
    out = all_buckets.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).alias("episodes"))
    # The table has exactly five rows, so one window over all of them is cheap.
    total = F.sum("episodes").over(Window.partitionBy())
    return out.withColumn("share", F.when(total > 0, F.col("episodes") / total))


# -- lightbox --------------------------------------------------------------------


def lightbox_image_views(spark: SparkSession, root: str) -> DataFrame:
    """Images opened in gallery lightboxes, when they closed and how long they were looked at."""
    return lightbox_views(events(spark, root)).drop("page_id")


def gallery_lock_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Per gallery: open and close attempts, accepted ones, lock rejections and idle closes."""
    steps = lightbox_steps(events(spark, root))
    is_open, ok = F.col("kind") == "open", F.col("status") == "accepted"
    return steps.groupBy("view_id", "gallery_ix").agg(
        F.count(F.when(is_open, 1)).alias("open_attempts"),
        F.count(F.when(~is_open, 1)).alias("close_attempts"),
        F.count(F.when(is_open & ok, 1)).alias("opens_accepted"),
        F.count(F.when(~is_open & ok, 1)).alias("closes_accepted"),
        F.count(F.when(F.col("status") == "locked", 1)).alias("locked"),
        F.count(F.when(F.col("status") == "idle", 1)).alias("idle_closes"),
    )


def approx_lightbox_dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per site: lightbox views and the median and 90th percentile of dwell time (rank error 0.01%)."""
    views = lightbox_views(events(spark, root)).where(F.col("dwell_us").isNotNull())
    views = views.join(page_sites(spark, root).select("page_id", "site_id"), "page_id")
    q = F.percentile_approx("dwell_us", [0.5, 0.9], 10_000)
    agg = views.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("site_id", "n", F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p90_us"))


def approx_top_media_hrefs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 images opened most often in lightboxes (counts are exact)."""
    views = lightbox_views(events(spark, root))
    counts = views.groupBy("href").agg(F.count(F.lit(1)).alias("opens"))
    return counts.orderBy(F.desc("opens"), F.asc("href")).limit(20)


# -- per-view reports --------------------------------------------------------------


def view_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every view with the script-set band of its first load width (null when none)."""
    ev = events(spark, root)
    views = ev.select("view_id").distinct()
    loads = ev.where((F.col("event_type") == "load") & F.col("ts").isNotNull() & F.col("viewport_w").isNotNull())
    first = loads.groupBy("view_id").agg(F.min(F.struct("ts", "event_id", "viewport_w")).alias("f"))
    first = first.select("view_id", first_band(F.col("f.viewport_w"), SCRIPT_BANDS).alias("band"))
    return views.join(first, "view_id", "left")


def swipe_rate_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Per device band: views, views with a left swipe on the panel, and swipes."""
    per_view = detect_swipes_left(spark, root).groupBy("view_id").agg(F.count(F.lit(1)).alias("n"))
    rows = view_bands(spark, root).join(per_view, "view_id", "left")
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("views"),
        F.count("n").alias("swipe_views"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("swipes"),
    )


def panel_open_share_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Per device band: views, views in which the panel was opened, and their share."""
    opened = panel_visibility_episodes(spark, root).select("view_id").distinct().withColumn("o", F.lit(1))
    rows = view_bands(spark, root).join(opened, "view_id", "left")
    agg = rows.groupBy("band").agg(F.count(F.lit(1)).alias("views"), F.count("o").alias("opened"))
    return agg.withColumn("share", F.col("opened") / F.col("views"))


def panel_dwell_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Per device band: closed panel episodes and their median and 90th-percentile open time.

    Shows whether visitors on small screens close the menu faster. Quantiles
    are approximate, with rank error at most 0.01%.
    """
    closed = panel_visibility_episodes(spark, root).where(F.col("duration_us").isNotNull())
    rows = closed.join(view_bands(spark, root), "view_id", "left")
    q = F.percentile_approx("duration_us", [0.5, 0.9], 10_000)
    agg = rows.groupBy("band").agg(F.count(F.lit(1)).alias("episodes"), q.alias("q"))
    return agg.select("band", "episodes", F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p90_us"))


def _per_view_count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("view_id").agg(F.count(F.lit(1)).alias(name))


def view_interaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every page view: span, events, clicks, touches, panel opens, swipes and lightbox views."""
    ev = events(spark, root).where(F.col("ts").isNotNull()).select("event_id", "view_id", "event_type", "ts")
    ev = ev.dropDuplicates(["event_id"])
    base = ev.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("event_type") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("event_type").startswith("touch"), 1)).alias("touches"),
    )
    parts = [
        _per_view_count(panel_visibility_episodes(spark, root), "panel_opens"),
        _per_view_count(detect_swipes_left(spark, root), "swipes"),
        _per_view_count(lightbox_views(events(spark, root)), "image_views"),
    ]
    out = base
    for part in parts:
        out = out.join(part, "view_id", "left")
    return out.fillna(0, ["panel_opens", "swipes", "image_views"])


def site_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day: views, panel opens, lightbox image views, swipes and swallowed repeat clicks."""
    ev = events(spark, root)
    view_page = ev.where(F.col("ts").isNotNull()).groupBy("view_id").agg(
        F.min("ts").alias("first_ts"), F.first("page_id", ignorenulls=True).alias("page_id")
    )
    views = view_page.join(page_sites(spark, root).select("page_id", "site_id"), "page_id")
    views = views.select("view_id", "site_id", utc_date(F.col("first_ts")).alias("day"))
    parts = [
        _per_view_count(panel_visibility_episodes(spark, root), "panel_opens"),
        _per_view_count(lightbox_views(ev), "image_views"),
        _per_view_count(detect_swipes_left(spark, root), "swipes"),
        _per_view_count(throttle_steps(clicks(spark, root)).where("not accepted"), "dropped_clicks"),
    ]
    out = views
    for part in parts:
        out = out.join(part, "view_id", "left")
    measures = ["panel_opens", "image_views", "swipes", "dropped_clicks"]
    return out.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("views"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )


def form_submission_journeys(spark: SparkSession, root: str) -> DataFrame:
    """What the visitor of every form post did earlier in the session: pages, menu panel, lightbox, and the time it took.

    Everything a session did becomes one timeline. Pages count at their first event, so distinct pages up to
    any moment are a running sum, as are panel and image opens. A post reads the sums at its own
    time, however many events and posts its session has.
    """
    posts = read_table(spark, root, "form_submissions").groupBy("submission_id", "form_id", "session_id")
    posts = posts.agg(F.min("submitted_at").alias("ts")).withColumn("post", F.struct("submission_id", "form_id"))
    ev = events(spark, root).where(F.col("ts").isNotNull()).select("session_id", "view_id", "event_id", "ts", "page_id")
    opened = panel_episodes(spark, root, ("session_id",)).select("session_id", F.col("opened_at").alias("ts"), F.lit(1).alias("panels"))
    images = lightbox_views(events(spark, root), keep=("session_id",)).select("session_id", F.col("opened_at").alias("ts"), F.lit(1).alias("images"))
    marks = [
        ev.where(F.col("page_id").isNotNull()).select("session_id", "ts", F.col("event_id").alias("tie"), "page_id"),
        ev.groupBy("session_id", "view_id").agg(F.min("ts").alias("ts")).select("session_id", "ts", F.lit(1).alias("pages")),
        ev.groupBy("session_id").agg(F.min("ts").alias("ts")).withColumn("start", F.col("ts")),
        opened,
        images,
        posts.select("session_id", "ts", "post"),
    ]
    timeline = marks[0]
    for mark in marks[1:]:
        timeline = timeline.unionByName(mark, allowMissingColumns=True)
    # A post comes after everything else at its time; among events of one time the larger id is the later.
    tie = F.when(F.col("post").isNotNull(), 2**63 - 1).otherwise(F.coalesce("tie", F.lit(-(2**63))))
    sums = {f"{c}_before": ("sum", F.coalesce(c, F.lit(0))) for c in ("pages", "panels", "images")}
    carried = {"last_page_id": ("last", F.col("page_id")), "started": ("last", F.col("start"))}
    read = ordered_scan(timeline.withColumn("tie", tie), ["session_id"], "ts", "tie", {**sums, **carried}, HOUR_US)
    return read.where(F.col("post").isNotNull()).select(
        "post.submission_id", "post.form_id", "session_id", F.col("ts").alias("submitted_at"),
        F.col("pages_before").alias("page_views"), F.col("panels_before").alias("panel_opens"), F.col("images_before").alias("image_views"),
        "last_page_id", (F.unix_micros("ts") - F.unix_micros("started")).alias("since_start_us"),
    )


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, repeated rows, rows without event time, late events and the worst lateness."""
    ev = events(spark, root).select("event_id", "ts", "received_at")
    lateness = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    per_event = ev.groupBy(utc_date(F.col("received_at")).alias("arrival_date"), "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.max(lateness).alias("lateness"),
    )
    return per_event.groupBy("arrival_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeats"),
        F.sum("null_ts").alias("null_ts"),
        F.count(F.when(F.col("lateness") > HOUR_US, 1)).alias("late"),
        F.max("lateness").alias("max_lateness_us"),
    )


def approx_daily_sessions_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions per site and UTC day.

    Sessions are sketched per (page, day) before the page-to-site join, so the
    join moves one HyperLogLog sketch per page and day instead of every event;
    the sketches are then merged per site and day (about 0.4% standard error).
    """
    ev = events(spark, root).where(F.col("ts").isNotNull() & F.col("page_id").isNotNull())
    per_page = ev.groupBy("page_id", utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_agg("session_id", 16).alias("sketch")
    )
    per_page = per_page.join(page_sites(spark, root).select("page_id", "site_id"), "page_id")
    merged = per_page.groupBy("site_id", "day").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("site_id", "day", F.hll_sketch_estimate("sketch").alias("sessions"))


# Platforms that count as mobile devices when their name contains one of these words.
MOBILE_PLATFORM = r"(?i)\b(phone|tablet|mobile|android|ios|ipad|iphone)"


def device_classes(user_agent: Column) -> tuple[Column, Column, Column]:
    """``(browser, os, mobile)`` read from a user agent, like the classes browser detection puts on the body.

    The browser is the product name after the platform comment (``Mozilla/5.0
    (Platform 1.2; rv:9) Product/3.4`` gives ``product``), the os is the
    platform name without its version, and mobile means a phone or tablet
    platform. A missing user agent gives ``unknown`` for both names.
    """
    browser = F.lower(F.regexp_extract(user_agent, r"\)\s*([A-Za-z][A-Za-z0-9_-]*)/", 1))
    platform = F.regexp_extract(user_agent, r"\(([^;)]*)", 1)
    platform = F.regexp_replace(F.trim(platform), r"\s+[0-9][0-9._]*$", "")
    os_name = F.regexp_replace(F.lower(platform), r"\s+", "-")
    missing = user_agent.isNull()
    return (
        F.when(missing, "unknown").when(browser == "", "other").otherwise(browser),
        F.when(missing, "unknown").when(os_name == "", "other").otherwise(os_name),
        F.coalesce(platform.rlike(MOBILE_PLATFORM), F.lit(False)),
    )


def device_class_by_user_agent(spark: SparkSession, root: str) -> DataFrame:
    """Page views per browser, platform and mobile flag, with their share of all views."""
    ua = events(spark, root).select("view_id", "user_agent")
    per_view = ua.groupBy("view_id").agg(F.first("user_agent", ignorenulls=True).alias("ua"))
    browser, os_name, mobile = device_classes(F.col("ua"))
    per_view = per_view.select(browser.alias("browser"), os_name.alias("os"), mobile.alias("mobile"))
    counts = per_view.groupBy("browser", "os", "mobile").agg(F.count(F.lit(1)).alias("views"))
    # One row per browser, platform and flag: a window over all of them is cheap.
    return counts.withColumn("share", F.col("views") / F.sum("views").over(Window.partitionBy()))


def event_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw log into the clean event table, partitioned by event date; null-ts rows go to quarantine."""
    ev = events(spark, root)
    write_table(ev.where(F.col("ts").isNull()), output_path(spark, "event_quarantine", root))
    clean = ev.where(F.col("ts").isNotNull()).dropDuplicates(["event_id"]).withColumns(
        {
            "event_date": utc_date(F.col("ts")),
            "lateness_us": F.unix_micros("received_at") - F.unix_micros("ts"),
        }
    )
    return write_table(clean, output_path(spark, "event_log", root), partition_by=("event_date",))
