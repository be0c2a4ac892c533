"""Jobs that put width readings of the log into breakpoint bands, and stylesheet band reports.

Width rows are ``load`` and ``resize`` events with an event time, each event
once. Fixed band sets are applied as projections and single-band filters as
literal predicates (pushed into the Parquet scan). Per-theme band tables are
joined on the theme; per-theme width histograms keep stylesheet reports
independent of the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators.bands import (
    SCRIPT_BANDS,
    STYLE_BANDS,
    assign_bands,
    assign_theme_bands as label_theme_bands,
    filter_by_band,
    first_band,
    holds,
    media_condition,
    media_ranges,
    parse_band_query,
    theme_bands,
)
from webloom.operators.fitting import fit_bands
from webloom.operators.ordered import ordered_scan
from webloom.plans.events import events, page_sites
from webloom.sources.tables import read_table


def width_rows(spark: SparkSession, root: str) -> DataFrame:
    """``load`` and ``resize`` events with an event time, one row per event."""
    ev = events(spark, root).where(F.col("event_type").isin("load", "resize") & F.col("ts").isNotNull())
    return ev.select("event_id", "view_id", "page_id", "event_type", "viewport_w", "ts").dropDuplicates(["event_id"])


def loads(spark: SparkSession, root: str) -> DataFrame:
    """Page loads with an event time, one row per event, on a crawled page: with ``site_id`` and ``theme_id``."""
    ev = events(spark, root).where((F.col("event_type") == "load") & F.col("ts").isNotNull())
    ev = ev.select("event_id", "page_id", "viewport_w").dropDuplicates(["event_id"])
    return ev.join(page_sites(spark, root).select("page_id", "site_id", "theme_id"), "page_id")


def _bands(spark: SparkSession, root: str) -> DataFrame:
    return theme_bands(read_table(spark, root, "theme_breakpoints"))


def assign_bands_script(spark: SparkSession, root: str) -> DataFrame:
    """Every width reading labelled with its band of the script's breakpoint set."""
    rows = width_rows(spark, root).select("event_id", "view_id", "viewport_w")
    return assign_bands(rows, "viewport_w", SCRIPT_BANDS)


def assign_bands_style(spark: SparkSession, root: str) -> DataFrame:
    """Every width reading labelled with each band of the stylesheet's set that holds it."""
    rows = width_rows(spark, root).select("event_id", "view_id", "viewport_w")
    return assign_bands(rows, "viewport_w", STYLE_BANDS)


def assign_theme_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every width reading labelled with the bands of its site's theme."""
    rows = width_rows(spark, root).select("event_id", "view_id", "page_id", "viewport_w")
    rows = rows.join(page_sites(spark, root).select("page_id", "theme_id"), "page_id", "left")
    out = label_theme_bands(rows, "viewport_w", _bands(spark, root))
    return out.select("event_id", "view_id", "theme_id", "viewport_w", "band")


def _style_filter(spark: SparkSession, root: str, band: str, op: str) -> DataFrame:
    # Copies of an event are identical rows, so the band filter can run before
    # dropping them, where it reaches the Parquet scan.
    ev = events(spark, root).where(F.col("event_type").isin("load", "resize") & F.col("ts").isNotNull())
    ev = filter_by_band(ev.select("event_id", "view_id", "viewport_w"), "viewport_w", STYLE_BANDS, band, op)
    return ev.dropDuplicates(["event_id"])


def filter_band_eq(spark: SparkSession, root: str) -> DataFrame:
    """Width readings inside the stylesheet's medium band."""
    return _style_filter(spark, root, "medium", "eq")


def filter_band_gte(spark: SparkSession, root: str) -> DataFrame:
    """Width readings at or above the stylesheet's default band."""
    return _style_filter(spark, root, "default", "gte")


def filter_band_lte(spark: SparkSession, root: str) -> DataFrame:
    """Width readings at or below the stylesheet's xxsmall band."""
    return _style_filter(spark, root, "xxsmall", "lte")


def filter_band_gt(spark: SparkSession, root: str) -> DataFrame:
    """Width readings above the stylesheet's xlarge band."""
    return _style_filter(spark, root, "xlarge", "gt")


def filter_band_lt(spark: SparkSession, root: str) -> DataFrame:
    """Width readings below the stylesheet's small band."""
    return _style_filter(spark, root, "small", "lt")


def filter_band_not(spark: SparkSession, root: str) -> DataFrame:
    """Width readings outside the stylesheet's xlarge band."""
    return _style_filter(spark, root, "xlarge", "not")


def _theme_band_lists(spark: SparkSession, root: str) -> DataFrame:
    return _bands(spark, root).groupBy("theme_id").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))


def unbanded_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per site: loads, loads without a width, and loads whose width no band of the theme holds."""
    rows = loads(spark, root).join(_theme_band_lists(spark, root), "theme_id", "left")
    in_band = F.exists(F.coalesce("ranges", F.array()), lambda r: holds(F.col("viewport_w"), r["lo"], r["hi"]))
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(F.col("viewport_w").isNull(), 1)).alias("no_width"),
        F.count(F.when(F.col("viewport_w").isNotNull() & ~in_band, 1)).alias("unbanded"),
    )


def viewport_band_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Loads per site in each band of its own theme (0 when none), plus loads in no band."""
    rows = loads(spark, root).where(F.col("viewport_w").isNotNull())
    banded = label_theme_bands(rows, "viewport_w", _bands(spark, root))
    counts = banded.groupBy("site_id", "band").agg(F.count(F.lit(1)).alias("loads"))
    sites = read_table(spark, root, "sites").select("site_id", "theme_id")
    grid = sites.join(_bands(spark, root).select("theme_id", "band"), "theme_id").select("site_id", "band")
    known = grid.join(counts, ["site_id", "band"], "left").select(
        "site_id", "band", F.coalesce("loads", F.lit(0)).alias("loads")
    )
    return known.unionByName(counts.where(F.col("band").isNull()))


def theme_filter_lte_small(spark: SparkSession, root: str) -> DataFrame:
    """Loads at or below each site's own 'small' band."""
    small = _bands(spark, root).where(F.col("band") == "small").select("theme_id", F.col("hi").alias("small_hi"))
    rows = loads(spark, root).where(F.col("viewport_w").isNotNull()).join(small, "theme_id")
    keep = F.col("small_hi").isNull() | (F.col("viewport_w") <= F.col("small_hi"))
    return rows.where(keep).select("event_id", "site_id", "viewport_w")


def theme_band_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per theme, pairs of bands whose ranges share a whole width, with the shared range."""
    bands = _bands(spark, root)
    a = bands.select("theme_id", F.col("band").alias("band_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"))
    b = bands.select("theme_id", F.col("band").alias("band_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    # Bands per theme are a fixed handful, so pairing them is bounded.
    pairs = a.join(b, "theme_id").where(F.col("band_a") < F.col("band_b"))
    lo = F.greatest("lo_a", "lo_b")
    hi = F.least("hi_a", "hi_b")
    pairs = pairs.withColumn("from_w", lo).withColumn("to_w", hi)
    shared = F.col("from_w").isNull() | F.col("to_w").isNull() | (F.col("from_w") <= F.col("to_w"))
    return pairs.where(shared).select("theme_id", "band_a", "band_b", "from_w", "to_w")


def band_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per view: how often a width reading moved the layout into another script-set band."""
    rows = width_rows(spark, root).where(F.col("viewport_w").isNotNull())
    rows = rows.select("event_id", "view_id", "ts", first_band(F.col("viewport_w"), SCRIPT_BANDS).alias("band"))
    # Carry the previous row's band in a struct so that a null band is still a value.
    prev = ordered_scan(rows, ["view_id"], "ts", "event_id", {"prev": ("last_before", F.struct("band"))})
    changed = prev.where(F.col("prev").isNotNull() & ~F.col("prev.band").eqNullSafe(F.col("band")))
    per_view = prev.groupBy("view_id").agg(
        F.min(F.struct("ts", "event_id", "band")).alias("first"),
        F.max(F.struct("ts", "event_id", "band")).alias("last"),
    )
    counts = changed.groupBy("view_id").agg(F.count(F.lit(1)).alias("transitions"))
    return counts.join(per_view, "view_id").select(
        "view_id", "transitions", F.col("first.band").alias("first_band"), F.col("last.band").alias("last_band")
    )


def _rule_bounds(spark: SparkSession, root: str) -> DataFrame:
    rules = read_table(spark, root, "style_rules").select("rule_id", "theme_id", "query")
    op, band = parse_band_query(F.col("query"))
    rules = rules.select("rule_id", "theme_id", op.alias("op"), band.alias("band"))
    bands = _bands(spark, root).withColumn("found", F.lit(True))
    return rules.join(bands, ["theme_id", "band"], "left")


def breakpoint_query_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every style rule's breakpoint query resolved into the media condition the stylesheet emits."""
    rules = _rule_bounds(spark, root)
    media = F.when(F.col("found"), media_condition(F.col("op"), F.col("lo"), F.col("hi")))
    return rules.select("rule_id", "op", "band", media.alias("media"))


def style_rule_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per style rule: loads on sites of its theme, loads its media condition matches, and the share."""
    widths = loads(spark, root).where(F.col("viewport_w").isNotNull())
    hist = widths.groupBy("theme_id", "viewport_w").agg(F.count(F.lit(1)).alias("n"))
    totals = hist.groupBy("theme_id").agg(F.sum("n").alias("loads"))
    rules = _rule_bounds(spark, root)
    min1, max1, min2, max2 = media_ranges(F.col("op"), F.col("lo"), F.col("hi"))
    rules = rules.select(
        "rule_id", "theme_id", "found", min1.alias("min1"), max1.alias("max1"), min2.alias("min2"), max2.alias("max2")
    )
    live = rules.where(F.col("found"))
    w = hist["viewport_w"]
    match = holds(w, live["min1"], live["max1"]) | holds(w, live["min2"], live["max2"])
    # One row per (rule, distinct width of its theme): bounded by the distinct widths, not by loads.
    matched = hist.join(live, (hist["theme_id"] == live["theme_id"]) & match)
    matched = matched.groupBy("rule_id").agg(F.sum("n").alias("matched"))
    out = rules.join(totals, "theme_id", "left").join(matched, "rule_id", "left")
    out = out.select(
        "rule_id",
        F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
    )
    return out.withColumn("share", F.when(F.col("loads") > 0, F.col("matched") / F.col("loads")))


def theme_band_fit(spark: SparkSession, root: str) -> DataFrame:
    """Seven bands per theme that fit the widths its visitors really have, a proposal for its next stylesheet."""
    rows = loads(spark, root).where(F.col("theme_id").isNotNull())
    return fit_bands(rows, "theme_id", F.col("viewport_w"))
