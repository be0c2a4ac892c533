"""Jobs that keep the crawled corpus clean: ingest with quarantine, latest menus per url, crawl diffs, orphans.

A fetch is usable when its status is 200, its html is not blank and its
content type starts with ``text/html`` (ignoring case). The clean corpus keeps
the latest usable fetch of every url (ties to the larger page id); picking it
is a ``max`` over ``(fetched_at, page_id, ...)`` structs, which combines
partially before the shuffle, so a url fetched very often is no hot spot.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webloom.functions.urls import resolve
from webloom.operators.menus import build_menus
from webloom.operators.ordered import ordered_scan
from webloom.operators.pages import nav_links_of, read_pages
from webloom.sources.storage import cut_lineage, latest_version, output_path, shared_dir, write_table
from webloom.sources.tables import read_table
from webloom.plans.events import clicks, utc_date

_BLANK = r"^\s*$"
# Fetches of one url are compared a month at a time.
MONTH_US = 30 * 86_400_000_000


def is_usable(status: Column, html: Column, content_type: Column) -> Column:
    """Status 200, html present and not blank, content type ``text/html`` (any case)."""
    return (
        (status == 200)
        & html.isNotNull()
        & ~html.rlike(_BLANK)
        & F.coalesce(F.lower(content_type).startswith("text/html"), F.lit(False))
    )


def quarantine_reason(status: Column, html: Column) -> Column:
    """Why a fetch is unusable: ``status``, ``no_html`` or ``not_html``."""
    return (
        F.when(status != 200, "status")
        .when(html.isNull() | html.rlike(_BLANK), "no_html")
        .otherwise("not_html")
    )


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.where(is_usable(F.col("http_status"), F.col("html"), F.col("content_type")))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per url of usable fetches: the latest fetch's page and site, and the number of usable fetches."""
    best = usable_pages(pages).groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "site_id")).alias("b"), F.count(F.lit(1)).alias("n_fetches")
    )
    return best.select("url", "b.page_id", "b.site_id", "b.fetched_at", "n_fetches")


def page_corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable fetches and store the latest usable fetch of every url as the clean corpus."""
    pages = _pages(spark, root)
    bad = pages.where(~is_usable(F.col("http_status"), F.col("html"), F.col("content_type")))
    bad = bad.select(
        "page_id", "site_id", "url", "fetched_at", "http_status", "content_type",
        quarantine_reason(F.col("http_status"), F.col("html")).alias("reason"),
    )
    write_table(bad, output_path(spark, "page_quarantine", root))
    return write_table(latest_fetches(pages), output_path(spark, "page_corpus", root))


# -- latest menu per url -----------------------------------------------------------

MENU_TABLE = ["url", "page_id", "fetched_at", "n_links", "menu"]


def merge_latest_menus(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert the menus of a batch of crawled pages into a per-url table; newer ``fetched_at`` wins.

    Ties go to the larger page id. Unusable fetches change nothing, and merging
    the same batch again gives the same table.
    """
    fresh = build_menus(usable_pages(batch), keep=("url", "page_id", "fetched_at")).select(*MENU_TABLE)
    both = fresh if current is None else current.select(*MENU_TABLE).unionByName(fresh)
    best = both.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "n_links", "menu")).alias("b"))
    return best.select("url", "b.page_id", "b.fetched_at", "b.n_links", "b.menu")


def upsert_menu_table(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the menu table at ``table`` and return the merged table.

    The merge reads the newest version and writes the result as a new one, so
    a failed merge leaves the previous version in place.
    """
    latest = latest_version(spark, table)
    current = spark.read.parquet(latest) if latest else None
    return write_table(merge_latest_menus(current, batch), table)


def nav_menu_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the per-url menu table from the crawled pages in ``root``."""
    return upsert_menu_table(spark, output_path(spark, "nav_menu_latest", root), _pages(spark, root))


def nav_menu_batch_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the crawl's batches into the per-url menu table: what each one added, changed or brought too late.

    What a batch finds in the table is the latest fetch among all batches before it. That
    is a running maximum over each url's batches, so all merges are worked out in one pass.
    The final table is stored beside the report.
    """
    listed = read_table(spark, root, "page_batches").distinct()
    pages = _pages(spark, root)
    menus = build_menus(usable_pages(pages), keep=("page_id", "url", "fetched_at"))
    menus = write_table(menus, output_path(spark, "nav_menu_fetches", root))
    final = menus.join(listed.select("page_id").distinct(), "page_id").groupBy("url")
    final = final.agg(F.max(F.struct("fetched_at", "page_id", "n_links", "menu")).alias("b"))
    write_table(final.select("url", "b.page_id", "b.fetched_at", "b.n_links", "b.menu"), output_path(spark, "nav_menu_replayed", root))

    fetch = F.struct("fetched_at", "page_id", F.sha2("menu", 256).alias("digest"))
    best = listed.join(menus, "page_id").groupBy("url", "batch_no").agg(F.max(fetch).alias("new"))
    # A url has at most one row per batch here.
    held = F.max("new").over(Window.partitionBy("url").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1))
    same = F.col("new.digest") == F.col("held.digest")
    outcome = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.struct("new.fetched_at", "new.page_id") <= F.struct("held.fetched_at", "held.page_id"), "stale")
        .when(same, "menu_same")
        .otherwise("menu_changed")
    )
    names = ["inserted", "menu_changed", "menu_same", "stale"]
    outcomes = best.withColumn("held", held).groupBy("batch_no", outcome.alias("outcome")).count()
    outcomes = outcomes.groupBy("batch_no").agg(*[F.sum(F.when(F.col("outcome") == n, F.col("count"))).alias(n) for n in names])
    usable = is_usable(F.col("http_status"), F.col("html"), F.col("content_type"))
    found = listed.join(pages.select("page_id", F.coalesce(usable, F.lit(False)).alias("usable")), "page_id", "left")
    found = found.groupBy("batch_no").agg(F.count("usable").alias("pages"), F.count(F.when(~F.col("usable"), 1)).alias("unusable"))
    return found.join(outcomes, "batch_no", "left").fillna(0, names).select("batch_no", "pages", "unusable", *names)


def nav_changes_between_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Urls fetched at least twice, with how many distinct menus their fetches carried."""
    usable = usable_pages(_pages(spark, root))
    menus = build_menus(usable, keep=("url", "fetched_at"))
    per_url = menus.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct(F.sha2("menu", 256)).alias("menus"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    per_url = per_url.where("fetches >= 2").withColumn("changed", F.col("menus") > 1)
    return per_url.select("url", "fetches", "menus", "changed", "first_at", "last_at")


def menu_changes(pages: DataFrame) -> DataFrame:
    """Per site and day, how many urls were fetched again and how many of them had another menu than before.

    A usable fetch is compared with the usable fetch of the same url directly
    before it, so a menu that changes and later changes back counts both times.
    The row of a site without a day counts each url once over all days.
    """
    menus = build_menus(usable_pages(pages), keep=("url", "site_id", "fetched_at", "page_id"))
    menus = menus.select("url", "site_id", "fetched_at", "page_id", F.sha2("menu", 256).alias("digest"))
    fetches = ordered_scan(menus, ["url"], "fetched_at", "page_id", {"before": ("last_before", F.col("digest"))}, MONTH_US)
    again = fetches.where(F.col("before").isNotNull()).withColumn("day", utc_date(F.col("fetched_at")))
    changed = F.max((F.col("digest") != F.col("before")).cast("long")).alias("changed")
    counts = [F.count(F.lit(1)).alias("refetched_urls"), F.sum("changed").alias("changed_urls")]
    by_day = again.groupBy("site_id", "day", "url").agg(changed)
    by_site = by_day.groupBy("site_id", "url").agg(F.max("changed").alias("changed")).groupBy("site_id").agg(*counts)
    return by_day.groupBy("site_id", "day").agg(*counts).unionByName(by_site.withColumn("day", F.lit(None).cast("date")))


def nav_menu_changes_by_site(spark: SparkSession, root: str) -> DataFrame:
    """When each site's navigation menus changed between fetches, to date template rollouts."""
    return menu_changes(_pages(spark, root))


# -- reachability ------------------------------------------------------------------


@F.pandas_udf(T.StringType())
def resolve_href(base: pd.Series, href: pd.Series) -> pd.Series:
    """Resolve each href against its page url (RFC 3986), dropping the fragment."""
    return pd.Series([None if h is None or b is None else resolve(b, h) for b, h in zip(base, href)], dtype=object)


def broken_targets(checks: DataFrame) -> DataFrame:
    """Addresses whose latest check failed: ``url``, its ``status``, and ``broken_since``, the first failure of the current streak.

    A check fails without an answer or with a status of 400 or more. Streaks start where the check before did not
    fail; the latest start is the current one. Repeated rows and their order change nothing.
    """
    failed = F.coalesce(F.col("status") >= 400, F.lit(True))
    checks = checks.select("url", "checked_at", "status", failed.alias("failed"))
    checks = checks.withColumn("_tie", F.lit(0))
    checks = ordered_scan(checks, ["url"], "checked_at", "_tie", {"_before": ("last_before", F.col("failed"))}, MONTH_US)
    starts = F.when(F.col("failed") & ~F.coalesce("_before", F.lit(False)), F.col("checked_at"))
    latest = F.max(F.struct("checked_at", "failed", "status")).alias("latest")
    per_url = checks.groupBy("url").agg(latest, F.max(starts).alias("broken_since"))
    return per_url.where("latest.failed").select("url", "latest.status", "broken_since")


def broken_link_report(spark: SparkSession, root: str) -> DataFrame:
    """Links on each site's current pages whose target no longer answers, and since when."""
    pages = _pages(spark, root)
    current = latest_fetches(pages).select("page_id", "site_id", F.col("url").alias("base"))
    facts = read_pages(usable_pages(pages).select("page_id", "html"))
    hrefs = F.transform("links", lambda link: F.regexp_replace(link["href"], r"^\s+|\s+$", ""))
    hrefs = F.filter(hrefs, lambda href: ~href.rlike(r"\s"))  # null hrefs go too
    links = facts.select("page_id", F.explode(hrefs).alias("href")).groupBy("page_id", "href").count()
    targets = links.join(current, "page_id").select("site_id", "page_id", "count", resolve_href("base", "href").alias("url"))
    found = targets.where(F.col("url").rlike("^https?://")).join(broken_targets(read_table(spark, root, "link_checks")), "url")
    per_page = found.groupBy("site_id", "url", "page_id", "status", "broken_since").agg(F.sum("count").alias("links"))
    per_site = per_page.groupBy("site_id", "url", "status", "broken_since").agg(F.sum("links").alias("links"), F.count("*").alias("pages"))
    return per_site.select("site_id", "url", "links", "pages", "status", "broken_since")


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Corpus pages that no chain of same-site links from the site's entry page reaches."""
    shared_dir(spark)
    nodes = latest_fetches(_pages(spark, root)).select("site_id", "url", "page_id")
    nodes = cut_lineage(nodes)
    facts = read_pages(_pages(spark, root).select("page_id", "html"))
    hrefs = facts.select("page_id", F.explode("links.href").alias("href")).where(F.col("href").isNotNull())
    src = nodes.select("page_id", F.col("site_id"), F.col("url").alias("src"))
    resolved = hrefs.join(src, "page_id").select("site_id", "src", resolve_href("src", "href").alias("dst"))
    dst = nodes.select("site_id", F.col("url").alias("dst"))
    edges = cut_lineage(resolved.join(dst, ["site_id", "dst"]).select("src", "dst").dropDuplicates())

    entry = nodes.groupBy("site_id").agg(F.min(F.struct(F.length("url").alias("n"), "url")).alias("e"))
    reached = cut_lineage(entry.select(F.col("e.url").alias("url")))
    frontier = reached
    while True:
        step = frontier.join(edges, frontier["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
        new = cut_lineage(step.join(reached, "url", "left_anti"))
        if new.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(new))
        frontier = new
    return nodes.join(reached, "url", "left_anti").select("site_id", "url", "page_id")


def nav_link_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and clicking views per menu link of each page, counted inside the slide-out panel."""
    facts = read_pages(_pages(spark, root).select("page_id", "html"))
    menu_links = nav_links_of(facts).where(F.col("href").isNotNull()).select("page_id", "href").dropDuplicates()
    panel_clicks = clicks(spark, root).where(F.col("area") == "panel").select("event_id", "view_id", "page_id", "href")
    per_link = panel_clicks.dropDuplicates(["event_id"]).groupBy("page_id", "href").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("view_id").alias("views")
    )
    out = menu_links.join(per_link, ["page_id", "href"], "left")
    return out.select(
        "page_id", "href", F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("views", F.lit(0)).alias("views")
    )
