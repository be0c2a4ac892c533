"""Jobs over the crawled page corpus: link tables, menus, image slots, form fields and link reports.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables, and returns a DataFrame. Pages are parsed where their files are
read (:func:`webloom.operators.pages.read_pages`); per-page measures are
computed on the per-page arrays before anything is shuffled, and only small
per-page or per-link rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.operators.links import is_inert, is_media, link_action, url_host
from webloom.operators.menus import build_menus
from webloom.operators.pages import links_of, nav_links_of, read_pages
from webloom.sources.storage import output_path, write_table
from webloom.sources.tables import read_table

_RISKY = r'[&<>"]'


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages").select("page_id", "site_id", "html")


def _panels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites").select("site_id", "panel_id")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of every crawled page: order, list depth, href, target and text."""
    return links_of(read_pages(_pages(spark, root)))


def extract_nav_links(spark: SparkSession, root: str) -> DataFrame:
    """The anchors inside nav elements of every crawled page, numbered among themselves."""
    return nav_links_of(read_pages(_pages(spark, root)))


def nav_link_reach(spark: SparkSession, root: str) -> DataFrame:
    """Links that appear in the navigation of the most pages: pages and links per (href, depth)."""
    nav = nav_links_of(read_pages(_pages(spark, root)))
    return nav.groupBy("href", "depth").agg(
        F.countDistinct("page_id").alias("pages"), F.count(F.lit(1)).alias("links")
    )


def classify_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link flagged as media or not, and labelled inert, new_window or same_window."""
    links = links_of(read_pages(_pages(spark, root), keep=("page_id", "site_id")), keep=("site_id",))
    links = links.join(_panels(spark, root), "site_id", "left")
    return links.select(
        "page_id",
        "pos",
        "href",
        "target",
        is_media(F.col("href")).alias("is_media"),
        link_action(F.col("href"), F.col("target"), F.col("panel_id")).alias("action"),
    )


def extract_images(spark: SparkSession, root: str) -> DataFrame:
    """Every positioned image and gallery thumbnail, with the full-size link a gallery opens."""
    return read_pages(_pages(spark, root)).select("page_id", F.inline("images"))


def extract_form_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every form on every page: form id, name, type and placeholder."""
    return read_pages(_pages(spark, root)).select("page_id", F.inline("fields"))


def nav_menu_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store every page's escaped flat menu, one row per page (pages without html too)."""
    menus = build_menus(_pages(spark, root), escape=True)
    return write_table(menus, output_path(spark, "nav_menu", root))


def nav_menu_unescaped(spark: SparkSession, root: str) -> DataFrame:
    """Every page's flat menu exactly as the template writes it, text and attributes unescaped."""
    return build_menus(_pages(spark, root), escape=False)


def gallery_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per page: gallery thumbnails, how many open a viewable file, how many lack a thumbnail."""
    facts = read_pages(_pages(spark, root))
    slots = F.filter("images", lambda i: i["kind"] == "gallery")
    per_page = facts.select(
        "page_id",
        F.size(slots).cast("long").alias("slots"),
        F.size(F.filter(slots, lambda i: is_media(i["full_href"]))).cast("long").alias("media_slots"),
        F.size(F.filter(slots, lambda i: i["src"].isNull())).cast("long").alias("missing_src"),
    )
    return per_page.where("slots > 0")


def image_position_counts(spark: SparkSession, root: str) -> DataFrame:
    """Focal positions of positioned images across the corpus: images and pages per position."""
    images = read_pages(_pages(spark, root)).select("page_id", F.inline("images")).where("kind = 'image'")
    return images.groupBy("position").agg(
        F.count(F.lit(1)).alias("images"), F.countDistinct("page_id").alias("pages")
    )


def shared_nav_templates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct navigation menus per site and how many pages share the most common one."""
    menus = build_menus(_pages(spark, root), keep=("page_id", "site_id")).where("n_links > 0")
    per_menu = menus.groupBy("site_id", F.sha2("menu", 256).alias("menu_key")).agg(F.count(F.lit(1)).alias("n"))
    return per_menu.groupBy("site_id").agg(
        F.sum("n").alias("pages"), F.count(F.lit(1)).alias("menus"), F.max("n").alias("top_pages")
    )


def dangling_fragment_links(spark: SparkSession, root: str) -> DataFrame:
    """In-page links whose fragment names no element id of the page (nor the site's panel)."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    links = facts.select("page_id", "site_id", "ids", F.inline("links"))
    frag = links.where(F.col("href").startswith("#") & (F.length("href") > 1)).withColumn(
        "name", F.expr("substring(href, 2)")
    )
    frag = frag.where(~F.array_contains("ids", F.col("name")))
    frag = frag.join(_panels(spark, root), "site_id", "left")
    return frag.where(F.col("panel_id").isNull() | (F.col("name") != F.col("panel_id"))).select(
        "page_id", "pos", "href"
    )


def external_link_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Outside hosts each site links to: links, linking pages and links opening a new window."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    links = links_of(facts, keep=("site_id",)).withColumn("host", url_host(F.col("href")))
    links = links.where(F.col("host").isNotNull() & (F.col("host") != ""))
    # An http(s) href is never inert, so the panel id cannot change the action here.
    new_window = F.coalesce(F.col("target") == "_blank", F.lit(False))
    return links.groupBy("site_id", "host").agg(
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("page_id").alias("pages"),
        F.count(F.when(new_window, 1)).alias("new_window"),
    )


def nav_escape_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose menu links carry & < > or " that an unescaped menu would inject."""
    facts = read_pages(_pages(spark, root))
    nav = F.filter("links", lambda link: link["in_nav"])
    risky = F.filter(
        nav,
        lambda link: F.coalesce(link["text"].rlike(_RISKY), F.lit(False))
        | F.coalesce(link["href"].rlike(_RISKY), F.lit(False))
        | F.coalesce(link["target"].rlike(_RISKY), F.lit(False)),
    )
    per_page = facts.select(
        "page_id", F.size(risky).cast("long").alias("risky_links"), F.size(nav).cast("long").alias("n_links")
    )
    return per_page.where("risky_links > 0")


def media_link_share_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Per site: links, links straight to images or video, and their share."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    per_page = facts.select(
        "site_id",
        F.size("links").alias("links"),
        F.size(F.filter("links", lambda link: is_media(link["href"]))).alias("media_links"),
    ).where("links > 0")
    per_site = per_page.groupBy("site_id").agg(
        F.sum("links").alias("links"), F.sum("media_links").alias("media_links")
    )
    return per_site.withColumn("media_share", F.col("media_links") / F.col("links"))


def link_action_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per page: links by what a click does (inert, new window, same window)."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    facts = facts.join(_panels(spark, root), "site_id", "left")
    inert = F.filter("links", lambda link: is_inert(link["href"], F.col("panel_id")))
    new = F.filter(
        "links",
        lambda link: link_action(link["href"], link["target"], F.col("panel_id")) == "new_window",
    )
    n = F.size("links").cast("long")
    return facts.select(
        "page_id",
        n.alias("n_links"),
        F.size(inert).cast("long").alias("inert"),
        F.size(new).cast("long").alias("new_window"),
    ).withColumn("same_window", F.col("n_links") - F.col("inert") - F.col("new_window"))


def nav_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """How deep each site's navigation nests: nav links and pages per (site, depth)."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    nav = nav_links_of(facts, keep=("site_id",))
    per_page = nav.groupBy("site_id", "depth", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("site_id", "depth").agg(
        F.sum("n").alias("links"), F.count(F.lit(1)).alias("pages")
    )


def approx_distinct_nav_hrefs_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct navigation hrefs per site (HyperLogLog++, 1% relative error)."""
    facts = read_pages(_pages(spark, root), keep=("page_id", "site_id"))
    nav = nav_links_of(facts, keep=("site_id",)).where(F.col("href").isNotNull())
    return nav.groupBy("site_id").agg(F.approx_count_distinct("href", 0.01).alias("hrefs"))
