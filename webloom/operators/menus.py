"""The flat slide-out menu the template's menu helper builds from a page's nav links.

Each nav link becomes ``<a class="link depth-D" target="T" href="H"><span
class="indent-D"></span>TEXT</a>``, missing attributes left out, and the links
are joined in document order without a separator. The menu is built from the
per-page link array with ``transform`` and ``array_join``, inside the JVM and
without grouping, so a page's menu never needs a shuffle.

Crawled pages are untrusted, so the default escapes ``& < > "``; the template
itself inserts the text as it is (``escape=False``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.operators.pages import read_pages


def escape_markup(col: Column) -> Column:
    """Escape ``& < > "`` as HTML entities (``&`` first)."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def _menu_item(link: Column, escape: bool) -> Column:
    esc = escape_markup if escape else (lambda c: c)
    depth = link["depth"].cast("string")
    target = F.when(link["target"].isNotNull(), F.concat(F.lit(' target="'), esc(link["target"]), F.lit('"')))
    href = F.when(link["href"].isNotNull(), F.concat(F.lit(' href="'), esc(link["href"]), F.lit('"')))
    return F.concat(
        F.lit('<a class="link depth-'),
        depth,
        F.lit('"'),
        F.coalesce(target, F.lit("")),
        F.coalesce(href, F.lit("")),
        F.lit('><span class="indent-'),
        depth,
        F.lit('"></span>'),
        esc(F.coalesce(link["text"], F.lit(""))),
        F.lit("</a>"),
    )


def menu_columns(links: Column, escape: bool = True) -> tuple[Column, Column]:
    """``(n_links, menu)`` from an array of link structs (``in_nav``, ``depth``, ``href``, ``target``, ``text``)."""
    nav = F.filter(links, lambda link: link["in_nav"])
    items = F.transform(nav, lambda link: _menu_item(link, escape))
    return F.size(nav).alias("n_links"), F.array_join(items, "").alias("menu")


def build_menus(pages: DataFrame, escape: bool = True, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per page: ``keep`` columns, ``n_links`` and the flat ``menu`` ('' without links)."""
    facts = read_pages(pages, keep=keep)
    n_links, menu = menu_columns(F.col("links"), escape)
    return facts.select(*keep, n_links, menu)


def flatten_nav(links: DataFrame, pages: DataFrame, escape: bool = True) -> DataFrame:
    """``(page_id, n_links, menu)`` for every page of ``pages`` from a table of its nav links.

    ``links`` has ``page_id, pos, depth, href, target, text``; a page's links
    are gathered in ``pos`` order (one page's links are bounded by its size)
    and pages without links get ``n_links = 0`` and ``''``. When the links come
    from the same pages, :func:`build_menus` gives the same result without the
    grouping shuffle.
    """
    item = F.struct("pos", "depth", "href", "target", "text", F.lit(True).alias("in_nav"))
    grouped = links.groupBy("page_id").agg(F.array_sort(F.collect_list(item)).alias("links"))
    n_links, menu = menu_columns(F.col("links"), escape)
    per_page = grouped.select("page_id", n_links, menu)
    out = pages.select("page_id").join(per_page, "page_id", "left")
    return out.select(
        "page_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("menu", F.lit("")).alias("menu")
    )
