"""Approximate queries stay within their stated error of the exact answers, on whole tables."""

from __future__ import annotations

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from webloom.operators.events import lightbox_views
from webloom.operators.pages import nav_links_of, read_pages
from webloom.plans import events as E
from webloom.plans import pages as P


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request):
    return data_dir(request.param)


def _within(estimate, exact, frac=0.05):
    return abs(estimate - exact) <= math.ceil(frac * exact)


def test_daily_sessions(spark, root):
    ev = E.events(spark, root).where(F.col("ts").isNotNull())
    ev = ev.join(E.page_sites(spark, root).select("page_id", "site_id"), "page_id")
    exact = ev.groupBy("site_id", E.utc_date(F.col("ts")).alias("day")).agg(F.countDistinct("session_id").alias("n"))
    got = E.approx_daily_sessions_by_site(spark, root).join(exact, ["site_id", "day"], "full").collect()
    assert got and all(r.sessions is not None and r.n is not None and _within(r.sessions, r.n) for r in got)


def test_distinct_nav_hrefs(spark, root):
    facts = read_pages(P._pages(spark, root), keep=("page_id", "site_id"))
    nav = nav_links_of(facts, keep=("site_id",)).where(F.col("href").isNotNull())
    exact = nav.groupBy("site_id").agg(F.countDistinct("href").alias("n"))
    got = P.approx_distinct_nav_hrefs_by_site(spark, root).join(exact, "site_id", "full").collect()
    assert got and all(_within(r.hrefs, r.n) for r in got)


def test_dwell_quantiles(spark, root):
    views = lightbox_views(E.events(spark, root)).where(F.col("dwell_us").isNotNull())
    views = views.join(E.page_sites(spark, root).select("page_id", "site_id"), "page_id")
    values = {}
    for r in views.select("site_id", "dwell_us").collect():
        values.setdefault(r.site_id, []).append(r.dwell_us)
    got = E.approx_lightbox_dwell_quantiles(spark, root).collect()
    assert {r.site_id for r in got} == set(values)
    for r in got:
        vals = values[r.site_id]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_us), (0.9, r.p90_us)):
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n


def test_top_media(spark, root):
    counts = lightbox_views(E.events(spark, root)).groupBy("href").count().collect()
    c = {r.href: r["count"] for r in counts}
    n = sum(c.values())
    got = {r.href: r.opens for r in E.approx_top_media_hrefs(spark, root).collect()}
    assert len(got) == min(20, len(c))
    assert all(abs(got[h] - c[h]) <= 0.001 * n for h in got)
    twentieth = sorted(c.values(), reverse=True)[min(20, len(c)) - 1]
    assert all(h in got for h, v in c.items() if v > twentieth + 0.002 * n)


def test_panel_dwell_by_band(spark, root):
    closed = E.panel_visibility_episodes(spark, root).where(F.col("duration_us").isNotNull())
    rows = closed.join(E.view_bands(spark, root), "view_id", "left").select("band", "duration_us").collect()
    values = {}
    for r in rows:
        values.setdefault(r.band, []).append(r.duration_us)
    got = E.panel_dwell_by_band(spark, root).collect()
    assert {r.band for r in got} == set(values)
    for r in got:
        vals = values[r.band]
        n = len(vals)
        assert r.episodes == n
        for q, v in ((0.5, r.p50_us), (0.9, r.p90_us)):
            assert sum(1 for x in vals if x < v) <= (q + 0.01) * n
            assert sum(1 for x in vals if x <= v) >= (q - 0.01) * n
