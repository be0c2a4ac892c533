"""Jobs over crawl batches and link checks against plain versions that go row by row."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from conftest import data_dir

from webloom.functions.urls import resolve
from webloom.operators.pages import extract_links
from webloom.plans import corpus as C
from webloom.plans.pages import nav_menu_build
from webloom.sources.storage import latest_version, output_path
from webloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def usable(page: dict) -> bool:
    return page["http_status"] == 200 and bool((page["html"] or "").strip()) and (page["content_type"] or "").lower().startswith("text/html")


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_batch_replay(spark, root):
    pages = {p["page_id"]: p for p in table(root, "site_pages")}
    menus = {r.page_id: r.menu for r in nav_menu_build(spark, root).collect()}
    batches = defaultdict(set)
    for r in table(root, "page_batches"):
        batches[r["batch_no"]].add(r["page_id"])
    held: dict[str, tuple] = {}
    expected = set()
    for batch in sorted(batches):
        known = [pages[i] for i in batches[batch] if i in pages]
        best: dict[str, tuple] = {}
        for p in filter(usable, known):
            best[p["url"]] = max(best.get(p["url"], (datetime.min.replace(tzinfo=p["fetched_at"].tzinfo), 0)), (p["fetched_at"], p["page_id"]))
        counts = dict.fromkeys(("inserted", "menu_changed", "menu_same", "stale"), 0)
        for url, fetch in best.items():
            if url in held and fetch <= held[url]:
                counts["stale"] += 1
                continue
            same = url in held and menus[fetch[1]] == menus[held[url][1]]
            counts["inserted" if url not in held else "menu_same" if same else "menu_changed"] += 1
            held[url] = fetch
        expected.add((batch, len(known), sum(not usable(p) for p in known), *counts.values()))
    got = C.nav_menu_batch_replay(spark, root)
    assert {tuple(r) for r in got.collect()} == expected
    final = spark.read.parquet(latest_version(spark, output_path(spark, "nav_menu_replayed", root))).collect()
    assert {r.url: (r.page_id, r.menu) for r in final} == {url: (fetch[1], menus[fetch[1]]) for url, fetch in held.items()}


def test_broken_links(spark, root):
    checks = defaultdict(dict)
    for r in table(root, "link_checks"):
        checks[r["url"]][r["checked_at"]] = r["status"]
    broken = {}
    for url, log in checks.items():
        since = None
        for at in sorted(log):
            failed = log[at] is None or log[at] >= 400
            since = (since or at) if failed else None
        if since:
            broken[url] = (log[max(log)], since.timestamp())
    current = {}
    for p in filter(usable, table(root, "site_pages")):
        current[p["url"]] = max(current.get(p["url"], p), p, key=lambda p: (p["fetched_at"], p["page_id"]))
    pages = {p["page_id"]: p for p in current.values()}
    links = defaultdict(list)
    for r in extract_links(read_table(spark, root, "site_pages")).collect():
        href = (r.href or "").strip()
        if r.page_id in pages and r.href is not None and not re.search(r"\s", href):
            url = resolve(pages[r.page_id]["url"], href)
            if url in broken and re.match("https?://", url):
                links[pages[r.page_id]["site_id"], url].append(r.page_id)
    expected = {(*key, len(ids), len(set(ids)), *broken[key[1]]) for key, ids in links.items()}
    got = C.broken_link_report(spark, root).collect()
    assert {(r.site_id, r.url, r.links, r.pages, r.status, r.broken_since.timestamp()) for r in got} == expected
    assert len(got) == len(expected)


def test_repeated_and_unordered_checks_change_nothing(spark):
    rows = [("a", datetime(2024, 1, d), s) for d, s in [(1, 500), (2, 200), (3, 404), (40 - 20, None)]] + [("b", datetime(2024, 1, 1), 500), ("b", datetime(2024, 5, 1), 200)]
    for order in (rows, rows[::-1] + rows):
        found = C.broken_targets(spark.createDataFrame(order, "url string, checked_at timestamp, status int").repartition(3)).collect()
        assert [tuple(r) for r in found] == [("a", None, datetime(2024, 1, 3))]
