"""Menu changes between fetches, on small made-up pages."""

from datetime import date, datetime

from webloom.plans.corpus import menu_changes


def _page(page_id, url, day, link, status=200):
    html = f'<nav><a href="/{link}">{link}</a></nav>'
    return page_id, 1, url, datetime(2024, 5, day, 12), status, "text/html", html


def test_changes_are_counted_against_the_fetch_before(spark):
    rows = [
        _page(1, "/a", 1, "one"),
        _page(2, "/a", 2, "two"),
        _page(3, "/a", 2, "one"),  # same time: the larger page id is later
        _page(4, "/a", 3, "broken", status=500),
        _page(5, "/a", 4, "one"),
        _page(6, "/b", 1, "one"),
        _page(7, "/b", 4, "one"),
        _page(8, "/c", 4, "one"),
    ]
    schema = "page_id long, site_id long, url string, fetched_at timestamp, http_status int, content_type string, html string"
    found = {(r.site_id, r.day): (r.refetched_urls, r.changed_urls) for r in menu_changes(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(1, date(2024, 5, 2)): (1, 1), (1, date(2024, 5, 4)): (2, 0), (1, None): (2, 1)}
