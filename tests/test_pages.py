"""Page parsing, menus and link rules: hand cases and whole-table consistency."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from webloom.functions.html5 import read_page
from webloom.operators import pages as reading
from webloom.operators.links import classify_links
from webloom.operators.menus import build_menus, flatten_nav
from webloom.operators.pages import extract_images, extract_links, extract_nav_links
from webloom.plans import pages as P

NAV = (
    '<nav><ul><li><a href="/a">A</a></li><li><a>B</a><ul><li><a href="/c" target="_blank"><b>C</b>&amp;D</a></li>'
    '<!-- <li><a href="/x">X</a></li> --></ul></li></ul></nav>'
)


def links(html):
    return [row[:5] for row in read_page(html)[0]]


def test_nav_hand_case():
    assert links(NAV) == [(0, 0, "/a", None, "A"), (1, 0, None, None, "B"), (2, 1, "/c", "_blank", "C&D")]


def test_no_rows_for_empty_and_script_only():
    assert read_page(None) == ([], [], [], [])
    assert read_page("") == ([], [], [], [])
    assert links('<script>var s = "<a href=\'/x\'>x</a>";</script>') == []


def test_tokenizer_edges():
    # Upper case, unquoted and single-quoted attributes, first of a repeated attribute, entities.
    assert links("<A HREF=/u TARGET='_self' href=/v>T&#8217;s</A>") == [(0, 0, "/u", "_self", "T’s")]
    # An empty href or target counts as missing.
    assert links('<a href="" target="">x</a>') == [(0, 0, None, None, "x")]
    # A page cut off inside a tag keeps what came before; the unfinished tag is dropped.
    assert links('<ul><li><a href="/1">one</a><li><a href="/2') == [(0, 0, "/1", None, "one")]
    # An unclosed comment hides the rest of the page.
    assert links('<a href="/1">one</a><!-- <a href="/2">two</a>') == [(0, 0, "/1", None, "one")]
    # Template contents are not part of the document; style contents are text.
    assert links("<template><a href=/t>t</a></template><style>a{}</style><a href=/k>k</a>") == [(0, 0, "/k", None, "k")]
    # Text keeps its line breaks and tabs, with CR LF normalized.
    assert links("<a href=/n>a\r\n\tb</a>")[0][4] == "a\n\tb"


def test_tree_construction_edges():
    # An omitted </li> is implied by the next <li>, so depth stays right.
    assert [l[1] for l in links("<ul><li><a>1</a><ul><li><a>2</a><li><a>3</a></ul><li><a>4</a></ul>")] == [0, 1, 1, 0]
    # An unclosed anchor is closed by the next one, and reopened by text after a list item closes.
    assert links("<ul><li><a href=/x>x</li><li>y</ul>") == [(0, 0, "/x", None, "x"), (1, 0, "/x", None, "y")]
    assert links("<a href=1>one<a href=2>two") == [(0, 0, "1", None, "one"), (1, 0, "2", None, "two")]


def test_images_hand_cases():
    html = (
        '<span class="image fill" data-position="top"><img src="h.jpg"></span>'
        '<div class="gallery"><a href="f.png"><img src="t.png"></a></div>'
        '<span class="image"><img src="n.jpg"></span>'
        '<div class="gallery"><div><a href="w.png"><img src="w.png"></a></div></div>'
        '<span class="image" data-position=""><picture><img src="p.jpg"></picture></span>'
    )
    assert read_page(html)[1] == [
        (0, "image", "h.jpg", "top", None),
        (1, "gallery", "t.png", "center", "f.png"),
        (2, "image", None, "", None),
    ]
    # An unclosed <b> is reconstructed inside the gallery, so its anchor is no longer a direct child.
    assert read_page('<p><b>x<div class="gallery">\n<a href="f.png"><img src="t.png"></a></div>')[1] == []


def test_form_fields():
    html = (
        '<form id="contact"><input type="text" name="name" placeholder="Name">'
        '<input type="SUBMIT" value="Send"><input type="email" name="email">'
        '<textarea name="msg" placeholder="Say &amp; more"><a>not a link</a></textarea></form>'
        '<input name="outside">'
    )
    assert read_page(html)[2] == [
        (0, "contact", "name", "text", "Name"),
        (1, "contact", "email", "email", None),
        (2, "contact", "msg", "textarea", "Say & more"),
    ]


def _pages(spark, rows):
    # Made-up pages for the test.
    return spark.createDataFrame(rows, "page_id long, site_id long, html string")


def test_spark_operators_match_reader(spark):
    html = NAV + '<a href="a.jpg">j</a><a href="#menu">m</a><a href="#first">f</a><a href="/x" target="_BLANK">x</a>'
    df = _pages(spark, [(1, 7, html), (2, 7, None), (3, 7, "")])
    got = [tuple(r) for r in extract_links(df).orderBy("page_id", "pos").collect()]
    assert got == [(1,) + row[:5] for row in read_page(html)[0]]
    nav = extract_nav_links(df).collect()
    assert [r.pos for r in nav] == [0, 1, 2]
    classified = classify_links(extract_links(df), panel_id="menu")
    actions = {r.href: (r.is_media, r.action) for r in classified.collect()}
    assert actions["a.jpg"] == (True, "same_window")
    assert actions["#menu"] == (False, "inert")
    assert actions["#first"] == (False, "same_window")
    assert actions["/c"] == (False, "new_window")
    assert actions["/x"] == (False, "same_window")
    assert extract_images(df).count() == 0


def test_media_rule(spark):
    hrefs = ["a.jpg", "a.mp4", "a.jpeg", "a.JPG", "a.png?x=1", "a.png ", "a.gif\n", None]
    df = spark.createDataFrame([(h,) for h in hrefs], "href string").withColumn("target", F.lit(None).cast("string"))
    got = classify_links(df.withColumn("site_panel", F.lit("menu")), panel_col="site_panel").collect()
    assert [r.is_media for r in got] == [True, True, False, False, False, False, False, False]


def test_flatten_nav_matches_array_menus(spark):
    df = _pages(spark, [(1, 1, NAV), (2, 1, None), (3, 1, '<nav><a href="/q?a=1&amp;b=2">&lt;b&gt;</a></nav>')])
    from_links = {tuple(r) for r in flatten_nav(extract_nav_links(df), df).collect()}
    from_arrays = {tuple(r) for r in build_menus(df).collect()}
    assert from_links == from_arrays


def test_menu_format(spark):
    df = _pages(spark, [(1, 1, NAV), (2, 1, None), (3, 1, '<nav><a href="/q?a=1&amp;b=2">&lt;b&gt;</a></nav>')])
    plain = {r.page_id: (r.n_links, r.menu) for r in build_menus(df, escape=False).collect()}
    third = '<a class="link depth-1" target="_blank" href="/c"><span class="indent-1"></span>C&D</a>'
    assert plain[1][0] == 3 and plain[1][1].endswith(third)
    assert plain[2] == (0, "")
    escaped = {r.page_id: r.menu for r in build_menus(df).collect()}
    assert escaped[3] == '<a class="link depth-0" href="/q?a=1&amp;b=2"><span class="indent-0"></span>&lt;b&gt;</a>'


def test_whole_table_counts(spark):
    root = data_dir("sf0.01")
    rows = pq.read_table(f"{root}/site_pages.parquet", columns=["page_id", "html"]).to_pylist()
    facts = [read_page(r["html"]) for r in rows]
    assert P.extract_links(spark, root).count() == sum(len(f[0]) for f in facts)
    assert P.extract_nav_links(spark, root).count() == sum(sum(1 for l in f[0] if l[5]) for f in facts)
    assert P.extract_images(spark, root).count() == sum(len(f[1]) for f in facts)
    assert P.nav_menu_unescaped(spark, root).count() == len(rows)
    reach = P.nav_link_reach(spark, root).agg(F.sum("links")).first()[0]
    assert reach == sum(sum(1 for l in f[0] if l[5]) for f in facts)


def test_character_references_in_attributes():
    # In an attribute, a reference without ';' before '=' or a letter stays as written.
    assert links('<a href="/q?a=1&copy=2&amp;b=3&reg">&copy 2024</a>') == [(0, 0, "/q?a=1&copy=2&b=3®", None, "© 2024")]


def test_newline_after_pre_and_nul():
    assert links("<pre>\n<a href=/p>p\x00q</a></pre>") == [(0, 0, "/p", None, "pq")]


def test_ids_of_html_and_body():
    assert read_page("<html id=page><body id=top><a href='#top'>up</a>")[3] == ["page", "top"]


def test_table_cells_end_where_the_next_starts():
    rows = links("<table><tr><td><a href=/1>one<td>two<tr><td><a href=/2>three</table><a href=/4>four</a>")
    assert [(r[2], r[4]) for r in rows] == [("/1", "one"), ("/2", "three"), ("/4", "four")]
    nested = links("<table><td><table><td><a href=/in>in</table><a href=/out>out</a></table>")
    assert [(r[2], r[4]) for r in nested] == [("/in", "in"), ("/out", "out")]


def test_content_between_cells_moves_before_the_table():
    rows = links("<table><tr><td><a href=/cell>cell</a></td><a href=/moved>moved</a></tr></table>")
    assert [r[2] for r in rows] == ["/moved", "/cell"]
    assert [r[4] for r in links("<table><a href=/x>x<tr><td>cell</td></tr>y</table>z")][0] == "x"
    assert [r[2] for r in links("<td><a href=/stray>no table</td>")] == ["/stray"]


def test_form_between_table_and_row_holds_no_cells():
    assert read_page("<table><form id=f><tr><td><input name=n></td></tr></form></table>")[2] == []
    inside = read_page("<table><tr><td><form id=f><input name=n></form></table><form id=g><input name=m></form>")[2]
    assert [(f[1], f[2]) for f in inside] == [("f", "n"), ("g", "m")]


def test_large_batches_are_read_in_small_parts(monkeypatch):
    read = []
    monkeypatch.setattr(reading, "read_page", lambda html: read.append(html) or read_page(html))
    html = [f"<a href=/{i} id=i{i}>x</a>" for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": html})
    parts = reading._reader(["page_id"])([batch])
    rows = next(parts).to_pylist()
    assert len(read) == len(rows) <= 100  # the first facts leave before the other pages are read
    for part in parts:
        rows += part.to_pylist()
    assert [(r["page_id"], r["links"][0]["href"], r["ids"]) for r in rows] == [(i, f"/{i}", [f"i{i}"]) for i in range(1000)]
