"""Facts pulled out of crawled pages: links, image slots, form fields, element ids.

Each page is parsed once, inside ``mapInArrow``, into one row that carries
arrays of its links, image slots, form fields and ids
(:func:`read_pages`). The per-kind tables are plain ``inline`` explodes of
those arrays, and per-page outputs such as the menu
(:mod:`webloom.operators.menus`) are built from the arrays with Spark's
higher-order functions, so no page-level result needs a shuffle.

Only ``page_id`` and ``html`` (plus any other columns the caller keeps) cross
into Python; project before calling, so the scan reads no other columns.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webloom.functions.html5 import read_page

LINK = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("in_nav", T.BooleanType()),
    ]
)
IMAGE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("src", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("full_href", T.StringType()),
    ]
)
FIELD = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("form_id", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("placeholder", T.StringType()),
    ]
)
FACTS = {
    "links": T.ArrayType(LINK),
    "images": T.ArrayType(IMAGE),
    "fields": T.ArrayType(FIELD),
    "ids": T.ArrayType(T.StringType()),
}

_ARROW = {
    "links": pa.list_(
        pa.struct(
            [
                ("pos", pa.int32()),
                ("depth", pa.int32()),
                ("href", pa.string()),
                ("target", pa.string()),
                ("text", pa.string()),
                ("in_nav", pa.bool_()),
            ]
        )
    ),
    "images": pa.list_(
        pa.struct(
            [
                ("pos", pa.int32()),
                ("kind", pa.string()),
                ("src", pa.string()),
                ("position", pa.string()),
                ("full_href", pa.string()),
            ]
        )
    ),
    "fields": pa.list_(
        pa.struct(
            [
                ("pos", pa.int32()),
                ("form_id", pa.string()),
                ("field", pa.string()),
                ("type", pa.string()),
                ("placeholder", pa.string()),
            ]
        )
    ),
    "ids": pa.list_(pa.string()),
}
# A task holds the facts of this many pages as Python objects, however large Spark's batches are.
PAGES_AT_ONCE = 64
_NAMES = {
    "links": [f.name for f in LINK.fields],
    "images": [f.name for f in IMAGE.fields],
    "fields": [f.name for f in FIELD.fields],
}


def _reader(keep: list[str]):
    def read_part(part):
        out = {name: [] for name in FACTS}
        for html in part.column("html").to_pylist():
            links, images, fields, ids = read_page(html)
            for name, rows in (("links", links), ("images", images), ("fields", fields)):
                cols = _NAMES[name]
                out[name].append([dict(zip(cols, row)) for row in rows])
            out["ids"].append(ids)
        arrays = [part.column(c) for c in keep] + [pa.array(out[n], type=_ARROW[n]) for n in FACTS]
        return pa.RecordBatch.from_arrays(arrays, names=keep + list(FACTS))

    def read_batches(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield read_part(batch.slice(at, PAGES_AT_ONCE))
            pa.default_memory_pool().release_unused()

    return read_batches


def read_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Parse every page once: ``keep`` columns plus ``links``, ``images``, ``fields`` and ``ids`` arrays.

    ``pages`` needs ``html`` and the ``keep`` columns. Null or empty html gives
    empty arrays. Pages are parsed where they are read; their bodies never move.
    """
    keep = list(keep)
    src = pages.select(*keep, "html")
    schema = T.StructType(
        [src.schema[c] for c in keep] + [T.StructField(n, t) for n, t in FACTS.items()]
    )
    return src.mapInArrow(_reader(keep), schema)


def links_of(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor: ``page_id, pos, depth, href, target, text`` (plus ``keep`` columns)."""
    return facts.select("page_id", *keep, F.inline("links")).select(
        "page_id", "pos", "depth", "href", "target", "text", *keep
    )


def nav_links_of(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor inside a ``nav`` element, ``pos`` counting only those."""
    nav = F.filter("links", lambda link: link["in_nav"])
    return facts.select("page_id", *keep, F.posexplode(nav).alias("nav_pos", "link")).select(
        "page_id",
        F.col("nav_pos").cast("int").alias("pos"),
        "link.depth",
        "link.href",
        "link.target",
        "link.text",
        *keep,
    )


def extract_links(pages: DataFrame, within: str | None = None) -> DataFrame:
    """Every anchor of every page with its order, list depth, href, target and text.

    ``within='nav'`` keeps only anchors inside a ``nav`` element and numbers
    them among themselves, as calling the menu helper on the nav does.
    """
    if within is None:
        return links_of(read_pages(pages))
    if within != "nav":
        raise ValueError(f"unknown root element {within!r}; expected None or 'nav'")
    return nav_links_of(read_pages(pages))


def extract_nav_links(pages: DataFrame) -> DataFrame:
    """The anchors inside nav elements of every page, the input of the slide-out menu."""
    return nav_links_of(read_pages(pages))


def extract_images(pages: DataFrame) -> DataFrame:
    """Every positioned image and gallery thumbnail, with the full-size link a gallery opens."""
    return read_pages(pages).select("page_id", F.inline("images"))


def extract_form_fields(pages: DataFrame) -> DataFrame:
    """Every field of every form a page carries, with its name, type and placeholder."""
    return read_pages(pages).select("page_id", F.inline("fields"))
