"""What clicking a link does, and link-level measures.

The rules come from the template's click handlers: a link to ``.jpg``,
``.gif``, ``.png`` or ``.mp4`` opens in the lightbox; a link that is missing,
``#`` or ``#<panel id>`` does nothing; otherwise ``target="_blank"`` opens a new
window and anything else navigates in place. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Media the lightbox opens: these four extensions, case-sensitive, at the very
# end (Java's ``$`` would also match before a final newline, ``\z`` does not).
MEDIA_PATTERN = r"\.(jpg|gif|png|mp4)\z"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_media(href: Column) -> Column:
    """True when ``href`` ends in a lightbox media extension; false for null."""
    return F.coalesce(href.rlike(MEDIA_PATTERN), F.lit(False))


def is_inert(href: Column, panel_id: Column) -> Column:
    """True when clicking does nothing: no href, ``''``, ``#`` or ``#<panel id>``."""
    return href.isNull() | (href == "") | (href == "#") | F.coalesce(href == F.concat(F.lit("#"), panel_id), F.lit(False))


def link_action(href: Column, target: Column, panel_id: Column) -> Column:
    """``inert``, ``new_window`` (target exactly ``_blank``) or ``same_window``."""
    return (
        F.when(is_inert(href, panel_id), "inert")
        .when(F.coalesce(target == "_blank", F.lit(False)), "new_window")
        .otherwise("same_window")
    )


def classify_links(links: DataFrame, panel_id: str | None = None, panel_col: str | None = None) -> DataFrame:
    """Add ``is_media`` and ``action`` to link rows (``href``, ``target``).

    The panel id whose self-link does nothing is either one literal
    ``panel_id`` for all rows, or read per row from the column ``panel_col``
    (for link rows joined to their site); with neither, only missing, empty
    and ``#`` hrefs are inert.
    """
    panel = F.col(panel_col) if panel_col else F.lit(panel_id).cast("string")
    return links.withColumn("is_media", is_media(F.col("href"))).withColumn(
        "action", link_action(F.col("href"), F.col("target"), panel)
    )


def url_host(href: Column) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` href; null for other hrefs."""
    rest = F.regexp_extract(href, r"(?i)^https?://([^/?#:]*)", 1)
    return F.when(href.rlike(r"(?i)^https?://"), F.translate(rest, _UPPER, _LOWER))
