"""Named width ranges ("bands"): labelling, filtering and media conditions.

A band holds a width ``w`` when ``lo <= w <= hi``, a null bound being open.
Bounds are whole numbers, so a fractional width between two bands is in
neither. Bands may overlap, so labelling can return several rows per input
row.

Fixed band sets are literal arrays, so labelling them is a projection
(``filter`` + ``explode_outer``) with no join at all; filtering by one band
turns into literal comparisons that Parquet scans push down. Band tables of any
size are joined by equality: on the theme, or on the range of values that a
width lies in, cut so that each range touches a similar share of the bands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Band = tuple[str, int | None, int | None]

# Breakpoints the page script declares: name, inclusive min width, inclusive max width.
SCRIPT_BANDS: list[Band] = [
    ("xxsmall", None, 360),
    ("xsmall", 361, 480),
    ("small", 481, 736),
    ("medium", 737, 980),
    ("large", 981, 1280),
    ("xlarge", 1281, 1680),
    ("default", 1681, None),
]

# Breakpoints the stylesheet declares; 1681-1920 is in both xlarge and default.
STYLE_BANDS: list[Band] = [
    ("xxsmall", None, 360),
    ("xsmall", 361, 480),
    ("small", 481, 736),
    ("medium", 737, 1152),
    ("large", 1153, 1280),
    ("xlarge", 1281, 1920),
    ("default", 1681, None),
]

OPS = ("eq", "gte", "lte", "gt", "lt", "not")

RANGES = 128  # ranges that the bounds of a band table are cut into


def holds(w: Column, lo: Column, hi: Column) -> Column:
    """``lo <= w <= hi`` with null bounds open; null when ``w`` is null."""
    return (lo.isNull() | (w >= lo)) & (hi.isNull() | (w <= hi))


def _literal_bands(bands: list[Band]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(name).alias("band"), F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"))
            for name, lo, hi in bands
        ]
    )


def band_names(w: Column, bands: list[Band]) -> Column:
    """Array of the names of the fixed ``bands`` that hold ``w`` (empty for null ``w``)."""
    matching = F.filter(_literal_bands(bands), lambda b: F.coalesce(holds(w, b["lo"], b["hi"]), F.lit(False)))
    return F.transform(matching, lambda b: b["band"])


def first_band(w: Column, bands: list[Band]) -> Column:
    """Name of the first of the fixed ``bands`` holding ``w``, or null."""
    return F.get(band_names(w, bands), 0)


def _range_of(value: Column, cuts: list[float], first: int = 0) -> Column:
    """How many of the sorted ``cuts`` are at or below ``value``: a binary search written as nested conditions."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    below, above = _range_of(value, cuts[:mid], first), _range_of(value, cuts[mid + 1 :], first + mid + 1)
    return F.when(value < F.lit(cuts[mid]), below).otherwise(above)


def assign_bands(df: DataFrame, col: str, bands: list[Band] | DataFrame) -> DataFrame:
    """Add ``band``: one row per band holding ``col``; a row in no band (or null) keeps one row with null.

    ``bands`` is a list of ``(band, lo, hi)``, which becomes a literal array and
    needs no join, or a DataFrame with those columns and any number of rows. The
    table's bounds are cut into ranges at their quantiles; a band stands once in each range it touches
    and a value lies in one, so they meet by equality and only bands nearby are compared.
    """
    if isinstance(bands, DataFrame):
        bounds = bands.select(F.explode(F.array(F.col("lo").cast("double"), F.col("hi").cast("double"))).alias("bound"))
        found = bounds.dropna().approxQuantile("bound", [i / RANGES for i in range(1, RANGES)], 0.1 / RANGES)
        cuts = sorted(set(found))
        first = F.when(F.col("lo").isNull(), 0).otherwise(_range_of(F.col("lo").cast("double"), cuts))
        last = F.when(F.col("hi").isNull(), len(cuts)).otherwise(_range_of(F.col("hi").cast("double"), cuts))
        b = bands.where(F.coalesce(F.col("lo") <= F.col("hi"), F.lit(True))).select(
            F.col("band"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.explode(F.sequence(first, last)).alias("_in")
        )
        rows = df.withColumn("_range", F.when(F.col(col).isNotNull(), _range_of(F.col(col).cast("double"), cuts)))
        met = (F.col("_range") == F.col("_in")) & holds(F.col(col), F.col("_lo"), F.col("_hi"))
        return rows.join(b, met, "left").drop("_range", "_in", "_lo", "_hi")
    return df.withColumn("band", F.explode_outer(band_names(F.col(col), bands)))


def band_predicate(w: Column, lo: int | None, hi: int | None, op: str) -> Column:
    """Condition that ``w`` is in, above, below or outside the band ``[lo, hi]`` (null bounds open)."""
    never = F.lit(False)
    if op == "eq":
        parts = ([w >= lo] if lo is not None else []) + ([w <= hi] if hi is not None else [])
    elif op == "gte":
        parts = [w >= lo] if lo is not None else []
    elif op == "lte":
        parts = [w <= hi] if hi is not None else []
    elif op == "gt":
        parts = [w >= hi + 1] if hi is not None else [never]
    elif op == "lt":
        parts = [w <= lo - 1] if lo is not None else [never]
    elif op == "not":
        sides = ([w <= lo - 1] if lo is not None else []) + ([w >= hi + 1] if hi is not None else [])
        parts = [sides[0] | sides[1]] if len(sides) == 2 else sides or [never]
    else:
        raise ValueError(f"unknown band operator {op!r}; expected one of {OPS}")
    cond = w.isNotNull()
    for part in parts:
        cond = cond & part
    return cond


def filter_by_band(df: DataFrame, col: str, bands: list[Band] | DataFrame, band: str, op: str = "eq") -> DataFrame:
    """Keep rows whose ``col`` is in (``eq``), at or above, above, at or below, below, or outside a band.

    Null values are dropped. The condition is built from literal bounds, so a
    Parquet scan below it receives it as a pushed filter.
    """
    if isinstance(bands, DataFrame):
        found = [(r.lo, r.hi) for r in bands.where(F.col("band") == band).select("lo", "hi").take(1)]
    else:
        found = [(lo, hi) for name, lo, hi in bands if name == band]
    if not found:
        raise ValueError(f"unknown band {band!r}")
    lo, hi = found[0]
    return df.where(band_predicate(F.col(col), lo, hi, op))


def theme_bands(breakpoints: DataFrame) -> DataFrame:
    """Distinct ``(theme_id, band, lo, hi)`` rows of a breakpoint table (copies removed)."""
    return breakpoints.dropDuplicates(["theme_id", "band"]).select("theme_id", "band", "lo", "hi")


def assign_theme_bands(df: DataFrame, col: str, bands: DataFrame) -> DataFrame:
    """Add ``band`` from per-theme ``bands`` keyed by ``df.theme_id``; unmatched rows keep one null band."""
    b = bands.select("theme_id", F.col("band"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    cond = (df["theme_id"] == b["theme_id"]) & holds(df[col], b["_lo"], b["_hi"])
    return df.join(b, cond, "left").select(df["*"], b["band"])


def media_condition(op: Column, lo: Column, hi: Column) -> Column:
    """The ``@media`` condition a stylesheet build emits for a band query.

    ``op`` is one of ``eq gte lte gt lt not`` and ``lo``/``hi`` the band's
    bounds. A null bound drops its part; ``gt`` above an open top and ``lt``
    below an open bottom can never match (``max-width: -1px``); a band open at
    both ends gives ``screen``.
    """

    def px(c: Column) -> Column:
        return F.concat(c.cast("string"), F.lit("px"))

    s = "screen and "
    min_lo = F.concat(F.lit(s + "(min-width: "), px(lo), F.lit(")"))
    max_hi = F.concat(F.lit(s + "(max-width: "), px(hi), F.lit(")"))
    above_hi = F.concat(F.lit(s + "(min-width: "), px(hi + 1), F.lit(")"))
    below_lo = F.concat(F.lit(s + "(max-width: "), px(lo - 1), F.lit(")"))
    never = F.lit(s + "(max-width: -1px)")
    both = lo.isNotNull() & hi.isNotNull()
    return (
        F.when(lo.isNull() & hi.isNull(), F.lit("screen"))
        .when(op == "eq", F.when(both, F.concat(min_lo, F.lit(" and (max-width: "), px(hi), F.lit(")"))).otherwise(F.coalesce(min_lo, max_hi)))
        .when(op == "gte", F.coalesce(min_lo, F.lit("screen")))
        .when(op == "lte", F.coalesce(max_hi, F.lit("screen")))
        .when(op == "gt", F.coalesce(above_hi, never))
        .when(op == "lt", F.coalesce(below_lo, never))
        .when(op == "not", F.when(both, F.concat(below_lo, F.lit(", "), above_hi)).otherwise(F.coalesce(below_lo, above_hi)))
    )


def media_ranges(op: Column, lo: Column, hi: Column) -> tuple[Column, Column, Column, Column]:
    """The media condition of :func:`media_condition` as two alternative width ranges.

    Returns ``(min1, max1, min2, max2)``; a width matches when it is in
    ``[min1, max1]`` or in ``[min2, max2]``, null ends being open. The second
    range is used only by ``not``; an unused range is ``[1, 0]`` (empty).
    """
    neg = F.lit(-1).cast("long")
    none = F.lit(None).cast("long")
    empty = (F.lit(1).cast("long"), F.lit(0).cast("long"))
    open_all = lo.isNull() & hi.isNull()
    min1 = (
        F.when(open_all, none)
        .when(op.isin("eq", "gte"), lo)
        .when(op == "gt", hi + 1)
        .when((op == "not") & lo.isNull(), hi + 1)
        .otherwise(none)
    )
    max1 = (
        F.when(open_all, none)
        .when(op.isin("eq", "lte"), hi)
        .when(op == "gt", F.when(hi.isNull(), neg))
        .when(op == "lt", F.coalesce(lo - 1, neg))
        .when(op == "not", lo - 1)
        .otherwise(none)
    )
    use2 = (op == "not") & lo.isNotNull() & hi.isNotNull()
    min2 = F.when(use2, hi + 1).otherwise(empty[0])
    max2 = F.when(use2, none).otherwise(empty[1])
    return min1, max1, min2, max2


def parse_band_query(query: Column) -> tuple[Column, Column]:
    """Split a breakpoint query such as ``<=small`` into ``(op, band)``; read as written."""
    op = (
        F.when(query.startswith(">="), "gte")
        .when(query.startswith("<="), "lte")
        .when(query.startswith(">"), "gt")
        .when(query.startswith("<"), "lt")
        .when(query.startswith("!"), "not")
        .when(query.isNotNull(), "eq")
    )
    cut = F.when(op.isin("gte", "lte"), 3).when(op.isin("gt", "lt", "not"), 2).otherwise(1)
    band = F.when(query.isNotNull(), query.substr(cut, F.length(query) + 1))
    return op, band
