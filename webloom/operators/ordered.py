"""Running sums and carried values over ordered rows of a key, without a hot task.

Event-log rules are sequential per key (a page view, a gallery): "the latest
touch start", "toggles since the last hide", "the next accepted attempt".
A plain ``Window.partitionBy(key)`` puts every row of a key into one task, and
one kiosk view can hold a large share of the whole log. :func:`ordered_scan`
instead splits each key into time buckets (one minute by default):

1. rows are hash-partitioned by ``(key, bucket)`` and scanned with windows
   inside each bucket;
2. a per-``(key, bucket)`` summary (a total, a last or a first value) is
   aggregated and scanned across the buckets of a key, which is a small table;
3. the two are joined back on ``(key, bucket)``.

The result is exact; no task holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys are split into one-minute buckets: a minute of even the busiest key is
# small enough for one task, and a key's buckets stay few enough to scan.
BUCKET_US = 60_000_000
BUCKET = "_bucket"
# The key columns as one struct: never null itself, so that rows with a null key
# meet by plain equality and one hash partitioning serves windows and joins.
KEY = "_key"

# Kinds of running value:
#   sum          running sum of the expression up to and including the row
#   sum_before   running sum over the rows strictly before
#   last         last non-null value at or before the row
#   last_before  last non-null value strictly before the row
#   next         first non-null value strictly after the row
#   switch       whether a switch that starts off is on before the row; the expression says what each row
#                does to it: 'show', 'hide', 'toggle', or null for nothing
KINDS = ("sum", "sum_before", "last", "last_before", "next", "switch")


def with_bucket(df: DataFrame, ts: str, bucket_us: int = BUCKET_US) -> DataFrame:
    """Add the time bucket column used to split keys (kept if the caller already set one).

    A caller may set ``_bucket`` itself to any long that never decreases along
    the order, such as a range of positions sized to the key's row count.
    """
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)).cast("long"))


def ordered_scan(
    df: DataFrame,
    key: list[str],
    ts: str,
    tie: str,
    specs: dict[str, tuple[str, Column]],
    bucket_us: int = BUCKET_US,
    dedupe: str | None = None,
) -> DataFrame:
    """Add one column per spec ``name -> (kind, expression)``, ordered by ``(ts, tie)`` within ``key``.

    ``ts`` must not be null. See :data:`KINDS` for the kinds. With ``dedupe``,
    one row per value of that column is kept first (copies of a row share key
    and time, so this needs no shuffle of its own).

    The input is shuffled once by ``(key, bucket)``; the in-bucket windows and
    the per-bucket summary both read that one shuffle, so chained scans do not
    recompute each other's work.
    """
    df = with_bucket(df, ts, bucket_us)
    columns = [F.col(f"{KEY}.{c}").alias(c) if c in key else F.col(c) for c in df.columns]
    # Only the struct is shuffled, and no null bucket is left to filter, so that
    # windows and summary need the same shuffle and Spark makes it once.
    df = df.withColumns({KEY: F.struct(*key), BUCKET: F.coalesce(BUCKET, F.lit(0))}).drop(*key)
    part = [BUCKET, KEY]
    df = df.repartition(*part)
    if dedupe:
        df = df.dropDuplicates([*part, dedupe])
    df = df.select(*columns, KEY)
    inside = Window.partitionBy(*part).orderBy(ts, tie)
    # Looking ahead is looking back in descending order: Spark keeps a running
    # value for that, where a frame that ends at the last row is read anew per row.
    backwards = Window.partitionBy(*part).orderBy(F.desc(ts), F.desc(tie))
    frames = {
        "sum": inside.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "sum_before": inside.rowsBetween(Window.unboundedPreceding, -1),
        "last": inside.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "last_before": inside.rowsBetween(Window.unboundedPreceding, -1),
        "next": backwards.rowsBetween(Window.unboundedPreceding, -1),
    }
    across = Window.partitionBy(KEY)
    earlier = across.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    later = across.orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)

    values = {f"_v_{name}": expr for name, (_, expr) in specs.items()}
    df = df.withColumns(values)
    # A switch is on after an odd number of turns since it was off. Setting it notes its state less the turns so
    # far, so that adding the turns at any later row gives the state there; all of it counts modulo two.
    turns = {
        f"_n_{name}": F.coalesce(F.sum((F.col(f"_v_{name}") == "toggle").cast("long")).over(frames["sum"]), F.lit(0))
        for name, (kind, _) in specs.items()
        if kind == "switch"
    }
    df = df.withColumns(turns)
    in_bucket, summary, carried, carried_sets, final = {}, [], {}, {}, {}
    for name, (kind, _) in specs.items():
        if kind not in KINDS:
            raise ValueError(f"unknown scan kind {kind!r}")
        v = F.col(f"_v_{name}")
        w, s, c = f"_w_{name}", f"_s_{name}", f"_c_{name}"
        stamped = F.when(v.isNotNull(), F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"), v.alias("v")))
        if kind in ("sum", "sum_before"):
            in_bucket[w] = F.sum(v).over(frames[kind])
            summary.append(F.sum(v).alias(s))
            carried[c] = F.sum(s).over(earlier)
            final[name] = F.coalesce(F.col(w), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))
        elif kind in ("last", "last_before"):
            in_bucket[w] = F.last(v, ignorenulls=True).over(frames[kind])
            summary.append(F.max(stamped)["v"].alias(s))
            carried[c] = F.last(s, ignorenulls=True).over(earlier)
            final[name] = F.coalesce(F.col(w), F.col(c))
        elif kind == "switch":
            n, past = F.col(f"_n_{name}"), f"_p_{name}"
            is_set = F.when(v.isin("show", "hide"), (v == "show").cast("long") - n)
            in_bucket[w] = F.last(is_set, ignorenulls=True).over(frames["last_before"])
            stamped = F.when(is_set.isNotNull(), F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"), is_set.alias("v")))
            summary += [F.max(stamped)["v"].alias(s), F.max(n).alias(f"_t_{name}")]
            carried[past] = F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0))
            carried_sets[c] = F.coalesce(F.last(F.col(s) - F.col(past), ignorenulls=True).over(earlier), F.lit(0)) + F.col(past)
            before = n - F.coalesce((v == "toggle").cast("long"), F.lit(0))
            final[name] = (F.coalesce(F.col(w), F.col(c)) + before) % 2 != 0
        else:
            in_bucket[w] = F.last(v, ignorenulls=True).over(frames[kind])
            summary.append(F.min(stamped)["v"].alias(s))
            carried[c] = F.last(s, ignorenulls=True).over(later)
            final[name] = F.coalesce(F.col(w), F.col(c))

    scanned = df.withColumns(in_bucket)
    carry = [*carried, *carried_sets]
    sums = df.groupBy(*part).agg(*summary).withColumns(carried).withColumns(carried_sets).select(*part, *carry)
    return scanned.join(sums, part).withColumns(final).drop(*values, *turns, *in_bucket, *carry, KEY)


def toggle_state(
    df: DataFrame,
    key: list[str],
    ts: str,
    tie: str,
    action: Column,
    bucket_us: int = BUCKET_US,
    dedupe: str | None = None,
    extra: dict[str, tuple[str, Column]] | None = None,
) -> DataFrame:
    """Add ``shown_before`` and ``shown_after`` for a two-state switch driven by ``action``.

    ``action`` is ``'show'``, ``'hide'``, ``'toggle'`` or null (no effect); a key
    starts hidden. ``extra`` specs of :func:`ordered_scan` ride along in the same scan.
    """
    df = df.withColumn("_act", action)
    specs = {"shown_before": ("switch", F.col("_act")), **(extra or {})}
    df = ordered_scan(df, key, ts, tie, specs, bucket_us, dedupe)
    after = (
        F.when(F.col("_act") == "show", True)
        .when(F.col("_act") == "hide", False)
        .when(F.col("_act") == "toggle", ~F.col("shown_before"))
        .otherwise(F.col("shown_before"))
    )
    return df.withColumn("shown_after", after).drop("_act")
