"""Band labelling, filtering and media conditions: hand cases and brute force over whole tables."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from webloom.operators.bands import SCRIPT_BANDS, STYLE_BANDS, assign_bands, filter_by_band, media_condition
from webloom.plans import bands as B

WIDTHS = [360.0, 360.5, 361.0, None, 1000.0, 1700.0, 1921.0, 100.0]


def _holds(w, lo, hi):
    return w is not None and (lo is None or w >= lo) and (hi is None or w <= hi)


def _pred(w, lo, hi, op):
    if w is None:
        return False
    return {
        "eq": _holds(w, lo, hi),
        "gte": lo is None or w >= lo,
        "lte": hi is None or w <= hi,
        "gt": hi is not None and w >= hi + 1,
        "lt": lo is not None and w <= lo - 1,
        "not": (lo is not None and w <= lo - 1) or (hi is not None and w >= hi + 1),
    }[op]


@pytest.fixture(scope="module")
def widths(spark):
    return spark.createDataFrame([(i, w) for i, w in enumerate(WIDTHS)], "id long, w double")


def test_assign_hand_cases(widths):
    script = {(r.id, r.band) for r in assign_bands(widths, "w", SCRIPT_BANDS).collect()}
    assert {(0, "xxsmall"), (1, None), (2, "xsmall"), (3, None), (4, "large"), (5, "default")} <= script
    style = {(r.id, r.band) for r in assign_bands(widths, "w", STYLE_BANDS).collect()}
    assert {(4, "medium"), (5, "default"), (5, "xlarge")} <= style
    assert len(style) == len(WIDTHS) + 1


def test_assign_from_a_small_table(spark, widths):
    table = spark.createDataFrame([*STYLE_BANDS, ("all", None, None), ("none", 9, 3)], "band string, lo long, hi long")
    got = sorted(assign_bands(widths, "w", table).collect(), key=str)
    expected = [
        (i, w, name) for i, w in enumerate(WIDTHS) for name, lo, hi in [*STYLE_BANDS, ("all", None, None)] if _holds(w, lo, hi)
    ]
    expected.append((3, None, None))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    empty = assign_bands(widths, "w", table.limit(0)).collect()
    assert len(empty) == len(WIDTHS) and all(r.band is None for r in empty)


def test_assign_from_a_large_table_compares_only_bands_nearby(spark):
    bands = spark.range(20_000).select(
        F.concat(F.lit("b"), "id").alias("band"),
        F.when(F.col("id") % 5000 != 0, F.col("id") * 7 % 90_001).alias("lo"),
        F.when(F.col("id") % 5000 != 1, F.col("id") * 7 % 90_001 + F.col("id") % 40).alias("hi"),
    )
    # A third of all rows has one width.
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 1920.0).otherwise(F.col("id") * 31 % 95_000 + F.col("id") % 2 / 2).alias("w"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        labelled = assign_bands(rows, "w", bands)
        plan = labelled._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.id, r.band) for r in labelled.collect())
    finally:
        spark.conf.set(setting, before)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    ranges = [(b.band, b.lo, b.hi) for b in bands.collect()]
    lo = np.array([-np.inf if b[1] is None else b[1] for b in ranges])
    hi = np.array([np.inf if b[2] is None else b[2] for b in ranges])
    expected = [(r.id, ranges[i][0]) for r in rows.collect() for i in np.flatnonzero((lo <= r.w) & (r.w <= hi))]
    assert got == sorted(expected)


@pytest.mark.parametrize("op", ["eq", "gte", "lte", "gt", "lt", "not"])
@pytest.mark.parametrize("band", ["xxsmall", "medium", "default"])
def test_filter_all_ops(widths, op, band):
    lo, hi = next((lo, hi) for name, lo, hi in STYLE_BANDS if name == band)
    got = sorted(r.id for r in filter_by_band(widths, "w", STYLE_BANDS, band, op).collect())
    assert got == [i for i, w in enumerate(WIDTHS) if _pred(w, lo, hi, op)]


def test_filter_pushes_down(spark):
    plan = B.filter_band_eq(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "viewport_w" in plan.split("PushedFilters")[1][:400]


def test_unknown_band_and_op(widths):
    with pytest.raises(ValueError):
        filter_by_band(widths, "w", STYLE_BANDS, "huge")
    with pytest.raises(ValueError):
        filter_by_band(widths, "w", STYLE_BANDS, "small", "between")


def test_media_strings(spark):
    rows = [
        ("eq", 481, 736), ("lte", 481, 736), ("gt", 481, 736), ("not", 481, 736), ("lt", None, 360),
        ("gte", None, 360), ("gt", 1681, None), ("not", 1681, None), ("eq", None, None),
    ]
    df = spark.createDataFrame(rows, "op string, lo long, hi long")
    got = [r[0] for r in df.select(media_condition(F.col("op"), F.col("lo"), F.col("hi"))).collect()]
    assert got == [
        "screen and (min-width: 481px) and (max-width: 736px)",
        "screen and (max-width: 736px)",
        "screen and (min-width: 737px)",
        "screen and (max-width: 480px), screen and (min-width: 737px)",
        "screen and (max-width: -1px)",
        "screen",
        "screen and (max-width: -1px)",
        "screen and (max-width: 1680px)",
        "screen",
    ]


@pytest.fixture(scope="module")
def width_rows():
    root = data_dir("sf0.01")
    rows = pq.read_table(f"{root}/ui_events.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["event_type"] in ("load", "resize") and r["ts"] is not None and r["event_id"] not in seen:
            seen.add(r["event_id"])
            out.append(r)
    return root, out


@pytest.mark.parametrize(
    "job,band,op",
    [("filter_band_eq", "medium", "eq"), ("filter_band_gte", "default", "gte"), ("filter_band_lte", "xxsmall", "lte"),
     ("filter_band_gt", "xlarge", "gt"), ("filter_band_lt", "small", "lt"), ("filter_band_not", "xlarge", "not")],
)
def test_filter_jobs_brute_force(spark, width_rows, job, band, op):
    root, rows = width_rows
    lo, hi = next((lo, hi) for name, lo, hi in STYLE_BANDS if name == band)
    expected = sorted(r["event_id"] for r in rows if _pred(r["viewport_w"], lo, hi, op))
    assert sorted(r.event_id for r in getattr(B, job)(spark, root).collect()) == expected


def test_style_labels_brute_force(spark, width_rows):
    root, rows = width_rows
    expected = 0
    for r in rows:
        expected += max(1, sum(1 for _, lo, hi in STYLE_BANDS if _holds(r["viewport_w"], lo, hi)))
    assert B.assign_bands_style(spark, root).count() == expected


def test_theme_overlaps_brute_force(spark):
    root = data_dir("sf0.01")
    bands = {(r["theme_id"], r["band"]): (r["lo"], r["hi"]) for r in pq.read_table(f"{root}/theme_breakpoints.parquet").to_pylist()}
    expected = set()
    for (t, a), (la, ha) in bands.items():
        for (u, b), (lb, hb) in bands.items():
            if t != u or not a < b:
                continue
            lo = max([x for x in (la, lb) if x is not None], default=None)
            hi = min([x for x in (ha, hb) if x is not None], default=None)
            if lo is None or hi is None or lo <= hi:
                expected.add((t, a, b, lo, hi))
    got = {tuple(r) for r in B.theme_band_overlaps(spark, root).collect()}
    assert got == expected


def test_large_band_table(spark):
    bands = spark.range(20_000).selectExpr("concat('b', id) AS band", "id * 10 AS lo", "id * 10 + 9 AS hi")
    widths = spark.createDataFrame([(5.0,), (9.5,), (199_990.0,), (None,)], "w double")
    found = {r.w: r.band for r in assign_bands(widths, "w", bands).collect()}
    assert found == {5.0: "b0", 9.5: None, 199_990.0: "b19999", None: None}
    assert [r.w for r in filter_by_band(widths, "w", bands, "b19999").collect()] == [199_990.0]
