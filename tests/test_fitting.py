"""Fitted bands against all possible splits of small made-up histograms."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from webloom.operators.fitting import best_cuts, fit_bands
from webloom.plans import bands


def spread(widths, loads, ends) -> float:
    total = 0.0
    for start, end in zip([0, *ends[:-1]], ends):
        w, n = widths[start:end].astype(float), loads[start:end]
        total += float((n * (w - np.average(w, weights=n)) ** 2).sum())
    return total


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_as_good_as_the_best_of_all_splits(seed):
    rng = np.random.default_rng(seed)
    m, k = int(rng.integers(1, 14)), int(rng.integers(1, 6))
    widths = np.sort(rng.choice(np.arange(300, 2000), m, replace=False))
    loads = rng.integers(1, 10 ** int(rng.integers(1, 9)), m)
    ends = best_cuts(widths, loads, k)
    k = min(k, m)
    assert len(ends) == k and ends[-1] == m and (np.diff(ends, prepend=0) > 0).all()
    least = min(spread(widths, loads, [*cut, m]) for cut in itertools.combinations(range(1, m), k - 1))
    assert spread(widths, loads, ends) <= least * 1.0001 + 1e-3


def test_many_widths():
    widths = np.arange(1, 100_001)
    ends = best_cuts(widths, np.ones(len(widths), int), 4)
    assert np.abs(ends - [25_000, 50_000, 75_000, 100_000]).max() <= 1


def test_odd_readings_are_left_out(spark):
    rows = [(1, 360.9), (1, 360.0), (1, None), (1, float("nan")), (1, 0.5), (1, 100_001.0), (1, 900.0), (2, 5.0), (3, None)]
    found = fit_bands(spark.createDataFrame(rows, "theme long, w double"), "theme", F.col("w"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, None, 360, 2, 360.0), (1, 2, 361, None, 1, 900.0), (2, 1, None, None, 1, 5.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_load_is_in_one_band(spark, folder):
    root = data_dir(folder)
    found = bands.theme_band_fit(spark, root)
    widths = bands.loads(spark, root).where("theme_id is not null and floor(viewport_w) between 1 and 100000 and not isnan(viewport_w)")
    joined = widths.join(found, "theme_id").where("(lo is null or floor(viewport_w) >= lo) and (hi is null or floor(viewport_w) <= hi)")
    counted = {(r["theme_id"], r["band_no"]): r["count"] for r in joined.groupBy("theme_id", "band_no").count().collect()}
    assert counted == {(r["theme_id"], r["band_no"]): r["loads"] for r in found.collect()}
    assert sum(counted.values()) == widths.count() > 0
