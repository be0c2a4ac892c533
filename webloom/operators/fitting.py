"""Breakpoint bands fitted to the widths that visitors really have.

The split of a set of widths into contiguous bands that minimises the squared distance of
all loads to the mean of their band. It is found exactly from a histogram of widths: the best split
of the narrowest ``j`` widths into ``b`` bands ends with one band and starts with a
best split into ``b - 1``. Sums up to each width give the cost of any band at once, and
the last cut only ever moves up as ``j`` grows, so few cuts need to be tried.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Widths beyond these are no screens. They bound the size of a histogram.
NARROWEST, WIDEST = 1, 100_000


def best_cuts(widths: np.ndarray, loads: np.ndarray, n_bands: int) -> np.ndarray:
    """Where each band ends (one after its last width), for ascending ``widths`` and how many ``loads`` each has."""
    x = (widths - np.average(widths, weights=loads)).astype(np.longdouble)
    zero = np.zeros(1, np.longdouble)
    n, s, q = (np.concatenate([zero, np.cumsum(loads * x**p)]) for p in range(3))

    def cost(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start])

    m = len(widths)
    ends = np.arange(1, m + 1)
    best = np.concatenate([zero, cost(np.zeros(m, int), ends)])
    best[0] = np.inf
    cuts = []
    for _ in range(min(n_bands, m) - 1):
        cut, new = np.zeros(m + 1, int), np.full(m + 1, np.inf, np.longdouble)
        step = 1 << m.bit_length()
        while step:
            at = np.arange(step, m + 1, 2 * step)
            low = cut[at - step]
            high = np.minimum(np.where(at + step <= m, cut[np.minimum(at + step, m)], m), at - 1)
            sizes = np.maximum(high - low, 0) + 1
            first = np.cumsum(sizes) - sizes
            start = np.arange(sizes.sum()) - np.repeat(first - low, sizes)
            total = best[start] + cost(start, np.repeat(at, sizes))
            if len(at):
                new[at] = np.minimum.reduceat(total, first)
                hit = np.flatnonzero(total == np.repeat(new[at], sizes))
                cut[at] = start[hit[np.searchsorted(hit, first)]]
            step //= 2
        best = new
        cuts.append(cut)
    found = [m]
    for cut in reversed(cuts):
        found.append(int(cut[found[-1]]))
    return np.array(found[::-1])


def fit_bands(readings: DataFrame, key: str, width: Column, n_bands: int = 7) -> DataFrame:
    """Propose bands for each ``key``: ``<key>, band_no, lo, hi, loads, mean_width``.

    Widths are cut down to whole pixels; those that are null, not a number or outside
    1 to 100,000 are left out. A key with fewer distinct widths gets one band for each. ``lo`` is null
    in the first band and ``hi`` in the last. Only a histogram per key is moved, never its readings.
    """
    pixels = F.when(~F.isnan(width), F.floor(width)).cast("long")
    histogram = readings.select(key, pixels.alias("width")).where(F.col("width").between(NARROWEST, WIDEST))
    histogram = histogram.groupBy(key, "width").agg(F.count("*").alias("loads"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("width")
        widths, loads = rows["width"].to_numpy(), rows["loads"].to_numpy()
        ends = best_cuts(widths, loads, n_bands)
        starts = np.concatenate([[0], ends[:-1]])
        bands = pd.DataFrame({key: rows[key].iloc[0], "band_no": np.arange(1, len(ends) + 1, dtype=np.int32)})
        highest = pd.array(widths[ends - 1], "Int64")
        bands["lo"], bands["hi"] = pd.Series(highest).shift(1) + 1, highest
        bands.loc[len(bands) - 1, "hi"] = pd.NA
        bands["loads"] = np.add.reduceat(loads, starts)
        bands["mean_width"] = np.add.reduceat(widths * loads.astype(float), starts) / bands["loads"]
        return bands

    kind = dict(readings.dtypes)[key]
    return histogram.groupBy(key).applyInPandas(fit, f"`{key}` {kind}, band_no int, lo long, hi long, loads long, mean_width double")
