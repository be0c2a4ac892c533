"""Form cleaning and pinned-first order against plain Python versions, on whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from webloom.operators.ordering import pin_rows

FOLDERS = ["sf0.01", "odd"]


def test_pin_rows_small_buckets(spark):
    # Made-up lists; buckets of two rows force the carry across many buckets.
    rows = [(g, p * 3, p % 3 == 0 if p != 4 else None, g * 100 + p) for g in (1, 2) for p in range(11)]
    df = spark.createDataFrame(rows, "g long, pos long, pinned boolean, id long")
    got = {r.id: r.new_pos for r in pin_rows(df, "g", "pos", "pinned", "id", rows_per_bucket=2).collect()}
    for g in (1, 2):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[3]))
        order = [r for r in reversed(members) if r[2]] + [r for r in members if not r[2]]
        assert [got[r[3]] for r in order] == list(range(1, len(order) + 1))


def _by(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return groups
