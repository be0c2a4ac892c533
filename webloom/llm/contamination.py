"""Benchmark passages inside documents, found by Wu-Manber search over words.

All windows of the benchmark's texts are searched at once. A table tells for each
pair of words how far the search may skip, because no window can end sooner; where
it may not skip, the windows that end in that pair are compared in full.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import struct_of, values

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; letters A to Z count as lower case.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: Words per block of windows that is searched at once; a larger benchmark takes several blocks.
BLOCK_WORDS = 500_000

_FOUND = pa.schema([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
_FOUND_TYPE = "struct<n_words:long,starts:array<long>,ends:array<long>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds windows of one length in a list of words."""

    def __init__(self, size: int, windows: dict[tuple, list[str]]):
        self.size, self.block = size, min(2, size)
        self.far = size - self.block + 1
        self.skips: dict[tuple, int] = {}
        self.ends: dict[tuple, dict[tuple, list[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                pair = window[end - self.block : end]
                self.skips[pair] = min(self.skips.get(pair, self.far), size - end)
            self.ends[window[-self.block :]][window] = items

    def __call__(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """The start of every occurring window, in order, and the items it belongs to."""
        end, skips, far, block = self.size, self.skips, self.far, self.block
        while end <= len(words):
            pair = tuple(words[end - block : end])
            skip = skips.get(pair, far)
            if not skip:
                items = self.ends[pair].get(tuple(words[end - self.size : end]))
                if items:
                    yield end - self.size, items
                skip = 1
            end += skip


def compile_windows(items: list[tuple[str, list[bytes]]], size: int) -> list[WindowSearch]:
    """Searches for all windows of ``size`` words of the items; an item of fewer words is one window."""
    by_size: dict[int, dict[tuple, list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, words in items:
        n = min(size, len(words))
        for at in range(len(words) - n + 1) if n else ():
            owners = by_size[n][tuple(words[at : at + n])]
            if item not in owners:
                owners.append(item)
    return [WindowSearch(n, windows) for n, windows in by_size.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items in blocks of a bounded number of words."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        block.append((item, words_of(text)))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _searcher(sent: Broadcast):
    """Column function: add the finds of one block of windows to those of the blocks before."""

    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(values(texts), values(before), strict=True):
            words = words_of(text)
            spans = list(zip(old["starts"], old["ends"], strict=True)) if old else []
            items = set(old["items"]) if old else set()
            for finder in sent.value:
                for start, owners in finder(words):
                    spans.append((start, start + finder.size))
                    items.update(owners)
            spans = merged(spans)
            rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(items)))
        return struct_of(rows, _FOUND)

    return search


def with_passages(docs: DataFrame, benchmark: DataFrame, column: str, size: int = 10) -> DataFrame:
    """Add to ``docs`` a struct of the benchmark passages in ``text``.

    It holds ``n_words``, the word positions at which passages start and end
    (``starts``, ``ends``) and the ``items`` found. Documents are never moved: each
    block of the benchmark is sent to them, and its finds join those of the blocks
    before.
    """
    spark = docs.sparkSession
    found = F.lit(None).cast(_FOUND_TYPE)
    for block in _blocks(benchmark):
        search = _searcher(spark.sparkContext.broadcast(compile_windows(block, size)))
        found = F.arrow_udf(search, _FOUND_TYPE)(F.col("text").cast("binary"), found)
    return docs.withColumn(column, found)


def _digest(lists: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(",".join(items).encode()).hexdigest() for items in values(lists)], pa.string())


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Report how much of each text of ``docs (doc_id, text)`` repeats texts of ``benchmark (item_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window of ``size`` consecutive item words),
    ``n_items``, ``items_sha256`` (of the sorted item ids, joined by commas),
    ``contaminated`` and ``items``. Null and empty texts have no words and match
    nothing, on either side. Rows that repeat an item id are one item; items
    without an id count together as ``null``.
    """
    found = with_passages(docs.select("doc_id", "text"), benchmark, "_found", size).select("doc_id", "_found.*")
    hit = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.arrow_udf(_digest, "string")("items").alias("items_sha256"), (hit > 0).alias("contaminated"), "items",
    )
