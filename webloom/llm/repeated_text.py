"""Removing passages that occur earlier in the corpus, found with suffix arrays.

A byte is removed if it lies in a string of ``WIDTH`` bytes that also starts
earlier. To bring equal strings together without moving the whole corpus, each
string is filed under the smallest hash among its 32-byte substrings: equal strings
have equal keys, and neighbouring strings mostly share theirs, so that a text falls
into segments of some dozen strings with one key each.

Most segments have a key of their own and are done. Equal segments are compared by
digest; the earliest stays. Only where different segments share a key, or one
repeats a part of itself, can strings be equal without whole segments being so. Those segments are gathered in shards,
and a suffix array of each shard puts their equal strings side by side. A line that many texts share in different
surroundings can give one key more segments than a shard holds. Their strings are compared by digest, one by one, so
that no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored, struct_of, values
from webloom.llm.contamination import merged
from webloom.llm.keyfilter import KeyFilter
from webloom.llm.suffixes import common_prefixes, suffix_array

#: Bytes of a string that counts as repeated, and of the substrings that choose its key.
WIDTH, GRAM = 100, 32
#: Most strings in a segment, and bytes of segments in a shard.
LONGEST, SHARD = 4096, 500_000
_PIECE = 1 << 20
_MIX = [np.uint64(m | 1) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of every substring of ``GRAM`` bytes."""
    gram = data.astype(np.uint64)
    for shift in (1, 2, 4):
        gram = (gram[:-shift] << np.uint64(8 * shift)) | gram[shift:]
    for shift, a, b in ((8, _MIX[0], _MIX[1]), (16, _MIX[2], _MIX[3])):
        gram = gram[:-shift] * a + (gram[shift:] ^ (gram[shift:] >> np.uint64(31))) * b
    return ((gram ^ (gram >> np.uint64(29))) * _MIX[0]) >> np.uint64(1)


def sliding(pick: np.ufunc, numbers: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring numbers."""
    span = 1
    while 2 * span <= width:
        numbers = pick(numbers[:-span], numbers[span:])
        span *= 2
    return pick(numbers[: len(numbers) - (width - span)], numbers[width - span :])


def segments(text: bytes | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings with the same key: keys, starts, numbers of strings, and whether a run may repeat itself.

    A string's key is the smallest hash among its substrings. Equal strings in one
    run need two places with that same hash.
    """
    size, width = len(text or b""), WIDTH - GRAM + 1
    for at in range(0, size - WIDTH + 1, _PIECE):
        grams = gram_hashes(np.frombuffer(text, np.uint8, min(_PIECE + WIDTH - 1, size - at), at))
        keys = sliding(np.minimum, grams, width)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        lengths = np.diff(np.append(starts, len(keys)))
        edge = np.zeros(width - 1, np.uint64)
        chosen = grams[grams == sliding(np.maximum, np.concatenate([edge, keys, edge]), width)]
        twice = chosen[1:][chosen[1:] == chosen[:-1]]
        if lengths.max() > LONGEST:
            parts = -(-lengths // LONGEST)
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            ends = np.repeat(starts + lengths, parts)
            starts = np.repeat(starts, parts) + place * LONGEST
            lengths = np.minimum(ends - starts, LONGEST)
        own = keys[starts]
        again = np.isin(own, twice) if len(twice) else np.zeros(len(own), bool)
        yield own.astype(np.int64), starts + at, lengths, again


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all segments, with how many have them (one or more than one)."""
    found: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.minimum(counts, 2).astype(np.int8))], ["key", "n"])

    size = 0
    for batch in batches:
        for text in values(batch["text"]):
            for keys, _, _, again in segments(text):
                found += [keys, keys[again]]
                size += len(keys)
            if size > 1_000_000:
                yield counted()
                found, size = [], 0
    yield counted()


def _segments_of(wanted, with_data: bool):
    """Task function: the segments whose key may be wanted, as rows or, once each, with their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep, seen, out = wanted.value, set(), []
        names = ["key", "digest", "data"] if with_data else ["key", "digest", "again", "doc_id", "text_key", "start", "strings"]
        kinds = [pa.int64(), pa.binary()] + ([pa.binary()] if with_data else [pa.bool_()] + [pa.int64()] * 4)

        def batch_of() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text_key, text in zip(*(values(batch[c]) for c in ("doc_id", "text_key", "text")), strict=True):
                for found in segments(text):
                    at = np.flatnonzero(keep.may_have(found[0]))
                    for key, start, strings, again in zip(*(column[at].tolist() for column in found), strict=True):
                        data = text[start : start + strings + WIDTH - 1]
                        digest = xxhash.xxh3_128_digest(data)
                        if not with_data:
                            out.append((key, digest, again, doc_id, text_key, start, strings))
                        elif digest not in seen:
                            seen.add(digest)
                            out.append((key, digest, data))
                if len(out) >= 20_000:
                    yield batch_of()
                    out = []
            if len(seen) > 500_000:
                seen.clear()
        yield batch_of()

    return rows


def later_strings(parts: list[bytes], owners: list[int], starts: list[int]) -> list[list[tuple[int, int]]]:
    """For each part, the runs of its strings that also start earlier in another place.

    ``owners`` and ``starts`` say where a part lies: a smaller owner is earlier, then
    a smaller start.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    first = np.cumsum(sizes) - sizes
    order = suffix_array(text)
    equal = common_prefixes(text, order, WIDTH)[order] >= WIDTH
    group = np.cumsum(~equal)
    part = np.repeat(np.arange(len(parts)), sizes)
    offset = np.arange(len(text)) - first[part]
    real = offset <= sizes[part] - WIDTH
    rank = np.unique(np.array(owners), return_inverse=True)[1]
    time = (rank[part].astype(np.int64) << 40) + np.array(starts)[part] + offset
    time = np.where(real, time, np.iinfo(np.int64).max)[order]
    earliest = np.minimum.reduceat(time, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    later = np.zeros(len(text) + 1, bool)
    later[order] = (time > earliest[group - group[0]]) & real[order]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], later])))
    runs: list[list[tuple[int, int]]] = [[] for _ in parts]
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        while low < high:  # a run may go on in the next part
            p = int(part[low])
            end = min(high, int(first[p] + sizes[p]))
            runs[p].append((low - int(first[p]), end - int(first[p])))
            low = end
    return runs


def _compare(table: pa.Table) -> pa.Table:
    """Group function: the runs of later strings in the segments of one shard."""
    digests = table["digest"].to_pylist()
    runs = later_strings(*(table[c].to_pylist() for c in ("data", "doc_id", "start")))
    rows = [(d, low, high) for d, own in zip(digests, runs, strict=True) for low, high in own]
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["digest", "low", "high"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the segments by itself: its digest, the segment's, its place there and in the corpus."""
    kinds = {"string": pa.binary(), "digest": pa.binary(), "at": pa.int64(), "doc_id": pa.int64(), "start": pa.int64()}
    rows: list[tuple] = []

    def batch_of() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))

    for batch in batches:
        for digest, doc_id, start, data in zip(*(values(batch[c]) for c in ("digest", "doc_id", "start", "data")), strict=True):
            rows += [(xxhash.xxh3_128_digest(data[at : at + WIDTH]), digest, at, doc_id, start + at) for at in range(len(data) - WIDTH + 1)]
            if len(rows) >= 20_000:
                yield batch_of()
                rows = []
    yield batch_of()


def _runs(lists: pa.Array) -> pa.Array:
    """Column function: lists of numbers as runs of neighbouring ones."""
    out = []
    for numbers in values(lists):
        at = np.sort(np.array(numbers, np.int64))
        first = np.append(True, np.diff(at) > 1)
        out.append([{"low": low, "high": high + 1} for low, high in zip(at[first].tolist(), at[np.append(first[1:], True)].tolist(), strict=True)])
    return pa.array(out, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))


def _later_by_digest(placed: DataFrame) -> DataFrame:
    """The runs of later strings in each segment, as ``digest`` and ``runs``, without gathering the segments of a key."""
    strings = placed.select("digest", "doc_id", "start", "data").mapInArrow(_strings, "string binary, digest binary, at long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    repeated = strings.groupBy("string").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = strings.join(repeated, "string").where(place > F.col("earliest"))
    return later.groupBy("digest").agg(F.collect_list("at").alias("at")).select("digest", F.arrow_udf(_runs, "array<struct<low:long,high:long>>")("at").alias("runs"))


def _keyed(docs: DataFrame) -> tuple[Column, Column]:
    """Where a text stands in the order of the corpus, and what tells it from others with the same id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("text_key")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The byte ranges to remove: ``doc_id``, ``text_key`` (of the text) and ``spans``; null ids are the lowest number."""
    spark = docs.sparkSession
    texts = docs.select(*_keyed(docs), F.col("text").cast("binary").alias("text"))
    counts = texts.select("text").mapInArrow(_keys, "key long, n byte").groupBy("key").agg(F.sum("n").alias("n"))
    repeated = spark.sparkContext.broadcast(KeyFilter.of(counts.where("n > 1").select("key")))
    kind = "key long, digest binary, again boolean, doc_id long, text_key long, start long, strings long"
    rows = stored(texts.mapInArrow(_segments_of(repeated, False), kind), "segments")

    distinct = rows.groupBy("digest").agg(F.first("key").alias("key"), F.max("again").alias("again"), F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    distinct = stored(distinct, "distinct-segments")
    shared = distinct.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("key")
    mixed = spark.sparkContext.broadcast(KeyFilter.of(shared))
    data = texts.mapInArrow(_segments_of(mixed, True), "key long, digest binary, data binary").dropDuplicates(["digest"])
    placed = stored(data.drop("key").join(distinct.join(shared, "key", "left_semi").select("digest", "key", "first.*"), "digest"), "mixed-segments")
    sizes = stored(placed.groupBy("key").agg(F.sum(F.octet_length("data")).alias("size")), "key-sizes")
    shards = int((sizes.agg(F.sum("size")).first()[0] or 0) / SHARD) + 1
    crowded = F.broadcast(sizes.where(F.col("size") > SHARD).select("key"))  # at most one key per SHARD bytes
    later = (
        placed.join(crowded, "key", "left_anti")
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        .applyInArrow(_compare, "digest binary, low long, high long")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("low", "high")).alias("runs"))
        .unionByName(_later_by_digest(placed.join(crowded, "key", "left_semi")))
    )

    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("strings").alias("high")))
    is_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))
    found = distinct.join(stored(later, "later-strings"), "digest", "left").where("n > 1 or runs is not null").select("digest", "first", "runs")
    spans = rows.join(found, "digest").withColumn("runs", F.when(is_first, F.col("runs")).otherwise(whole))
    return (
        spans.select("doc_id", "text_key", "start", F.inline("runs"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + WIDTH - 1).alias("high"))).alias("spans"))
    )


def _ranges(spans: list[dict] | None) -> list[tuple[int, int]]:
    return merged([(s["low"], s["high"]) for s in spans or ()])


def _rest(text: bytes | None, ranges: list[tuple[int, int]]) -> bytes:
    text, at, kept = text or b"", 0, []
    for low, high in ranges:
        kept.append(text[at:low])
        at = high
    return b"".join(kept) + text[at:]


_REPORT = pa.schema([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def _report(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(values(texts), values(spans), strict=True):
        ranges = _ranges(own)
        rows.append((sum(h - low for low, h in ranges), len(ranges), hashlib.sha256(_rest(text, ranges)).hexdigest()))
    return struct_of(rows, _REPORT)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_rest(t, _ranges(s)).decode("utf-8", "ignore") for t, s in zip(values(texts), values(spans), strict=True)], pa.string())


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``_span_id``, ``_span_key`` and ``_spans``."""
    spans = repeated_spans(docs).select(F.col("doc_id").alias("_span_id"), F.col("text_key").alias("_span_key"), F.col("spans").alias("_spans"))
    doc_id, text_key = _keyed(docs)
    return docs.withColumns({"_span_id": doc_id, "_span_key": text_key}).join(spans, ["_span_id", "_span_key"], "left")


def report_repeats(docs: DataFrame) -> DataFrame:
    """Report the repeated bytes of every text of ``docs (doc_id, text)``.

    Texts are taken as UTF-8 bytes; strings never cross texts. Returns one row per
    row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_sha256`` (of the bytes that stay). A null text counts
    as empty and a null id comes before all others. Rows with the same id stand at
    the same place in the order, so that copies of one row do not remove each other.
    """
    report = F.arrow_udf(_report, "n_removed long, n_spans long, kept_sha256 string")(F.col("text").cast("binary"), "_spans")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return _with_spans(docs.select("doc_id", "text")).select("doc_id", size, report.alias("_r")).select("doc_id", "n_bytes", "_r.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; texts of which nothing is left are dropped.

    A character of which only a part is cut goes as a whole.
    """
    cut = F.when(F.col("_spans").isNotNull(), F.arrow_udf(_cut, "string")(F.col("text").cast("binary"), "_spans")).otherwise(F.col("text"))
    kept = _with_spans(docs).withColumn("text", cut).where("_spans is null or text <> ''")
    return kept.select(*docs.columns)
