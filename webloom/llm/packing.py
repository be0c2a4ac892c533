"""Packing documents into fixed-length token sequences by least squares over their lengths.

Documents longer than a window fill windows of their own; what remains of each is
shorter than a window. The remainders are counted by length, and all combinations
of up to three lengths that fill a window are candidates. Non-negative least
squares finds how often each combination should be used to consume the counts.
The rounded plan says which remainders share a sequence; what it leaves over is
packed greedily, one after the other, and cut where a window ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webloom.llm.common import running, stored, values
from webloom.llm.subwords import encoder

#: Lengths are counted in this many classes.
CLASSES = 128


def combinations(classes: int) -> np.ndarray:
    """All ways to fill a window with one, two or three remainders, as sorted triples of length classes (0: none)."""
    first, second = np.meshgrid(np.arange(classes + 1), np.arange(classes + 1), indexing="ij")
    third = classes - first - second
    rows = np.stack([third, second, first], -1)[(first <= second) & (second <= third)]
    return rows[np.argsort(-rows[:, 0], kind="stable")]


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative least squares by the active-set method: x >= 0 with the smallest |matrix x - target|."""
    n = matrix.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max()))
    for _ in range(4 * matrix.shape[0]):
        slope = matrix.T @ (target - matrix @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            trial = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[chosen] = trial
                break
            low = trial <= 0
            current = x[chosen]
            step = np.min(current[low] / (current[low] - trial[low] + 1e-300))
            x[chosen] = np.maximum(current + step * (trial - current), 0)
            gone = chosen[low & (x[chosen] <= tolerance)]
            x[gone], active[gone] = 0, False
            if not len(gone) or not active.any():
                break
    return x


def plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Which remainders share a sequence, from their number in each length class (index 0 is unused).

    Returns rows ``class, first, last, sequence, slot``: the remainders of that class
    numbered from ``first`` to below ``last`` go to the sequences from ``sequence``
    on, one each; and the number of sequences. Remainders beyond the last row of
    their class are left over.
    """
    classes = len(counts) - 1
    ways = combinations(classes)
    matrix = np.zeros((classes + 1, len(ways)))
    np.add.at(matrix, (ways.T.ravel(), np.tile(np.arange(len(ways)), 3)), 1)
    repeats = np.rint(least_squares(matrix[1:], counts[1:].astype(float))).astype(int)
    left, rows, sequence = counts.astype(int).copy(), [], 0
    for way in np.argsort(-repeats, kind="stable"):
        parts, needed = np.unique(ways[way][ways[way] > 0], return_counts=True)
        times = min(int(repeats[way]), *(int(left[p]) // int(k) for p, k in zip(parts, needed, strict=True)))
        if times <= 0:
            continue
        for slot, part in enumerate(ways[way][ways[way] > 0]):
            first = int(counts[part] - left[part])
            rows.append((int(part), first, first + times, sequence, slot))
            left[part] -= times
        sequence += times
    return np.array(rows, [(c, np.int64) for c in ("class", "first", "last", "sequence", "slot")]), sequence


def _windows(tokenizer: str, end_id: int, window: int):
    """Task function: the token ids of each document in pieces of at most a window."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.uint32(end_id).astype("<u4").tobytes()
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(columns[4], pa.binary())], names)

        for batch in batches:
            rows: list = []
            for doc_id, text in zip(values(batch["doc_id"]), values(batch["text"]), strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = np.frombuffer(ids[4 * start : 4 * (start + window)], "<u4")
                    small = part.astype("<u2") if part.max() < 1 << 16 else part
                    rows.append((doc_id, start, len(part), total, small.tobytes()))
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)
            del batch, rows  # not to be in memory together with the next batch

    return pieces


def _checksum(ids: pa.Array, lengths: pa.Array, skips: pa.Array, takes: pa.Array) -> pa.Array:
    def one(data: bytes, length: int, skip: int, take: int) -> int:
        part = np.frombuffer(data, f"<u{len(data) // length}")[skip : skip + take]
        return zlib.crc32(part.astype("<u4").tobytes())

    return pa.array([one(*row) for row in zip(values(ids), values(lengths), values(skips), values(takes), strict=True)], pa.int64())


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pack every document of ``docs (doc_id, text)`` into sequences of at most ``window`` tokens.

    A document is its text's token ids and then ``end_id``, so a null or empty text
    has one id. Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence, without gaps), ``ids`` (the tokens of the window the piece lies in,
    little-endian in two or four bytes each), ``ids_skip`` (tokens of ``ids`` before the piece) and
    ``ids_crc32``. Each id lies in exactly one piece. The last sequences hold the
    rest in lengths that are powers of two. ``window`` must be a power of two.
    Repeated rows and null ids are packed like any other row.
    """
    spark = docs.sparkSession
    size = max(1, window // CLASSES)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = texts.mapInArrow(_windows(tokenizer, end_id, window), "doc_id long, start long, length long, doc_tokens long, ids binary")
    pieces = stored(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")

    full = F.col("length") == window
    # Full windows have a class of their own: their ranks are the numbers of their sequences.
    lengths = pieces.select("piece", "length", F.when(full, 0).otherwise(F.ceil(F.col("length") / size)).cast("long").alias("class"))
    ranked = running(lengths, "piece", F.lit(1), "rank", ("class",))
    counts = np.zeros(window // size + 1, np.int64)
    for row in lengths.where(~full).groupBy("class").count().collect():
        counts[row["class"]] = row["count"]
    full_count = lengths.where(full).count()
    rows, shared = plan(counts)
    table = spark.createDataFrame(
        rows.tolist(), "`class` long, first long, last long, sequence long, slot long"
    )

    whole = ranked.where(full).select("piece", "length", F.col("rank").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    remainders = ranked.where(~full).join(
        F.broadcast(table.withColumnRenamed("class", "_class")),
        (F.col("class") == F.col("_class")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
        "left",
    )
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    planned = (
        remainders.where(F.col("slot").isNotNull())
        .withColumn("sequence_id", full_count + F.col("sequence") + F.col("rank") - F.col("first"))
        .select("piece", "length", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))
    )
    left = running(remainders.where(F.col("slot").isNull()).select("piece", "length"), "piece", F.col("length"), "place")
    rest = left.agg(F.sum("length")).first()[0] or 0
    greedy = _cut_stream(left, rest, window, full_count + shared)

    placed = whole.withColumn("skip", F.lit(0).cast("long")).unionByName(planned.withColumn("skip", F.lit(0).cast("long"))).unionByName(greedy)
    out = placed.withColumnRenamed("length", "take").join(pieces, "piece")
    return out.select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("take").alias("length"),
        F.arrow_udf(_checksum, "long")("ids", "length", "skip", "take").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "ids", F.col("skip").alias("ids_skip"),
    )


def _cut_stream(left: DataFrame, total: int, window: int, first_sequence: int) -> DataFrame:
    """Sequences of the remainders in ``left`` laid end to end; ``place`` is where each begins.

    Full windows come first. The tokens after the last full window form sequences
    whose lengths are the powers of two that add up to their number, largest first.
    """
    whole = total // window
    edges, at = [], whole * window
    for bit in reversed(range(window.bit_length())):
        if (total - at) >> bit & 1:
            edges.append((at, at + (1 << bit)))
            at += 1 << bit
    end = F.col("place") + F.col("length")
    window_no = F.sequence(F.floor(F.col("place") / window), F.floor((end - 1) / window))
    ranges = F.transform(
        F.filter(window_no, lambda w: w < whole),
        lambda w: F.struct((w * window).alias("low"), (w * window + window).alias("high"), (w + first_sequence).alias("sequence_id")),
    )
    if edges:
        tail = [
            F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"), F.lit(first_sequence + whole + i).cast("long").alias("sequence_id"))
            for i, (low, high) in enumerate(edges)
        ]
        ranges = F.concat(ranges, F.filter(F.array(*tail), lambda r: (r["low"] < end) & (r["high"] > F.col("place"))))
    low, high = F.greatest("place", "low"), F.least(end, F.col("high"))
    return left.withColumn("_to", end).select("piece", "place", "length", F.inline(ranges)).select(
        "piece", (high - low).alias("length"), "sequence_id", (low - F.col("low")).alias("offset"), (low - F.col("place")).alias("skip")
    )
