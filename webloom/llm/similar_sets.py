"""Near-duplicate documents: all links between texts whose word shingles overlap enough.

The join follows a token-group matrix. Similar texts form groups; the matrix holds
which shingles occur in which group; and two groups are opened, text by text, only
if they share so many shingles that some of their texts could be linked.

The matrix needs only the rarest fifth of each text's shingles: texts with a
Jaccard similarity of 0.8 must share some of those (prefix filtering), and how many
follows from their sizes. "Rarest" is judged by a list of the shingles that many
texts have. The list only decides the order in which shingles are taken, so
results do not depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored, values
from webloom.llm.components import connected_components
from webloom.llm.keyfilter import KeyFilter
from webloom.llm.words import WordCodes, windows

#: Texts are linked from this Jaccard similarity on, in hundredths.
SIMILARITY = 80
#: Shingles in the list of frequent ones, and texts in a chunk that must have one for it to be counted.
FREQUENT, LEAST_IN_CHUNK, CHUNK = 1 << 20, 3, 2_000_000
#: Shingles that one task compares at once.
BLOCK = 4_000_000


def shingles(text: bytes | None, codes: WordCodes, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words of a text in ascending order; shorter texts are one run."""
    words = codes.of((text or b"").lower().split())
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def set_id(own: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(own.tobytes())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(values(batch["doc_id"]), values(batch["text_key"]), values(batch["text"]), strict=True)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a chunk have, and how many do."""
    codes, chunk, seen, size = WordCodes(), [], set(), 0

    def counted() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(chunk), return_counts=True) if chunk else (np.empty(0, np.uint64), np.empty(0, np.int64))
        often = counts >= LEAST_IN_CHUNK
        return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "texts"])

    for _, _, text in _texts(batches):
        own = shingles(text, codes)
        if len(own) and (key := set_id(own)) not in seen:
            seen.add(key)
            chunk.append(own)
            size += len(own)
            if size >= CHUNK:
                yield counted()
                chunk, seen, size = [], set(), 0
    yield counted()


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most texts have, at most ``FREQUENT`` of them."""
    counts = docs.mapInArrow(_frequent, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = counts.orderBy(F.desc("texts"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def _prefixes(frequent: Broadcast):
    """Task function: each text's shingle count, set id, group and rarest shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, common = WordCodes(), frequent.value
        names = ["doc_id", "text_key", "n_shingles", "set_id", "group", "grouped", "prefix"]

        def one(doc_id: int | None, text_key: int, text: bytes | None) -> tuple:
            own = shingles(text, codes)
            if not len(own):
                return doc_id, text_key, 0, None, None, False, np.empty(0, np.int64)
            key = set_id(own)
            often = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own if len(common) else np.zeros(len(own), bool)
            rare_first = np.concatenate([own[~often], own[often]])
            prefix = rare_first[: len(own) - (SIMILARITY * len(own) + 99) // 100 + 1]
            # A text made mostly of frequent shingles has many relatives; those with the same first one form a group.
            grouped = 2 * int(often.sum()) >= len(own)
            group = int(own[often][:1].view(np.int64)[0]) if grouped else int.from_bytes(key[:8], "little", signed=True)
            return doc_id, text_key, len(own), key, group, grouped, prefix.view(np.int64)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            *plain, prefixes = zip(*found, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_())
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))
            return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(plain, kinds, strict=True)), lists], names)

        found: list[tuple] = []
        for row in _texts(batches):
            found.append(one(*row))
            if len(found) >= 500:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    return rows


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Pairs of groups that may hold linked texts (``a``, ``b``), from the token-group matrix.

    ``sets`` has one row per distinct set: ``group``, ``grouped``, ``n_shingles``, ``prefix``.
    """
    lone = sets.where("not grouped").select(F.explode("prefix").alias("token"), "group", F.col("n_shingles").alias("low"), F.col("n_shingles").alias("high"))
    sizes = sets.where("grouped").groupBy("group").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    unions = sets.where("grouped").select(F.explode("prefix").alias("token"), "group").distinct().join(sizes, "group")
    matrix = lone.unionByName(unions)
    left = matrix.select("token", *[F.col(c).alias(f"{c}_a") for c in ("group", "low", "high")])
    right = matrix.select("token", *[F.col(c).alias(f"{c}_b") for c in ("group", "low", "high")])
    shared = (
        left.join(right, "token")
        .where("group_a < group_b and 100 * high_a >= 80 * low_b and 100 * high_b >= 80 * low_a")
        .groupBy("group_a", "group_b", "low_a", "high_a", "low_b", "high_b")
        .count()
    )
    # Of the o >= 80/180 (a + b) shared shingles, all but those beyond the longer prefix lie in both prefixes.
    overlap = F.ceil(F.lit(SIMILARITY / (100 + SIMILARITY)) * (F.col("low_a") + F.col("low_b")) - 1e-6)
    largest = F.greatest("high_a", "high_b")
    return shared.where(F.col("count") >= overlap - F.ceil(largest * SIMILARITY / 100 - 1e-6) + 1).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))


def _places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the place of the first set of its component; sets are linked from ``SIMILARITY`` on.

    Linked sets share one of their rarest shingles, judged by how often each occurs
    here, so a set is compared only with those that an index of these leads to. Sets
    already reached need no further comparison and leave the index, so neither many
    unrelated texts with a common passage nor many near copies take long.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = (np.sort(owner * len(counts) + rank[codes]) % len(counts)).astype(np.int32)  # rarest first in each set

    prefix = sizes - (SIMILARITY * sizes + 99) // 100 + 1
    rarest = _places(starts[:-1], starts[:-1] + prefix)
    rarest = rarest[np.argsort(codes[rarest], kind="stable")]
    tokens, holders = codes[rarest], owner[rarest]
    del rank, owner, rarest

    mark = np.zeros(len(counts), bool)
    left = np.ones(len(sets), bool)
    root = np.arange(len(sets))
    kept, kept_codes, gone = np.arange(len(sets)), codes, 0
    for first in range(len(sets)):
        if not left[first]:
            continue
        left[first] = False
        gone += prefix[first]
        queue = [first]
        while queue:
            at = queue.pop()
            own = codes[starts[at] : starts[at + 1]]
            rare = own[: prefix[at]]
            since, to = np.searchsorted(tokens, rare), np.searchsorted(tokens, rare, "right")
            near, near_codes = kept, kept_codes
            if 8 * (to - since).sum() < len(kept_codes):  # otherwise one pass over all is quicker
                few = np.unique(holders[_places(since, to)])
                few = few[left[few]]
                if 4 * sizes[few].sum() < len(kept_codes):
                    near, near_codes = few, codes[_places(starts[few], starts[few + 1])]
            if len(near):
                mark[own] = True
                offsets = np.cumsum(sizes[near]) - sizes[near]
                both = np.add.reduceat(mark[near_codes], offsets, dtype=np.int64)
                mark[own] = False
                linked = near[left[near] & (100 * both >= SIMILARITY * (sizes[near] + sizes[at] - both))]
                left[linked] = False
                root[linked] = first
                gone += prefix[linked].sum()
                queue.extend(linked.tolist())
            if 2 * gone > len(holders):
                indexed, stay = left[holders], left[kept]
                tokens, holders, gone = tokens[indexed], holders[indexed], 0
                kept_codes, kept = kept_codes[np.repeat(stay, sizes[kept])], kept[stay]
    return root


def _link(table: pa.Table) -> pa.Table:
    """Group function: link each text of a block to the first one of its component."""
    ids = table["set_id"].to_pylist()
    root = linked_sets([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
    return pa.table({"a": pa.array(ids, pa.binary()), "b": pa.array([ids[r] for r in root], pa.binary())})


def _opened(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The full shingle sets of the texts in ``members``: ``set_id``, ``family``, ``shingles``."""
    wanted = KeyFilter.of(members.select(F.conv(F.substring(F.hex("set_id"), 1, 15), 16, 10).cast("long").alias("key")))
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, wanted, seen = WordCodes(), sent.value, set()
        for batch in batches:
            found = {}
            for text in values(batch["text"]):
                own = shingles(text, codes)
                key = set_id(own)
                if len(own) and key not in seen and wanted.may_have(np.array([int(key.hex()[:15], 16)]))[0]:
                    seen.add(key)
                    found[key] = own.tobytes()
                if len(found) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.binary())], ["set_id", "shingles"])
                    found = {}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.binary())], ["set_id", "shingles"])

    return docs.mapInArrow(needed, "set_id binary, shingles binary").dropDuplicates(["set_id"]).join(members, "set_id")


def _linked_in_blocks(texts: DataFrame, *block: str) -> DataFrame:
    """Links (``a``, ``b``) within each block of opened texts."""
    return texts.select("family", *block, "set_id", "shingles").groupBy("family", *block).applyInArrow(_link, "a binary, b binary")


def link_opened(opened: DataFrame) -> DataFrame:
    """The component of every opened text that is linked: ``node``, ``component``.

    A family of related texts is compared in one task if it fits a block. A larger
    one is split: each block is linked by itself, then the first texts of the
    blocks' components are compared. If the family is not in one piece after that,
    all texts outside its largest component are compared with every block, so that
    no link between different components is missed.
    """
    sized = opened.withColumn("size", F.octet_length("shingles") / 8)
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK).cast("long").alias("blocks"))
    split = stored(opened.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))), "blocks")
    links = stored(_linked_in_blocks(split, "block"), "block-links")
    large = split.where("blocks > 1")
    if large.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    leaders = large.join(links.select(F.col("b").alias("set_id")).distinct(), "set_id")
    parts = leaders.groupBy("family").agg(F.ceil(F.sum(F.octet_length("shingles") / 8) / BLOCK).alias("parts"))
    leaders = leaders.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("parts")))
    links = links.union(stored(_linked_in_blocks(leaders, "part"), "leader-links"))

    merged = _with_lone(large, connected_components(links))
    counts = merged.groupBy("family", "component").agg(F.count("*").alias("texts"))
    main = counts.groupBy("family").agg(F.max_by("component", F.struct("texts", "component")).alias("main"), F.count("*").alias("pieces"))
    outside = merged.join(main.where("pieces > 1"), "family").where("component <> main").drop("component", "main", "pieces")
    parts = outside.groupBy("family").agg(F.ceil(F.sum(F.octet_length("shingles") / 8) / BLOCK).cast("long").alias("parts"))
    outside = outside.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("parts")))
    columns = ("family", "block", "part", "set_id", "shingles")
    everywhere = outside.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(*columns)
    others = large.join(parts, "family").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(*columns)
    met = everywhere.union(others).dropDuplicates(["family", "block", "part", "set_id"])
    links = links.union(stored(_linked_in_blocks(met, "block", "part"), "outside-links"))
    return connected_components(links)


def _with_lone(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each text's component; a text without links is its own."""
    found = texts.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return found.withColumn("component", F.coalesce("component", "set_id"))


def link_similar(docs: DataFrame) -> DataFrame:
    """Link the near-duplicates among ``docs (doc_id, text)``.

    A text's set is its distinct runs of five words, in lower case; a text of fewer
    words is one run. Two texts are linked if their sets have a Jaccard similarity
    of 0.8 or more. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``
    ``component_id``, the smallest id that links lead to, and ``text_key``, the hash
    of the text. Null and empty texts
    have an empty set and are linked with nothing. Rows that repeat an id are
    judged each by its own text; a null id never gives a component its name unless
    all its ids are null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    sets = stored(
        docs.mapInArrow(_prefixes(frequent), "doc_id long, text_key long, n_shingles long, set_id binary, `group` long, grouped boolean, prefix array<long>"), "sets"
    )
    distinct = sets.where("n_shingles > 0").dropDuplicates(["set_id"])
    pairs = stored(candidate_groups(distinct), "group-pairs")
    families = connected_components(pairs).select(F.col("node").alias("group"), F.col("component").alias("family"))
    related = distinct.select("set_id", "group", "grouped").join(families, "group", "left").where("family is not null or grouped")
    members = stored(related.select("set_id", F.coalesce("family", "group").alias("family")), "members")
    components = link_opened(stored(_opened(docs, members), "opened"))

    classes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = _with_lone(classes, components)
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(names, "component").select("set_id", "component_id")
    return sets.select("doc_id", "text_key", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_key"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one text of each component of near-duplicates: the one with the smallest id.

    Texts without words are all kept. Rows that repeat the id that stays are the
    same document and stay with it.
    """
    later = link_similar(docs).where("n_shingles > 0 and not doc_id <=> component_id")
    later = stored(later.select(F.col("doc_id").alias("_later"), F.col("text_key").alias("_later_key")).distinct(), "near-duplicates")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_later")) & (F.xxhash64("text") == F.col("_later_key"))
    return docs.join(later, same, "left_anti")
