"""How probable texts are under a model of the corpus: online logistic context mixing.

Each word is spelled bit by bit. Several predictors say how likely the next bit is: those of the
last few letters look up hashed contexts in tables of fixed size, and one knows every beginning of a
word in the whole corpus. A gate, chosen by how much the strongest of them have
seen, holds the weights that combine them in the logistic domain; the weights are
learned online, each bit being predicted before it is learned from. Within a text the probabilities are then
refined: its own words so far, and the words of training texts of the same kind (those with the
same most frequent word, such as "the" or "der"), count the more, the better they have predicted it.

The vocabulary is sorted and cut into blocks, in which all words with a common beginning lie together.
Beginnings that go across blocks are few, and their counts are added up beforehand. So
the model is spread over the tasks however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored, values

#: Letters before the next one that each hashed predictor sees, and the size of its table (2**BITS).
ORDERS, BITS = (1, 2, 3, 4, 6), 18
#: Longest beginning of a word that is counted as a whole, in bytes.
LONGEST = 64
#: Bytes of text whose words are looked up together, and of vocabulary handled at once.
TEXT_BYTES, BLOCK_BYTES = 32 << 20, 1 << 20
#: Shares that a text's own words may have in predicting it.
SHARES = (0.0, 0.05, 0.2, 0.5)
#: Kinds of text, and what a kind's words, the text's own and the model count together.
KINDS, MIX = 8, (0.87, 0.05, 0.08)
#: How much more frequent a word is in a kind than in the model, as one byte: 0 is never, each step a factor of e**0.05.
_TIMES = np.concatenate([[0], np.exp(0.05 * np.arange(255) - 4)]).astype(np.float32)
_USES = [f"n{kind}" for kind in range(KINDS)]
_INPUTS, _GATES = len(ORDERS) + 2, 12 * 6
_RANDOM = np.random.default_rng(11).integers(1 << 62, size=320, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * _RANDOM[300]
    return keys ^ (keys >> np.uint64(29))


@dataclass
class Nodes:
    """The decisions at one bit of the next letter: one per beginning of a word and bits already known."""

    edge: np.ndarray  # an edge below the node
    of_edge: np.ndarray  # the node of each edge
    bit: np.ndarray  # the bit that each edge takes
    zeros: np.ndarray  # how often training words took each way
    ones: np.ndarray
    number: np.ndarray  # the known bits after a leading one


class Spellings:
    """All spellings in a block of sorted words as a tree, whose edges are letters."""

    def __init__(self, words: bytes, counts: np.ndarray):
        letters = np.frombuffer(words, np.uint8)
        ends = np.flatnonzero(letters == 0x20)
        lengths = np.diff(ends, prepend=-1)
        self.starts = ends + 1 - lengths
        depth = np.arange(len(letters)) - np.repeat(self.starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _RANDOM[310], np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[letters] * powers[depth])])
        origin = np.repeat(sums[self.starts], lengths)
        _, first, self.edge_of = np.unique(sums[1:] - origin, return_index=True, return_inverse=True)
        taken = np.bincount(self.edge_of, np.repeat(counts, lengths))
        prefix = (sums[:-1] - origin)[first]
        order = np.lexsort((letters[first], prefix))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.edge_of, first = place[self.edge_of], first[order]
        self.prefix, self.taken, self.letter, self.depth = prefix[order], taken[order], letters[first], depth[first]
        self.history = np.zeros(len(first), np.uint64)
        for back in range(max(ORDERS)):
            seen = self.depth > back
            self.history |= np.where(seen, letters[np.where(seen, first - 1 - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
        # Beginnings of the first and the last word may go on in other blocks.
        edges = [sums[s : s + min(n, LONGEST + 1)] - sums[s] for s, n in ((self.starts[0], lengths[0]), (self.starts[-1], lengths[-1]))]
        self.shared = np.isin(self.prefix, np.concatenate(edges)) & (self.depth <= LONGEST)

    def levels(self) -> Iterator[Nodes]:
        new_prefix = np.diff(self.prefix, prepend=self.prefix[0] + np.uint64(1)) != 0
        letter = self.letter.astype(np.int64)
        for level in range(8):
            known = letter >> (8 - level)
            new = new_prefix | (np.diff(known, prepend=-1) != 0)
            edge, bit = np.flatnonzero(new), letter >> (7 - level) & 1
            ones = np.add.reduceat(self.taken * bit, edge)
            yield Nodes(edge, np.cumsum(new) - 1, bit, np.add.reduceat(self.taken, edge) - ones, ones, (1 << level) | known[edge])

    def keys(self, nodes: Nodes, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Keys of nodes as a whole, comparable across blocks."""
        return _mixed(self.prefix[nodes.edge[which]] + _RANDOM[nodes.number[which]]) >> np.uint64(1)

    def slots(self, nodes: Nodes) -> Iterator[np.ndarray]:
        """The slot of each node in every hashed table."""
        for order in ORDERS:
            context = self.history[nodes.edge] & np.uint64((1 << 8 * order) - 1)
            yield (_mixed(context * _RANDOM[301 + order] + _RANDOM[nodes.number]) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Counts:
    """What the predictors have seen: the hashed tables, and the beginnings that go across blocks."""

    tables: np.ndarray  # order, bit, slot
    shared_keys: np.ndarray
    shared: np.ndarray  # bit, key

    def seen(self, words: Spellings, nodes: Nodes) -> np.ndarray:
        """How often each predictor saw a zero and a one: ``[bit, predictor, node]``; the last one knows the whole beginning."""
        out = np.zeros((2, len(ORDERS) + 1, len(nodes.edge)), np.float32)
        for i, slots in enumerate(words.slots(nodes)):
            out[:, i] = self.tables[i][:, slots]
        whole = words.depth[nodes.edge] <= LONGEST
        out[0, -1], out[1, -1] = nodes.zeros * whole, nodes.ones * whole
        across = np.flatnonzero(words.shared[nodes.edge])
        if len(across) and len(self.shared_keys):
            keys = words.keys(nodes, across).astype(np.int64)
            at = np.minimum(np.searchsorted(self.shared_keys, keys), len(self.shared_keys) - 1)
            known = self.shared_keys[at] == keys
            out[:, -1, across[known]] = self.shared[:, at[known]]
        return out


def _inputs(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's opinion (the logarithm of the odds of a one), a constant, and the gate of each node."""
    opinions = np.log((seen[1] + 0.15) / (seen[0] + 0.15))
    total = seen.sum(0)
    gate = np.minimum(np.log2(total[-1] + 1), 11).astype(np.int64) * 6 + np.minimum(np.log2(total[-2] + 1) / 2, 5).astype(np.int64)
    return np.concatenate([opinions, np.full((1, opinions.shape[1]), 0.3, np.float32)]), gate


def _probability(inputs: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    mixed = np.einsum("ij,ij->j", inputs, weights.T[:, gate])
    return 1 / (1 + np.exp(-np.clip(mixed, -14, 14)))


class Mixer:
    """The weights of every gate, learned online by Newton's steps."""

    def __init__(self):
        self.weights = np.full((_GATES, _INPUTS), 1 / _INPUTS)
        self.curvature = np.tile(np.eye(_INPUTS), (_GATES, 1, 1))

    def learn(self, seen: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> None:
        """Predict each bit as if its word had one use less, then correct the weights by the error."""
        for bit, times in ((0, zeros), (1, ones)):
            used = np.flatnonzero(times)
            for part in np.array_split(used, max(1, len(used) >> 14)):
                without = seen[:, :, part].copy()
                without[bit] = np.maximum(without[bit] - 1, 0)
                inputs, gate = _inputs(without)
                p = _probability(inputs, gate, self.weights)
                slope = times[part] * (bit - p)
                bend = times[part] * np.maximum(p * (1 - p), 1e-4)
                push = np.zeros((_GATES, _INPUTS))
                order = np.argsort(gate, kind="stable")
                inputs, slope, bend = inputs[:, order].astype(float), slope[order], bend[order]
                ends = np.cumsum(np.bincount(gate, minlength=_GATES))
                for g in np.unique(gate):
                    own = slice(ends[g - 1] if g else 0, ends[g])
                    push[g] = inputs[:, own] @ slope[own]
                    self.curvature[g] += (inputs[:, own] * bend[own]) @ inputs[:, own].T
                self.weights += np.clip(np.linalg.solve(self.curvature, push[:, :, None])[:, :, 0], -0.2, 0.2)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted words to blocks: ``words`` (each with a space) and ``counts`` by kind of text."""
    kept, size = [], 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(kept).combine_chunks()
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows["word"].chunk(0)), b" ")[0].as_py() + b" "
        counts = np.stack([rows[c].to_numpy() for c in _USES], axis=1).astype(np.int64)
        return pa.RecordBatch.from_pydict({"words": [words], "counts": [counts.tobytes()]})

    for batch in batches:
        while len(batch):
            sizes = size + np.cumsum(pc.binary_length(batch["word"]).to_numpy().astype(np.int64) + 1)
            last = int(np.searchsorted(sizes, BLOCK_BYTES)) + 1
            kept.append(batch.slice(0, last))
            size = int(sizes[min(last, len(batch)) - 1])
            batch = batch.slice(last)
            if size >= BLOCK_BYTES:
                yield block()
                kept, size = [], 0
    if kept:
        yield block()


def _spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, Spellings]]:
    for batch in batches:
        for i in range(len(batch)):
            words, counts = batch["words"][i].as_py(), np.frombuffer(batch["counts"][i].as_py(), np.int64).reshape(-1, KINDS)
            yield words, counts, Spellings(words, counts.sum(1))


def count_contexts(blocks: DataFrame) -> Counts:
    """Add up what the predictors see in all blocks. Only tables of fixed size and the beginnings between blocks come to the driver."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((len(ORDERS), 2, 1 << BITS))
        names = ["shared", "key", "zeros", "ones"]
        for _, _, words in _spellings(batches):
            for nodes in words.levels():
                for i, slots in enumerate(words.slots(nodes)):
                    tables[i, 0] += np.bincount(slots, nodes.zeros, 1 << BITS)
                    tables[i, 1] += np.bincount(slots, nodes.ones, 1 << BITS)
                across = np.flatnonzero(words.shared[nodes.edge])
                rows = [words.keys(nodes, across).astype(np.int64), nodes.zeros[across], nodes.ones[across]]
                yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(across), bool)), *map(pa.array, rows)], names)
        flat = tables.transpose(1, 0, 2).reshape(2, -1)
        used = np.flatnonzero(flat.any(0))
        for part in np.array_split(used, max(1, len(used) >> 16)):
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(part), bool)), pa.array(part), pa.array(flat[0, part]), pa.array(flat[1, part])], names)

    sums = blocks.mapInArrow(contexts, "shared boolean, key long, zeros double, ones double").groupBy("shared", "key")
    sums = sums.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.count("*").alias("blocks"))
    table = sums.where("not shared or blocks > 1").drop("blocks").toArrow()
    shared, key, seen = table["shared"].to_numpy(), table["key"].to_numpy(), np.stack([table["zeros"].to_numpy(), table["ones"].to_numpy()])
    tables = np.zeros((2, len(ORDERS) << BITS), np.float32)
    tables[:, key[~shared]] = seen[:, ~shared]
    order = np.argsort(key[shared])
    return Counts(tables.reshape(2, len(ORDERS), -1).transpose(1, 0, 2).copy(), key[shared][order], seen[:, shared][:, order].astype(np.float32))


def learn_weights(blocks: DataFrame, counts: Counts) -> np.ndarray:
    """Learn the gates' weights online in every task, and average them by how much each task learned."""
    known = blocks.sparkSession.sparkContext.broadcast(counts)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer()
        for _, _, words in _spellings(batches):
            for nodes in words.levels():
                mixer.learn(known.value.seen(words, nodes), nodes.zeros, nodes.ones)
        pull = np.einsum("gij,gj->gi", mixer.curvature, mixer.weights)
        cells = np.concatenate([mixer.curvature.reshape(-1), pull.reshape(-1)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "amount": cells})

    cells = np.zeros(_GATES * _INPUTS * (_INPUTS + 1))
    for row in blocks.mapInArrow(learned, "cell long, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).collect():
        cells[row["cell"]] = row["amount"]
    curvature, pull = cells[: _GATES * _INPUTS**2].reshape(_GATES, _INPUTS, _INPUTS), cells[_GATES * _INPUTS**2 :].reshape(_GATES, _INPUTS)
    return np.linalg.solve(curvature + 1e-9 * np.eye(_INPUTS), pull[:, :, None])[:, :, 0]


def word_scores(blocks: DataFrame, counts: Counts, weights: np.ndarray, totals: np.ndarray) -> DataFrame:
    """The probability of every word of the vocabulary: ``word``, ``n``, ``score`` (a natural logarithm) and ``kinds``.

    ``totals`` are the training tokens by kind; ``kinds`` tells how much more frequent the word is in each.
    """
    known = blocks.sparkSession.sparkContext.broadcast((counts, weights))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, weights = known.value
        for text, n, words in _spellings(batches):
            score = np.zeros(len(words.letter))
            for nodes in words.levels():
                p = _probability(*_inputs(seen.seen(words, nodes)), weights)[nodes.of_edge]
                score += np.log(np.where(nodes.bit, p, 1 - p))
            total = np.add.reduceat(score[words.edge_of], words.starts)
            times = np.log(np.maximum(n, 1e-300) / np.maximum(totals, 1)) - total[:, None]
            kinds = np.clip((times + 4) / 0.05 + 1, 0, 255).astype(np.uint8).view(np.int64)[:, 0]
            columns = [pa.array(text[:-1].split(b" "), pa.binary()), pa.array(n.sum(1)), pa.array(total), pa.array(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "score", "kinds"])

    return blocks.mapInArrow(scores, "word binary, n long, score double, kinds long")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of some texts at a time.

    Gives a row per text with its ``ids`` and ``n_bytes``, and one per word with its uses in each kind of training text.
    """
    text_fields = [("part", pa.int64()), ("row", pa.int64()), ("held_out", pa.bool_()), ("ids", pa.binary()), ("n_bytes", pa.int64())]
    word_fields = [("id", pa.int32()), ("word", pa.binary()), *((c, pa.int64()) for c in _USES)]
    schema = pa.schema(text_fields + word_fields)
    rng = np.random.default_rng()

    def rows_of(columns: list, first: int) -> pa.RecordBatch:
        """A batch with the given columns from ``first`` on, and the part; the rest is null."""
        n = len(columns[0])
        filled = {0: pa.array([part] * n), **{first + i: pa.array(c, schema.types[first + i]) for i, c in enumerate(columns)}}
        return pa.RecordBatch.from_arrays([filled.get(i, pa.nulls(n, t)) for i, t in enumerate(schema.types)], schema=schema)

    def vocabulary() -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        for at in range(0, len(words), 10_000):
            some = slice(at, min(at + 10_000, len(words)))
            yield rows_of([np.arange(some.start, some.stop), words[some], *uses[some].T], len(text_fields))

    numbers: dict[bytes, int] = {}
    uses, size, part = np.zeros((0, KINDS), np.int64), 0, int(rng.integers(1 << 62))
    for batch in batches:
        rows: list[tuple] = []
        for row, held_out, text in zip(*(values(batch[c]) for c in ("row", "held_out", "text")), strict=True):
            data = (text or "").encode()
            words = data.lower().split()
            words.append(b"")  # the end
            ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            if len(uses) < len(numbers):
                uses = np.concatenate([uses, np.zeros((max(len(numbers), 1000), KINDS), np.int64)])
            if not held_out:
                distinct, times = np.unique(ids, return_counts=True)
                usual = words[int(np.argmax(ids == distinct[np.argmax(times)]))]
                uses[distinct, zlib.crc32(usual) % KINDS] += times
            rows.append((row, held_out, ids.tobytes(), len(data)))
            size += len(data)
            if size >= TEXT_BYTES:
                yield rows_of(list(zip(*rows, strict=True)), 1)
                yield from vocabulary()
                rows, numbers, size, part = [], {}, 0, int(rng.integers(1 << 62))
                uses = np.zeros((0, KINDS), np.int64)
        if rows:
            yield rows_of(list(zip(*rows, strict=True)), 1)
    yield from vocabulary()


def text_score(ids: np.ndarray, scores: np.ndarray, kinds: np.ndarray) -> float:
    """The logarithm of a text's probability, given that of each word in the model and, as codes of a byte each, in every kind of text.

    The text's words so far and the words of a kind predict the next one too. How much they count is learned as the text
    goes on: every mixture is tried from the start, and has the weight that it has earned by its predictions.
    """
    order = np.argsort(ids, kind="stable")
    place = np.arange(len(ids))
    first = np.maximum.accumulate(np.where(np.diff(ids[order], prepend=-1) != 0, place, 0))
    earlier = np.empty(len(ids))
    earlier[order] = place - first
    model = scores[ids]
    # Relative to the model's own probability, so that even very improbable words can be told apart.
    again = np.flatnonzero(earlier)
    own = np.zeros(len(ids), np.float32)
    own[again] = np.exp(np.minimum(np.log(earlier[again] / again) - model[again], 80))
    own[0] = 1.0
    of_kind, of_text, of_model = MIX
    rest = np.float32(of_text) * own + np.float32(of_model)
    tried = [np.log(np.float32(1 - share) + np.float32(share) * own).sum(dtype=float) for share in SHARES]
    in_kinds = (np.float32(of_kind) * _TIMES)[kinds[ids].view(np.uint8).reshape(-1, KINDS)]
    in_kinds += rest[:, None]
    tried = np.concatenate([tried, np.log(in_kinds, out=in_kinds).sum(0, dtype=float)])
    return float(model.sum() + tried.max() + np.log(np.exp(tried - tried.max()).mean()))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs (doc_id, text)`` by a model learned from those that are not ``held_out``.

    A text is its words (split at ASCII white space, A to Z lower-cased) and an end. Returns one row per row:
    ``doc_id``, ``held_out`` (null counts as false), ``n_tokens`` (with the end), ``n_known`` (tokens that
    occur in training), ``train_tokens`` (of all training texts), ``base_score`` (log10 of the probability by
    single word counts plus one), ``score`` (log10 of the model's), ``bits_per_byte``. A null or empty text has the end alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    uses = ", ".join(f"{c} long" for c in _USES)
    parts = stored(rows.mapInArrow(_tokens, f"part long, row long, held_out boolean, ids binary, n_bytes long, id int, word binary, {uses}"), "tokens")
    words = parts.where("id is not null")
    totals = np.array(words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _USES]).first(), np.int64)
    vocabulary = words.groupBy("word").agg(*[F.sum(c).alias(c) for c in _USES]).repartitionByRange("word").sortWithinPartitions("word")
    blocks = stored(vocabulary.mapInArrow(_blocks, "words binary, counts binary"), "vocabulary")
    blocks = blocks.repartition(max(1, blocks.count()))  # a few of them lie in each file
    counts = count_contexts(blocks)
    scored = stored(word_scores(blocks, counts, learn_weights(blocks, counts), totals), "word-scores")
    tokens = int(totals.sum())
    least = np.log(tokens + scored.where("n > 0").count() + 1)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]

    def score(words: pa.Table, texts: pa.Table) -> pa.Table:
        order = np.argsort(words["id"].to_numpy())
        n, scores, kinds = (words[c].to_numpy()[order] for c in ("n", "score", "kinds"))
        base, out = (np.log(n + 1) - least) / np.log(10), []
        for row, held, data, n_bytes in zip(*(values(texts[c].combine_chunks()) for c in ("row", "held_out", "ids", "n_bytes")), strict=True):
            ids = np.frombuffer(data, np.int32)
            total = text_score(ids, scores, kinds)
            out.append((row, held, len(ids), int((n[ids] > 0).sum()), tokens, base[ids].sum(), total / np.log(10), -total / np.log(2) / max(1, n_bytes)))
        return pa.table(list(map(list, zip(*out, strict=True))), names=names)

    found = words.select("part", "id", "word").join(scored, "word").select("part", "id", "n", "score", "kinds").groupBy("part")
    texts = parts.where("ids is not null").select(F.col("part").alias("text_part"), "row", "held_out", "ids", "n_bytes").groupBy("text_part")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    return found.cogroup(texts).applyInArrow(score, schema)
