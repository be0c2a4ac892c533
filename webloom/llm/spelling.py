"""Spelling variants: frequent words that a rarer word misses by one letter.

Two words one letter apart share a half of the shorter one exactly, either its first
or its last. Words are therefore grouped by both halves, and each group's vocabulary
gets an FM-index: the order of all suffixes of its delimited words, in which the
places of any string form one interval. A search matches the shared half letter by
letter and goes on across the other half, allowing one letter to differ, until it
meets the delimiter. The index of reversed words extends to the right, that of the
words as they are to the left.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webloom.llm.common import stored

#: Words in one index, roughly; words that share a half are split into several indexes beyond it.
INDEX_WORDS = 50_000


class WordIndex:
    """The FM-index of some distinct words, each followed by a delimiter."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        points = np.frombuffer("".join(w + "\0" for w in self.words).encode("utf-32-le"), np.uint32)
        self.alphabet, text = np.unique(points, return_inverse=True)
        text = text.astype(np.int64)
        ends = np.flatnonzero(text == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))  # letters up to the delimiter
        order = self._sorted_suffixes(text, left, len(self.alphabet))
        self.size = len(text)
        self.before = text[order - 1]  # the letter in front of each suffix
        by_letter = np.argsort(self.before, kind="stable")
        self._keys = self.before[by_letter] * self.size + by_letter
        self.extended = np.empty(self.size, np.int64)
        self.extended[by_letter] = np.arange(self.size)

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, left: np.ndarray, letters: int) -> np.ndarray:
        """Starts of the suffixes in order; each ends at its delimiter, equal ones keep the order of their words."""
        bits = int(letters).bit_length()
        span = 62 // bits
        padded = np.concatenate([text, np.zeros(span, np.int64)])
        key = np.zeros(len(text), np.int64)
        for i in range(span):
            key = (key << bits) + np.where(left > i, padded[i : i + len(text)], 0)
        order = np.argsort(key, kind="stable")
        while span < left.max(initial=0):
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0) + 1
            beyond = np.where(left > span, np.concatenate([rank[span:], np.zeros(span, np.int64)])[: len(text)], 0)
            key = rank * (len(text) + 2) + beyond
            order = np.argsort(key, kind="stable")
            span *= 2
        return order

    def extend(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """An interval's bound after ``letter`` was put in front of the string it stands for."""
        return np.searchsorted(self._keys, letter * self.size + bound)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every way to put one letter in front: number of the interval, letter, and the new interval."""
        wide = high - low > len(self.alphabet)
        narrow = np.flatnonzero(~wide)
        width = (high - low)[narrow]
        which = np.repeat(narrow, width)
        row = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width) + low[which]
        wide = np.repeat(np.flatnonzero(wide), len(self.alphabet))
        letter = np.resize(np.arange(len(self.alphabet)), len(wide))
        found = np.concatenate([which, wide]), np.concatenate([self.before[row], letter])
        lows = np.concatenate([self.extended[row], self.extend(letter, low[wide])])
        highs = np.concatenate([self.extended[row] + 1, self.extend(letter, high[wide])])
        some = (highs > lows) & (found[1] > 0)
        return found[0][some], found[1][some], lows[some], highs[some]

    def one_apart(self, queries: list[str], exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the query, number of the word) one letter apart, both with the last ``exact`` letters.

        A ``longer`` query has one letter more than the word; any other has as many or one less.
        """
        lengths = np.array([len(q) for q in queries], np.int64)
        points = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
        text = np.searchsorted(self.alphabet, points)
        text[self.alphabet[np.minimum(text, len(self.alphabet) - 1)] != points] = len(self.alphabet)  # in no word
        ends = np.cumsum(lengths)
        clean = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(self.words))
        changed = tuple(np.empty(0, np.int64) for _ in range(3))
        found = []
        for done in range(int(lengths.max(initial=0)) + 1):
            q, low, high = clean
            open_ = (done >= exact[q]) & (high > low)
            shorter = open_ & longer[q] & (done < lengths[q])
            skipped = q[shorter], low[shorter], high[shorter]
            free = np.flatnonzero(open_ & ~longer[q])
            which, letter, lows, highs = self.branches(low[free], high[free])
            which = q[free[which]]
            changed = tuple(map(np.concatenate, zip(changed, (which, lows, highs))))  # a letter more in the word
            inside = done < lengths[which]
            own = np.where(inside, text[np.where(inside, ends[which] - 1 - done, 0)], -1)
            other = inside & (own != letter)
            replaced = which[other], lows[other], highs[other]

            over = lengths[changed[0]] == done
            found.append(self._whole_words(*[part[over] for part in changed]))
            changed = self._matched(text, ends, done, *[part[~over] for part in changed])
            changed = tuple(map(np.concatenate, zip(changed, skipped, replaced)))
            more = lengths[q] > done
            clean = self._matched(text, ends, done, q[more], low[more], high[more])
        query, word = (np.concatenate(part) for part in zip(*found))
        pairs = np.unique(query * len(self.words) + word)
        return pairs // len(self.words), pairs % len(self.words)

    def _matched(self, text: np.ndarray, ends: np.ndarray, done: int, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """The intervals after the next letter of each query, without the empty ones."""
        letter = text[ends[q] - 1 - done]
        low, high = self.extend(letter, low), self.extend(letter, high)
        some = high > low
        return q[some], low[some], high[some]

    def _whole_words(self, q: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        delimiter = np.zeros(len(q), np.int64)
        low, high = self.extend(delimiter, low), self.extend(delimiter, high)
        return q[high > low], low[high > low]  # words are distinct, so at most one is left


def _search(table: pa.Table) -> pa.Table:
    """Find the near words within one group of words that share halves."""
    rows = table.to_pydict()
    counts = {w: n for w, n, inside in zip(rows["text"], rows["n"], rows["indexed"], strict=True) if inside}
    schema = pa.schema([("side", pa.string()), ("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    if not counts:
        return schema.empty_table()
    index = WordIndex(list(counts))
    query, word = index.one_apart(rows["text"], np.array(rows["exact"], np.int64), np.array(rows["longer"], bool))
    found = [index.words[i] for i in word.tolist()]
    side, texts = rows["side"][0], [rows["text"][i] for i in query.tolist()]
    turn = (lambda w: w[::-1]) if side == "first" else (lambda w: w)
    return pa.table([[side] * len(found), list(map(turn, texts)), list(map(turn, found)), [counts[w] for w in found]], schema=schema)


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """All pairs of ``words (word, n)`` that differ by one inserted, deleted or replaced letter: ``word, near, near_n``."""
    length = F.length("word")

    def entry(side: str, longer: bool) -> Column:
        least = length - 1 if longer else length  # letters of the shorter word
        half = F.floor(least / 2)
        exact = half if side == "first" else least - half
        text = F.reverse("word") if side == "first" else F.col("word")
        shared = F.struct(F.lit(side), least, F.substr(text, length - exact + 1)).cast("struct<side:string,least:long,half:string>")
        return F.struct(F.lit(side).alias("side"), F.lit(longer).alias("longer"), exact.cast("int").alias("exact"), text.alias("text"), F.xxhash64(shared).alias("key"))

    entries = F.array(*[entry(side, longer) for side in ("first", "last") for longer in (False, True)])
    keyed = words.select("n", F.inline(entries)).where(~F.col("longer") | (F.length("text") > shortest))
    keyed = stored(keyed, "halves")
    indexes = max(1, keyed.count() // INDEX_WORDS)
    # Words under a common half go to several indexes, and are looked up in each of them.
    common = keyed.groupBy("key").count().where(F.col("count") > INDEX_WORDS)
    common = common.select("key", F.ceil(F.col("count") / INDEX_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))).cast("int")
    spread = keyed.join(common, "key", "left").withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    spread = spread.withColumn("indexed", F.col("part") == F.col("own"))
    groups = spread.groupBy("side", F.pmod(F.xxhash64("key", "part"), F.lit(indexes)).alias("index"))
    pairs = groups.applyInArrow(_search, "side string, word string, near string, near_n long")
    # A pair that shares both halves was found from both sides.
    half = F.floor(F.least(F.length("word"), F.length("near")) / 2).cast("int")
    twice = (F.col("side") == "last") & (F.substr("word", F.lit(1), half) == F.substr("near", F.lit(1), half))
    return pairs.where(~twice).select("word", "near", "near_n")


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """All unbroken runs of Latin letters in ``text`` with at least ``shortest`` letters; only A to Z are lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, string.ascii_uppercase, string.ascii_lowercase))


def spelling_variants(occurrences: DataFrame, shortest: int = 7, rarest: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word in ``occurrences (word)``, which has one row per use of a word.

    Words with at least ``shortest`` letters and ``rarest`` uses are compared. Returns
    one row for each: ``word``; ``form``, the most used word one letter away (ties: the
    first in code-point order) if it is used at least ``ratio`` times as often, else null; ``root``, where the
    forms of the forms end (the word itself without a form); ``n``, its uses;
    ``n_near``, how many words are one letter away; ``form_n``, the form's uses. Null
    words are ignored.
    """
    words = occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)
    words = stored(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, shortest).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``links (word, root)`` to their ends; every round doubles the way covered."""
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stored(links.join(after, "root", "left"), "roots")
        if links.where("_next is not null").isEmpty():
            return links.drop("_next")
        links = links.select("word", F.coalesce("_next", "root").alias("root"))
