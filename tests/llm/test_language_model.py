"""The language model: word counts against a plain version, and what its probabilities must satisfy."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from webloom.llm import language_model as lm


def text(seed: int, n: int, endings: list[str], usual: str) -> str:
    """Made-up prose whose words have the given endings."""
    rng = random.Random(seed)
    return " ".join(usual if rng.random() < 0.2 else rng.choice("bcdfgklm") + rng.choice("aeiou") + rng.choice(endings) for _ in range(n))


ENGLISH, GERMAN = (["ing", "tion", "ed", "ly"], "the"), (["ung", "keit", "end", "ß"], "der")
ROWS = [(i, text(i, 80, *(ENGLISH if i % 3 else GERMAN))) for i in range(120)]
ROWS += [(200, None), (201, ""), (202, " \n\t "), (203, "THE The\x0bthe"), (204, "z" * 5000 + " " + "the " * 3000), (1, ROWS[1][1]), (None, "no id")]


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([(i, t, 5, 1) for i, t in ROWS], "doc_id long, text string, n long, part int").repartition(3)
    return [r.asDict() for r in lm.score_texts(docs, F.col("doc_id") % 4 == 1).collect()]


def test_counts_and_base_score_equal_plain_version(scored):
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in ROWS}
    learned = collections.Counter()
    for i, _ in ROWS:
        if i is None or i % 4 != 1:
            learned.update(tokens[i])
    total, distinct = sum(learned.values()), len(learned)
    assert sorted(r["doc_id"] or -1 for r in scored) == sorted(i or -1 if i is not None else -1 for i, _ in ROWS)
    for r in scored:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in learned for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((learned[w] + 1) / (total + distinct + 1)) for w in own))


def test_model_predicts_unseen_texts_better_than_word_counts(scored):
    unseen = [r for r in scored if r["held_out"] and r["n_tokens"] > 50]
    assert len(unseen) >= 30
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert all(0 < r["bits_per_byte"] < 8 for r in unseen)


def blocks_of(spark, words: dict[bytes, int]):
    rows = [(w, *([n] + [0] * (lm.KINDS - 1))) for w, n in words.items()]
    table = spark.createDataFrame(rows, ", ".join(["word binary", *(f"n{k} long" for k in range(lm.KINDS))]))
    return table.repartitionByRange(3, "word").sortWithinPartitions("word").mapInArrow(lm._blocks, "words binary, counts binary")


def test_probabilities_add_up_and_do_not_depend_on_blocks(spark, monkeypatch):
    """All words of one or two letters and the end: together they must have a probability of at most one."""
    letters = b"abcdefgh"
    words = {b"": 5} | {bytes([a]): a % 7 for a in letters} | {bytes([a, b]): (a * b) % 5 for a in letters for b in letters}
    weights, totals = np.full((lm._GATES, lm._INPUTS), 0.3), np.array([sum(words.values())] + [0] * (lm.KINDS - 1))
    found = []
    for size in (1 << 20, 10):
        monkeypatch.setattr(lm, "BLOCK_BYTES", size)
        blocks = blocks_of(spark, words)
        found.append({bytes(r["word"]): r["score"] for r in lm.word_scores(blocks, lm.count_contexts(blocks), weights, totals).collect()})
    assert found[0].keys() == words.keys()
    assert 0.5 < sum(map(math.exp, found[0].values())) <= 1 + 1e-6
    assert found[1] == pytest.approx(found[0], abs=1e-4)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
