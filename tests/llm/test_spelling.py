"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from webloom.llm import spelling

PARTS = ["an", "ter", "é", "ing", "oo", "ss", "ba", "o"]


def near(a: str, b: str) -> bool:
    """Whether ``a`` and ``b`` differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)


def vocabulary() -> dict[str, int]:
    """Made-up words with misspellings, runs of equal letters, chains of forms and a very long word."""
    rng = random.Random(3)
    words = {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaaaa": 500, "x" * 3000: 30, "x" * 2999: 2, "x" * 1500 + "y" + "x" * 1499: 2, "漢字漢字漢字漢": 2, "short": 50, "onlyonce": 1}
    for _ in range(250):
        word = "".join(rng.choice(PARTS) for _ in range(rng.randint(3, 5)))
        words[word] = rng.choice([2, 2, 3, 20, 30, 400])
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "q" + word[at + 1 :]):
            words.setdefault(other, rng.choice([1, 2, 5]))
    return words


@pytest.mark.parametrize("index_words", [50_000, 40])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    words = vocabulary()
    uses = [(w, "clash") for w, n in words.items() for _ in range(n)] + [(None, "")]
    found = spelling.spelling_variants(spark.createDataFrame(uses, "word string, n string").repartition(3))

    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in kept if near(w, v)] for w in kept}
    forms = {}
    for word, others in around.items():
        top = min(others, key=lambda v: (-kept[v], v), default=None)
        forms[word] = top if top and kept[top] >= 10 * kept[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    expected = {(w, forms[w], root(w), n, len(around[w]), kept.get(forms[w])) for w, n in kept.items()}
    assert any(forms[w] and forms[forms[w]] for w in kept), "the words must hold a chain of forms"
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
