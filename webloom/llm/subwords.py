"""Token ids of whole texts, encoded one distinct word at a time.

Most tokenizers never join characters across a gap of white space, so a text's
ids are the ids of its words in a row. :class:`Encoder` asks the tokenizer for
each distinct word once and keeps the answer, which makes long texts many times
cheaper. A tokenizer that does not declare such a split gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

#: White space as Unicode defines it (without the separators U+001C to U+001F, which tokenizers treat as symbols).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAPS = frozenset(" \t\n\r")
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿ")
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Most distinct words kept; beyond it only the half met first stays, which has the frequent ones.
KEPT_WORDS = 600_000
#: Signs that often end a word.
_ENDINGS = ".,;:!?*%$|#&()<>\"-"
#: A split that keeps runs of letters, digits and other signs apart.
_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stands between words that are encoded together; words that have this control character themselves are encoded alone.
_MARK = "\x01"


def splits_at_space(declared: dict) -> bool:
    """Whether a tokenizer file declares a split that never joins text across white space."""
    steps = declared.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    first = steps[0] if steps else {}
    if any(t.get("lstrip") or t.get("rstrip") or re.search(r"\s", t["content"]) for t in declared.get("added_tokens", [])):
        return False
    if first.get("type") == "ByteLevel":
        return bool(first.get("use_regex", True)) and not first.get("add_prefix_space")
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))


def separate_endings(declared: dict) -> str:
    """The signs whose ids, at the end of a word, do not depend on the letters before them."""
    steps = declared.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    if first.get("type") != "ByteLevel" and first.get("pattern") != {"Regex": _RUNS}:
        return ""
    # A sign that ends an added token may belong to that token.
    taken = {t["content"][-1:] for t in declared.get("added_tokens", [])}
    return "".join(c for c in _ENDINGS if c not in taken)


def ignores_case(declared: dict) -> bool:
    """Whether a tokenizer file declares that words of plain letters have the same ids in capitals."""
    steps = declared.get("normalizer") or {}
    steps = steps.get("normalizers", [steps])
    plain = all(s.get("type") in ("NFC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} for s in steps)
    return plain and {"type": "Lowercase"} in steps and not any(t["content"].strip().isalpha() for t in declared.get("added_tokens", []))


class Encoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            declared = json.load(f)
        self._by_word = splits_at_space(declared)
        self._endings = separate_endings(declared)
        self._ignores_case = ignores_case(declared)
        self._ids: dict[str, bytes] = {}
        self._gap = np.frombuffer(self._encode([f" {_MARK}"])[0], "<u4")

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: Collection[str], together: int = 50) -> Iterator[tuple[str, bytes]]:
        """Words and their ids. Dozens go to the tokenizer as one text, which costs half as much as one by one."""
        joined, alone = [], []
        for w in words:
            (joined if w[0] in _GAPS and not w.isspace() and _MARK not in w else alone).append(w)
        if alone:
            yield from zip(alone, self._encode(alone), strict=True)
        groups = [joined[at : at + together] for at in range(0, len(joined), together)]
        for group, ids in zip(groups, self._encode([f" {_MARK}".join([*g, ""]) for g in groups]), strict=True):
            ends = 4 * (np.flatnonzero(np.frombuffer(ids, "<u4") == self._gap[-1]) + 1)
            starts = [0, *ends[:-1].tolist()]
            yield from zip(group, [ids[a:b] for a, b in zip(starts, (ends - 4 * len(self._gap)).tolist(), strict=True)], strict=True)

    def _stem(self, word: str) -> tuple[str, str]:
        """A word without the signs that end it, in small letters if case does not matter, and those signs."""
        stem = word.rstrip(self._endings) if self._endings else word
        if not stem or stem[-1] not in _LETTERS:
            return word, ""
        ending = word[len(stem) :]
        return (stem.lower() if self._ignores_case and stem.isascii() and stem.lstrip().isalpha() else stem), ending

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words, put together from those of stem and ending, so that most need no encoding.

        Stems and endings are kept; a whole word only if its stem was known, since most others never come again.
        """
        if len(self._ids) > KEPT_WORDS:
            self._ids = dict(islice(self._ids.items(), KEPT_WORDS // 2))
        known = self._ids
        known[""] = b""
        parts = [(word, *self._stem(word)) for word in words]
        new = {part for _, *both in parts for part in both if part not in known}
        again = [word for word, stem, _ in parts if stem not in new]
        known.update(self._encode_words(new))
        ids = {word: known[stem] + known[ending] for word, stem, ending in parts}
        known.update([(word, ids[word]) for word in again])
        return ids

    def __call__(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null or empty text."""
        if not text:
            return b""
        if not self._by_word:
            return self._encode([text])[0]
        parts = []
        for piece in _pieces(text):
            words = _WORD.findall(piece)
            found = list(map(self._ids.get, words))
            new = [word for word, ids in zip(words, found, strict=True) if ids is None]
            if new:
                learnt = map(self._learn(set(new)).__getitem__, new)
                found = [next(learnt) if ids is None else ids for ids in found]
            parts.append(b"".join(found))
        return b"".join(parts)


def _pieces(text: str, size: int = 1_000_000):
    """Very long texts in pieces cut where white space begins, so that their words are never all in memory."""
    at = 0
    while len(text) - at > 2 * size:
        gap = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]").search(text, at + size)
        if not gap:
            break
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:] if at else text


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once in each Python worker."""
    return Encoder(path)


def forget_encoders() -> None:
    """Drop the encoders that earlier tasks left in this Python worker, with all words they kept.

    Workers live on between tasks. A task that encodes nothing calls this, so that its own memory
    does not come on top of an encoder's.
    """
    encoder.cache_clear()
