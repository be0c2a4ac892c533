"""The text operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import pathlib
import random
import re
import textwrap
import time
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from webloom.llm import packing, quality, repeated_text, similar_sets, toxicity
from webloom.llm.contamination import contamination
from webloom.llm.license_templates import GRANTS
from webloom.llm.license_templates import TEXTS as LICENSE_TEXTS
from webloom.llm.licenses import scan_licenses
from webloom.llm.main_text import extract_main_text, main_text
from webloom.llm.repeated_text import report_repeats, without_repeats
from webloom.llm.similar_sets import link_similar, without_near_duplicates
from webloom.llm.subwords import Encoder, encoder
from webloom.llm.suffixes import common_prefixes, suffix_array
from webloom.llm.token_counts import count_tokens
from webloom.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files

WORD_TOKENS, BYTE_TOKENS = "word_bpe_49k.json", "byte_bpe_50k.json"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n))


BASE, OTHER, SHARED = prose(1, 200), prose(2, 120), prose(3, 60)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace(BASE.split()[100], "changed")), (4, None), (5, ""), (6, "  \n "), (7, "one two"),
    (8, "ONE two"), (9, OTHER + "\n" + SHARED), (10, prose(4, 150) + " " + SHARED), (11, "The " * 400), (12, OTHER + "\n" + SHARED),
    (13, "a<|endoftext|> b\t\n  c  　d\x1ce"), (14, prose(5, 9000)), (1, BASE), (None, OTHER), (15, "x" * 300 + "\x00" + "x" * 300),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves.
    rows = [(i, t, "en", 7, b"x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens long, ids binary").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def rows_of(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def test_encoder_equals_the_tokenizer():
    for name in (WORD_TOKENS, BYTE_TOKENS):
        encode = Encoder(tokenizer(name))
        rng = random.Random(5)
        texts = [t or "" for _, t in TEXTS] + ["".join(rng.choice("ab́é '\n\t  \x1c1<|endoftext|>") for _ in range(60)) for _ in range(300)]
        for text in texts:
            assert np.frombuffer(encode(text), "<u4").tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_puts_words_together_from_known_parts():
    # Made up: words of a stem in both cases, signs around it, and texts that look like the tokenizers' own signs.
    rng = random.Random(6)
    parts = ["stem", "Stem", "STEM", "É", "J̌", "'S", "'t", ".", ",%%%", "<|", "|>", "<|EndOfText|>", "<|endoftext|>", "12", "\x01", "中", " ", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    for name, new in ((WORD_TOKENS, set()), (BYTE_TOKENS, {" Stem"})):
        encode, encoded = Encoder(tokenizer(name)), []
        for text in texts:
            assert np.frombuffer(encode(text), "<u4").tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids
        encode = Encoder(tokenizer(name))
        encode("a stem b. c,")
        encode_words = encode._encode_words
        encode._encode_words = lambda words, ask=encode_words, seen=encoded: seen.extend(words) or ask(words)
        text = "a stem. stem, Stem, b, c."
        assert np.frombuffer(encode(text), "<u4").tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids
        assert set(encoded) == new


def test_token_counts(spark, docs, none, tmp_path):
    encode = Encoder(tokenizer(WORD_TOKENS))
    expected = collections.Counter((i, len((t or "").encode()), len(encode(t)) // 4, len(encode(t)) // 4 > 2048) for i, t in TEXTS)
    for _ in range(2):  # the second time, all counts come from the cache
        assert rows_of(count_tokens(docs, tokenizer(WORD_TOKENS), str(tmp_path)), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected
    assert count_tokens(none, tokenizer(WORD_TOKENS), str(tmp_path / "new")).count() == 0


def test_token_files(docs, none, tmp_path):
    encode = Encoder(tokenizer(BYTE_TOKENS))
    files = write_token_files(docs, str(tmp_path), tokenizer(BYTE_TOKENS), end_id=0, width=2)
    got = sorted(read_token_files(files, width=2).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i))
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    ids = {(i, crc(np.append(np.frombuffer(encode(t), "<u4"), 0))) for i, t in TEXTS}
    assert {(r["doc_id"], r["ids_crc32"]) for r in got} == ids
    assert read_token_files(write_token_files(none, str(tmp_path), tokenizer(BYTE_TOKENS), 0, 2), 2).count() == 0


def test_token_file_finds_documents_and_damage():
    out = pa.BufferOutputStream()
    writer = TokenFileWriter(out, 2)
    for i in range(5):
        writer.add(i, np.full(400_000, i))
    writer.close()
    data = out.getvalue().to_pybytes()
    assert TokenFileReader(pa.BufferReader(data), 2).find(3)[0].tolist() == [3] * 400_000
    reader = TokenFileReader(pa.BufferReader(data), 2)
    reader._seek = reader._seek.copy()
    reader._seek[0, 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        reader.read(0)


def test_packing(docs, none):
    encode = Encoder(tokenizer(WORD_TOKENS))
    got = packing.pack(docs, tokenizer(WORD_TOKENS), end_id=2, window=256).collect()
    tokens = collections.Counter(crc(np.append(np.frombuffer(encode(t), "<u4"), 2)[:256]) for _, t in TEXTS)
    assert sum(r["length"] for r in got) == sum(len(encode(t)) // 4 + 1 for _, t in TEXTS)
    assert tokens.keys() >= {r["ids_crc32"] for r in got if r["start"] == 0 and r["length"] == min(256, r["doc_tokens"])}
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack(none, tokenizer(WORD_TOKENS), end_id=2).count() == 0


def test_packing_of_texts_that_nearly_fill_a_window(spark):
    encode = Encoder(tokenizer(WORD_TOKENS))
    ids = {}
    rows = []
    for i, length in enumerate([250, 255, 256, 256, 255, 250, 257, 512, 100]):
        text = "the" + " the" * (length - 2)
        rows.append((i, text))
        ids[i] = np.append(np.frombuffer(encode(text), "<u4"), 2)
        assert len(ids[i]) == length
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer(WORD_TOKENS), end_id=2, window=256).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        assert r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
    for parts, size in [(p, None) for p in sequences.values()] + [(pieces[i], len(ids[i])) for i in ids]:
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] == size if size else ends[-1] <= 256


def test_packing_plan_uses_most_remainders():
    counts = np.random.default_rng(3).integers(0, 2000, packing.CLASSES + 1)
    counts[0] = 0
    rows, sequences = packing.plan(counts)
    assert (rows["last"] - rows["first"]).sum() > 0.8 * counts.sum() and sequences > 0


def test_quality_measures_and_certified_cutoffs(spark, docs, none):
    labels = spark.createDataFrame([(1, 1), (11, 0)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.judge(docs, labels).collect()}
    assert (got[11]["n_words"], got[11]["n_repeat_words"], got[11]["base_failed"], got[11]["kept"]) == (400, 400, True, False)
    assert got[1]["kept"] and got[4]["n_words"] == 0 and not got[4]["kept"]
    assert quality.judge(none, labels).count() == 0
    assert quality.accepted(docs, labels).columns == docs.columns
    # 0 of n rejections show a rate under p exactly if (1 - p)**n is at most the error.
    assert quality.passes_test(0, 299, 0.01, 0.05) and not quality.passes_test(0, 298, 0.01, 0.05)
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[0], good[10], bad[40] = 5000, 400, 300
    assert quality.certified_cutoff(good, bad, 0.01, 0.01) == 40


def test_measuring_texts_frees_the_words_an_encoder_kept():
    kept = weakref.ref(encoder(tokenizer(WORD_TOKENS)))
    assert quality.measures(pa.array([b"one two"]))[0]["n_words"].as_py() == 2
    assert kept() is None


def test_a_stratum_with_a_hundred_good_labels_gets_a_cutoff(spark):
    # Made-up texts: every sixth is full of symbols. The second language has too few labels.
    rows = [(i, prose(i, 40).replace(" ", " " if i % 6 else " #"), "aa" if i < 120 else "bb", int(i % 6 > 0)) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality.judge(table.select("doc_id", "text", "lang"), table.select("doc_id", "quality")).collect()
    assert {r["doc_id"] for r in got if not r["kept"]} == set(range(0, 120, 6))


def test_repeated_rows_prove_nothing(spark):
    # Made-up texts: twenty good ones and four full of symbols are too few for a cutoff, also when each row is there ten times.
    rows = [(i, prose(i % 24, 40).replace(" ", " " if i % 6 else " #"), "aa", int(i % 6 > 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality.judge(table.select("doc_id", "text", "lang"), table.select("doc_id", "quality")).collect()
    assert len(got) == 240 and all(r["kept"] for r in got)


def test_many_texts_with_a_common_passage_are_compared_quickly():
    rng = np.random.default_rng(3)
    passage = rng.integers(1 << 62, size=40, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(1 << 62, size=210, dtype=np.uint64)])) for _ in range(6000)]
    sets[5000:] = [np.unique(np.append(own, np.uint64(7))) for own in sets[:1000]]  # near copies of the first ones
    start = time.process_time()
    roots = similar_sets.linked_sets(sets)
    assert time.process_time() - start < 8  # comparing each with all others takes several times as long
    assert roots.tolist() == [*range(5000), *range(1000)]


def test_near_duplicates(docs, none, monkeypatch):
    words = {(i, t): (t or "").encode().lower().split() for i, t in TEXTS}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    linked = {a: {b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])} | {a} for a in sets}
    expected = collections.Counter()
    for doc in TEXTS:
        reached, todo = {doc}, [doc]
        while todo:
            new = linked[todo.pop()] - reached
            reached |= new
            todo += new
        named = [i for i, _ in reached if i is not None]
        expected[doc[0], len(sets[doc]), min(named) if named else None] += 1
    assert rows_of(link_similar(docs), "doc_id", "n_shingles", "component_id") == expected
    monkeypatch.setattr(similar_sets, "BLOCK", 150)  # families now take several blocks
    assert rows_of(link_similar(docs), "doc_id", "n_shingles", "component_id") == expected
    assert link_similar(none).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= {1, 4, 7, 9} and kept.where("doc_id in (2, 3, 8, 12)").count() == 0


def repeats_by_hand(texts) -> collections.Counter:
    seen: dict[bytes, tuple] = {}
    order = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0))
    expected = collections.Counter()
    for doc_id, text in order:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for at in range(len(data) - 99):
            first = seen.setdefault(data[at : at + 100], (doc_id, at))
            if first != (doc_id, at):
                mask[at : at + 100] = b"\1" * 100
        rest = bytes(b for b, m in zip(data, mask, strict=True) if not m)
        expected[doc_id, len(data), sum(mask), len(re.findall(b"\1+", bytes(mask))), hashlib.sha256(rest).hexdigest()] += 1
    return expected


def test_repeated_text(docs, none):
    assert rows_of(report_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == repeats_by_hand(TEXTS)
    assert report_repeats(none).count() == 0
    assert without_repeats(docs).columns == docs.columns


def test_repeated_text_with_a_line_in_many_surroundings(spark, monkeypatch):
    compare, limit = repeated_text._compare, 60_000

    def bounded(table):
        assert sum(map(len, table["data"].to_pylist())) <= limit, "too many segments in one task"
        return compare(table)

    monkeypatch.setattr(repeated_text, "SHARD", 15_000)
    monkeypatch.setattr(repeated_text, "_compare", bounded)
    line = prose(21, 40).encode()[:97].decode("utf-8", "ignore")
    # Few different letters next to the line, so that some strings reach beyond it and are still equal.
    texts = [(i, f"{prose(1000 + i, 30)} {'ab'[i % 2]}{line}{'cde'[i % 3]} {prose(5000 + i, 30)}") for i in range(1500)]
    got = report_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    assert rows_of(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == repeats_by_hand(texts)


def test_suffix_array():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(0, rng.integers(2, 6), rng.integers(1, 80)).astype(np.uint8)
        data = text.tobytes()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        shared = common_prefixes(text, order, 10)
        for a, b in zip(order, order[1:], strict=False):
            assert shared[b] == min(10, len(os.path.commonprefix([data[a:], data[b:]])))


def test_contamination(spark, docs, none):
    items = [(1, " ".join(SHARED.split()[5:30])), (2, "ONE, two!"), (3, None), (4, ""), (None, prose(9, 12)), (1, prose(8, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination(docs, benchmark).collect()}
    assert (got[9]["n_hit"], got[9]["items"]) == (25, ["1"]) and got[10]["contaminated"]
    assert (got[7]["n_hit"], got[7]["items"], got[7]["items_sha256"]) == (2, ["2"], hashlib.sha256(b"2").hexdigest())
    assert not got[1]["contaminated"] and got[4]["n_words"] == 0
    assert contamination(none, benchmark).count() == 0
    assert contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_short_benchmark_items_drop_no_documents(spark, docs, tmp_path):
    items = [(1, " ".join(SHARED.split()[5:30])), (2, "ONE, two!")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.benchmark_passages(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i, _ in TEXTS} - {9, 10, 12}


def test_toxicity(spark, none):
    # Made-up texts: an insult among neutral words marks a toxic one.
    rows = [(i, prose(i, 40) + (" you utter blockhead " if i % 4 == 0 else " ") + prose(-i, 40), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    extra = table.select("doc_id", "text").union(spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string"))
    got = toxicity.score_toxicity(extra, table.select("doc_id", "toxic"))
    wrong = got.join(table, "doc_id").where("held_out and predicted <> toxic").count()
    assert wrong <= 3 and got.count() == 902 and got.where("score is null").count() == 0
    assert toxicity.score_toxicity(none, table.select("doc_id", "toxic")).count() == 0


def test_main_text(spark):
    page = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id=content><h2>Title</h2><p>One, two &amp; three,
      words.<p>More <b>bold</b> words</div><div class="cookie-notice"><p>We, use, cookies, here, and, there.</div>
      <section id=comments><p>Nice, very, nice.</section><footer>Foot</footer>"""
    assert main_text(page) == "Title\n\nOne, two & three, words.\n\nMore bold words"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "<nav>x</nav>")], "page_id long, url string, html string")
    assert {(r["page_id"], r["n_chars"]) for r in extract_main_text(pages).collect()} == {(1, len(main_text(page))), (2, 0), (3, 0)}


@pytest.mark.parametrize(
    "page",
    [
        "<form id=form1><div><p>{}</div></form>",
        '<div class="content has-sidebar"><p>{}</div><div class=sidebar><p>Also, read, this.</div>',
        '<body class="layout-no-sidebar"><div class="layout-no-sidebar"><p>{}</div>',
        '<div class=wrap><article class="post category-social"><p>{}</article><form class=search><p>Find, it, here</form></div>',
        '<article><p>{}<div class=comments><article class=comment><p>Nice, very, nice, so, long, and, long, and, longer, than, all.</article></div></article>',
    ],
)
def test_names_do_not_hide_the_article(page):
    assert main_text(page.format("One, two, three, four, five, six and <b class=hljs-comment>seven</b>.")) == "One, two, three, four, five, six and seven."


def test_licenses(spark):
    # Made-up files.
    files = [
        ("a/LICENSE", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("a/b/x.txt", "text"), ("a/b/y.txt", "text\nReleased under the MIT License."), ("c/z.txt", None), (None, "text"), ("a/b/x.txt", "text"),
        ("top.txt", "text"), ("COPYING", "Released under the MIT License."),
    ]
    got = {r["path"]: (r["license"], r["basis"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("ISC", "file"), "a/b/x.txt": ("ISC", "inherited"), "a/b/y.txt": ("MIT", "notice"), "c/z.txt": ("MIT", "inherited"), None: (None, None), "top.txt": ("MIT", "inherited"), "COPYING": ("MIT", "file")}


def test_complete_license_texts(spark):
    texts = {"GPL-3": "GPL-3.0", "GPL-2": "GPL-2.0", "Apache-2.0": "Apache-2.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "LGPL-2.1": "LGPL-2.1", "BSD": "BSD-3-Clause"}
    folder = pathlib.Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this machine")
    files = [(f"{name}/{file}", text) for name in texts for file, text in (("COPYING", (folder / name).read_text()), ("a.txt", "text"))]
    got = {r["path"]: (r["license"], r["basis"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{n}/{f}": (k, b) for n, k in texts.items() for f, b in (("COPYING", "file"), ("a.txt", "inherited"))}


def test_wrapped_license_headers(spark):
    # Made-up files.
    def header(text: str, sign: str) -> str:
        return "\n".join(sign + line for line in textwrap.wrap(text, 76)) + "\nint x = 1;\n"

    known = dict(LICENSE_TEXTS)
    files = [
        ("mit.c", header("Copyright (c) 2020 Somebody. " + known["MIT"], " * ")), ("bsd.py", header(known["BSD-3-Clause"], "# ")),
        ("gpl.c", header(GRANTS["GPL-3.0"], "// ")), ("spdx.c", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"),
        ("spdx.py", "# SPDX-License-Identifier: MIT\nx = 1"),
    ]
    got = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"mit.c": "MIT", "bsd.py": "BSD-3-Clause", "gpl.c": "GPL-3.0", "spdx.c": "GPL-2.0", "spdx.py": "MIT"}


def test_texts_to_learn_toxicity_from_are_not_shuffled(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS toxic")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the labels were many
    try:
        chosen = toxicity.training_texts(docs, labels, 10_000)
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        rows = {(bytes(r["text"]).decode(), r["toxic"]) for r in chosen.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows == {(f"text {i}", i % 2) for i in range(300) if zlib.crc32(str(i).encode()) % 3 != 1}
