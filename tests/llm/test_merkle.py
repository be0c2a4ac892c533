"""The digest tree against a plain version that hashes one node after the other."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from webloom.llm.merkle import fold, manifest, proof_digest, row_digest

# Made-up rows: null values, a lone group, repeated rows, a null id.
ROWS = [(i, "en", f"text {i} é") for i in range(11)] + [(20, None, "x"), (21, None, None), (30, "fr", ""), (3, "en", "text 3 é"), (None, "en", "no id")]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and the siblings on each one's way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + fanout])))
            at[i] = place // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_tree(spark, fanout):
    rows = spark.createDataFrame([(*r, "clash") for r in ROWS], "id long, lang string, body string, hash string").repartition(3)
    found = manifest(rows, row_digest("id", "lang", "body"), "lang", "id", {"body": F.col("body")}, fanout)
    found = found.select("id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(F.lit("0"), F.col("path")))

    groups = []
    for lang in (None, "en", "fr"):
        members = sorted((r for r in ROWS if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        groups.append((members, *climb([leaf(r) for r in members], fanout)))
    root, above = climb([subroot for _, subroot, _ in groups], fanout)
    expected = [
        (row[0], leaf(row), subroot, root, digest(*[a + b for a, b in path + up]), root)
        for (members, subroot, paths), up in zip(groups, above, strict=True)
        for row, path in zip(members, paths, strict=True)
    ]
    got = [tuple(r) for r in found.collect()]
    assert sorted((r[:6] for r in got), key=str) == sorted(expected, key=str)
    assert all(r[6] != root for r in got), "a changed row must not lead to the root"


def test_empty_table_and_single_row(spark):
    rows = spark.createDataFrame([(1, None)], "id long, lang string")
    one = manifest(rows, row_digest("id"), "lang", "id").first()
    assert one["root"] == one["subroot"] == one["leaf"] == leaf((1,)) and one["path"] == []
    assert manifest(rows.limit(0), row_digest("id"), "lang", "id").count() == 0
