"""Merkle proofs against a plain tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hourcast.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string, hash string, n string, received string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _plain_tree(nodes):
    """The top digest, and for each leaf the digests left and right of its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in owners[at]:
                    paths[leaf].append(("".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])))
        nodes, owners = [_digest("".join(nodes[r[0]:r[-1] + 1])) for r in runs], [[x for at in r for x in owners[at]] for r in runs]
    return nodes[0], paths


def _rows(sizes):
    rng, rows = random.Random(4), []
    for lang, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", f"Text é {len(rows)}"])
            rows.append((len(rows), text, lang or None, rng.choice([None, "s"]), len(text) if text else None, "x", "y", "z", text and text.replace("T", rng.choice("Tt"))))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes, block_levels", [({"": 9, "de": 1, "en": 73, "fr": 8, "é": 64}, 4), ({f"l{i:02}": 1 + i * 9 for i in range(12)}, 1), ({"en": 1}, 4), ({"en": 600, "de": 65}, 2)])
def test_equals_a_plain_tree(spark, monkeypatch, sizes, block_levels):
    monkeypatch.setattr(manifest, "LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** block_levels)
    rows = _rows(sizes)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r["doc_id"]: r for r in manifest.check_copy(frame, "received").collect()}
    trees = {}
    for lang in sorted(sizes, key=str.encode):
        members = sorted(r for r in rows if (r[2] or "") == lang)
        trees[lang] = members, *_plain_tree([_leaf(r, r[1]) for r in members])
    root, tops = _plain_tree([top for _, top, _ in trees.values()])
    assert len(found) == len(rows)
    for (members, subroot, paths), top in zip(trees.values(), tops):
        for row, path in zip(members, paths):
            folded = _leaf(row, row[8])
            for left, right in path + top:
                folded = _digest(left + folded + right)
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"]) == (_leaf(row, row[1]), subroot, root)
            assert (got["folded_root"], got["verified"]) == (folded, row[1] == row[8])
            assert got["proof_sha256"] == _digest("".join(a + b for a, b in path + top))


def test_repeated_keys_and_order_of_rows(spark):
    rows = [(i % 5, f"t{i % 7}", None, None, None, "", "", "", None) for i in range(40)] + [(None, None, None, None, None, "", "", "", None)] * 3
    roots = set()
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        proved = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA)).withColumn("again", manifest.fold(F.col("leaf"), F.col("path"))).collect()
        assert len(proved) == len(rows) and all(r["again"] == r["root"] for r in proved)
        roots |= {r["root"] for r in proved}
    assert len(roots) == 1
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).isEmpty()
