"""Removal of repeated strings against a count of all strings, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from hourcast.llm.repeats import Levels, remove_repeats

SCHEMA = "doc_id bigint, text string, n_bytes string, spans string, kept string"


def _texts(seed: int) -> list[str | None]:
    """Prose, copies with small edits, passages shared by many texts, periodic and non-Latin texts."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, texts = prose(90), [prose(rng.randrange(0, 400)) for _ in range(12)]
    texts += [prose(rng.randrange(60)) + passage[rng.randrange(20):] + prose(rng.randrange(60)) for _ in range(30)]
    for text in texts[2:6]:
        at = rng.randrange(max(len(text), 1))
        texts += [text, text[:at] + "X" + text[at + 1:], text + text]
    return [*texts, None, "", "-" * 500, "-" * 49, "ab" * 300 + "-" * 60, "漢字かな" * 3, "漢字かな交じり文" * 20, passage + passage[::-1] + passage]


def _plain(texts: list[str | None], size: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    rows = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - size + 1):
            if times[d[i:i + size]] > 1:
                gone[i + 1:i + size + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        rows.append((len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return rows


@pytest.mark.parametrize("size, gram, chunk, bucket", [(50, 12, 700, 60), (50, 50, 10**6, 10**6), (7, 3, 2000, 500), (200, 40, 3000, 100)])
def test_equals_a_count_of_all_strings(spark, size, gram, chunk, bucket):
    texts = _texts(size)
    frame = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = remove_repeats(frame, min_bytes=size, gram_bytes=gram, chunk_bytes=chunk, bucket_entries=bucket).collect()
    assert len(found) == len(texts)
    want = _plain(texts, size)
    for row in found:
        assert (row["n_bytes"], [tuple(s) for s in row["spans"]], bytes(row["kept"])) == want[row["doc_id"]]


def test_rows_without_key_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(100)))
    frame = spark.createDataFrame([(None, text, "", "", ""), (3, text, "", "", ""), (3, text, "", "", ""), (4, "only " + text[:150], "", "", "")], SCHEMA)
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in remove_repeats(frame).collect()) == [(0, b""), (3, b""), (3, b""), (4, b"only " + text[:150].encode())]
    assert remove_repeats(frame.limit(0)).isEmpty()


def test_a_text_longer_than_a_block(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefgh") for _ in range(300_000))
    frame = spark.createDataFrame([(1, text), (2, "start" + text[100_000:280_000]), (3, "-" * 1_000_000)], "doc_id int, text string")
    found = {r["doc_id"]: ([tuple(s) for s in r["spans"]], len(r["kept"])) for r in remove_repeats(frame).collect()}
    assert found == {1: ([(100_000, 280_000)], 120_000), 2: ([(5, 180_005)], 5), 3: ([(0, 1_000_000)], 0)}


def test_levels_shrink_geometrically():
    rng, levels, seen = np.random.default_rng(0), Levels(), Counter()
    batches = [np.unique(rng.integers(0, 3000, 100)).astype(np.uint64) for _ in range(40)]
    for number, batch in enumerate(batches, 1):
        levels.add(batch, np.full(len(batch), number, np.uint64))
        seen.update(batch.tolist())
        sizes = [len(keys) for keys, *_ in levels.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:])) and sum(sizes) == len(seen)
    states = [levels.claim(batch) for batch in batches]
    assert all((s & 1 > 0).tolist() == [seen[k] > 1 for k in b.tolist()] for s, b in zip(states, batches))
    assert sum((s & 2 > 0).sum() for s in states) == len(seen)
