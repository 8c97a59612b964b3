"""Memory and steps for repetitive texts, long texts and large groups of copies, all made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from hourcast.llm import near_duplicates, ngram_model, quality_model
from hourcast.llm.decontaminate import find_passages, index_passages
from hourcast.llm.wordhash import hash_words, portions


def _peak(work):
    tracemalloc.start()
    result = work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return result, peak / 1e6


def test_repetitive_text_against_a_repetitive_passage():
    passages = index_passages(["-" * 400, "ab" * 150, "the quick brown fox jumps over the lazy dog"])
    found, megabytes = _peak(lambda: find_passages(["-" * 1_000_000, "x" * 500 + "ab" * 160 + "-" * 100, "The quick brown fox jumped over the lazy dog"], passages))
    assert {(t, i) for t, i, *_ in found} == {(0, 0), (1, 1), (2, 2)} and megabytes < 500


def test_long_texts_are_worked_through_in_portions():
    rng = random.Random(1)
    words = " ".join(rng.choice(["tide", "river", "of", "stone"]) + str(rng.randrange(100)) for _ in range(12_000))
    _, megabytes = _peak(lambda: [quality_model.text_statistics(p["text"]) for p in portions(pa.record_batch({"text": [words] * 600}), "text", 1000)])
    assert megabytes < 600
    batch = pa.record_batch({"text": ["a" * 10, None, "b" * 30, "c", "d", "e"]})
    assert [p.num_rows for p in portions(batch, "text", 3, size=20)] == [2, 1, 3]


def test_a_long_text_has_the_same_words_in_parts():
    rng = random.Random(2)
    text = "".join(rng.choice("abc \n") for _ in range(5000)) + "x" * 700 + " end"
    for texts in ([text], ["one", text, None, "two words", text + " "]):
        whole, parts = hash_words(pa.array(texts)), hash_words(pa.array(texts), block=300)
        assert np.array_equal(whole.hashes, parts.hashes) and np.array_equal(whole.ends, parts.ends)


def test_a_full_piece_is_compared_in_little_memory():
    common = np.arange(400, dtype=np.uint32) * 7
    sets = [np.sort(np.r_[common[:-1], np.uint32(10_000 + i)]) for i in range(10_000)]
    piece = pa.table({"node": [i.to_bytes(4) for i in range(10_000)], "shingles": [x.tobytes() for x in sets]})
    found, megabytes = _peak(lambda: near_duplicates._cluster_piece(piece))
    assert set(found["label"].to_pylist()) == {bytes(4)} and megabytes < 50


def test_steps_do_not_grow_with_a_class(spark, monkeypatch):
    """One class of 150 near copies over many pieces needs few steps, however few texts are sent in each."""
    rng, steps = random.Random(3), []
    words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for k in range(150):
        own = list(words)
        own[rng.randrange(150)] = f"own{k}"
        rows.append((k, " ".join(own)))
    joined = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", lambda edges: steps.append(1) or joined(edges))
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"), piece_shingles=4000, hubs=10)
    assert {r["class_id"] for r in found.collect()} == {0} and len(steps) <= 3


def test_a_chunk_is_packed_and_scored_in_little_memory(monkeypatch):
    monkeypatch.setattr(ngram_model.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(60_000)}" for _ in range(300)) for _ in range(1000)]
    rows = pa.record_batch({"doc_id": range(1000), "text": texts, "train": [True] * 1000, "size": [len(t) for t in texts]})
    (chunk,), packing = _peak(lambda: list(ngram_model._pack([rows], 2 << 20)))
    table = pa.Table.from_batches([chunk])
    hashes, _, place = ngram_model._read(table.to_pylist()[0])
    totals = [np.bincount(which) for *_, which in ngram_model._grams(hashes, place, 2)]
    answers = pa.table({"length": [1, 2], "bucket": [0, 0], "totals": [ngram_model.to_planes(t) for t in totals]})
    scored, scoring = _peak(lambda: ngram_model._score(table, answers, len(hashes), len(totals[0]), 2, 20.0))
    assert scored["n_known"].to_pylist() == [301] * 1000
    assert packing < 40 and scoring < 75
