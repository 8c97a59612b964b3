"""Each corpus operator against a plain version of itself, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import bpe, decontaminate, licences, line_rules, near_duplicates, ngram_model, quality_model, sharding, token_counts, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, score string, n_tokens string, ids string, shard string"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["tide", "Lamp", "river", "of", "the", "grain", "élan", "stone,", "7", "cloud.\n"]) + rng.choice(["", "s", "ing", "a"]) for _ in range(words))


def _rows():
    """Nulls, empty and very long texts, repeated rows and keys; the last columns clash with names that operators add."""
    texts = [_prose(i, 60) for i in range(12)]
    texts += [texts[0], texts[1].replace("river", "brook", 1), None, "", " \n\t", "one", "it's <|endoftext|> here  \n\n x", "漢字かな交じり文", "a" * 120_000, "word " * 3000, _prose(99, 6000)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "x", None, "y", "z") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "no key", None, None, None, None, None), (4, "same key, other text", "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_round_trip_and_library_ids(docs, empty):
    path = _file("byte_bpe_50k.tiktoken")
    encoded = bpe.id_digest(bpe.decode(bpe.encode(docs, path, part_chars=1000), path))
    with open(path, "rb") as file:
        library = bpe.encoding(file.read())
    for row in encoded.collect():
        assert bytes(row["data"]) == (row["text"] or "").encode()
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert row["ids_sha256"] == hashlib.sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()
    assert bpe.encode(empty, path).isEmpty()


def test_bpe_encodes_runs_that_the_library_cannot_match():
    with open(_file("byte_bpe_50k.tiktoken"), "rb") as file:
        library = bpe.encoding(file.read())
    text = "start" + " " * 1_200_000 + "end"
    assert library.decode(bpe.encode_text(library, text)) == text


def test_token_counts_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = _file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, path).isEmpty()


def test_leaks_with_edits(spark, docs, empty):
    passage = _prose(500, 40)
    edited = passage[:50] + "q" + passage[52:90] + passage[91:]
    leaks = spark.createDataFrame([(100, f"before {passage} after"), (101, edited.replace("a", "A")), (102, _prose(501, 80)), (103, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "short")], "item_id bigint, text string")
    for block in (10, 10**6):
        found = decontaminate.find_leaks(leaks, benchmark, block_chars=block).collect()
        assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(100, 1, 0), (101, 1, 3)]
        assert sorted(r[0] for r in decontaminate.drop_leaks(leaks, benchmark, block_chars=block).collect()) == [102, 103]
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(_rows())
    assert decontaminate.find_leaks(empty, benchmark).isEmpty() and decontaminate.find_leaks(docs, benchmark.limit(0)).isEmpty()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_ngram_scores(docs, empty, order):
    prior = 3.0
    got = ngram_model.score_texts(docs, F.col("doc_id") % 3 != 0, order=order, prior=prior, chunk_bytes=3000, bucket_grams=500).collect()
    upper = {i: i + 32 for i in range(65, 91)}
    texts = [(i, WORD.findall((t or "").translate(upper)) + [None]) for i, t, *_ in _rows()]
    counts = Counter(tuple(w[a:a + k]) for i, w in texts if i is not None and i % 3 for k in range(1, order + 1) for a in range(len(w) - k + 1))
    single = [v for k, v in counts.items() if len(k) == 1]

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (sum(single) + len(single) + 1)
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    want = sorted((i or -1, len(w), sum(math.log10(chance(tuple(w[max(0, a - order + 1):a + 1]))) for a in range(len(w)))) for i, w in texts)
    found = sorted((r["doc_id"] or -1, r["n_tokens"], r["score"]) for r in got)
    assert [x[:2] for x in found] == [x[:2] for x in want]
    assert np.allclose([x[2] for x in found], [x[2] for x in want])
    assert ngram_model.score_texts(empty, F.lit(True)).isEmpty()


def test_quality_on_held_out_texts(spark, docs, empty):
    rows = [(i, _prose(i, 50) if i % 2 else "|".join(["$$$ ###"] * (5 + i % 30)), i % 2) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_model.fit_quality(texts, texts.filter("doc_id < 200 or quality is null").select("doc_id", "quality"))
    scored = quality_model.score_quality(texts, model).filter("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in quality_model.score_quality(docs, model).collect())
    none = quality_model.fit_quality(docs, texts.limit(0))
    assert {r["score"] for r in quality_model.score_quality(docs, none).collect()} == {0.5}
    assert quality_model.score_quality(empty, model).isEmpty()


def test_text_rules(docs, empty):
    for row in line_rules.text_rules(docs).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
    assert line_rules.apply_rules(empty).isEmpty()


def test_boilerplate_leaves_copies_and_own_text(spark):
    notice = "Accept all cookies to read on\n" * 3
    rows = [(i, f"{notice}only {i}", "h") for i in range(20)] + [(100 + i, f"{notice}{_prose(i, 80)}", "h") for i in range(5)]
    rows += [(200 + i, _prose(7, 50), "h") for i in range(30)] + [(300, f"{notice}only me", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    depleted = line_rules.depleted_texts(frame, max_documents=10).withColumn("gone", F.lit(True))
    keys = frame.select("doc_id", line_rules.host_key(F.col("source")).alias("host"), line_rules.text_key(F.col("text")).alias("key"))
    assert sorted(r[0] for r in keys.join(depleted, ["host", "key"]).select("doc_id").collect()) == list(range(20))


def _variants(count):
    """Copies of one text of twelve lines; each has a few words of its own in two of them."""
    lines = [_prose(5000 + i, 15).replace("\n", "") for i in range(12)]
    rng = random.Random(3)
    for k in range(count):
        own = list(lines)
        for at in rng.sample(range(12), 2):
            own[at] = own[at].rsplit(" ", 1)[0] + f" own{k}x{at}"
        yield "\n".join(own)


def test_near_copies_are_no_boilerplate(spark):
    rows = [(i, t, "h") for i, t in enumerate(_variants(400))] + [(1000 + i, _prose(i, 60), "h") for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert line_rules.depleted_texts(frame).isEmpty()
    kept = near_duplicates.drop_near_duplicates(line_rules.apply_rules(frame)).collect()
    assert [r["doc_id"] for r in kept if r["doc_id"] < 1000] == [0]


def test_boilerplate_of_a_large_host(spark):
    notice = "Accept all cookies to read on\n" * 3
    rows = [(i, f"{notice}only {_prose(i, 1)} {i}", "h") for i in range(20)] + [(100 + i, _prose(100 + i, 20), "h") for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = line_rules.depleted_texts(frame, max_documents=10).join(frame.withColumn("key", line_rules.text_key(F.col("text"))), "key")
    assert {r["doc_id"] for r in kept.collect()} >= set(range(20))


def test_kept_texts_lose_boilerplate_lines(spark):
    own = [_prose(i, 40).replace("\n", "") for i in range(60)]
    rows = [(i, f"{a}\n\n  Page {i} of 99 \n \t\n{b}\n\npage 7  of 1\n", "h", "x") for i, (a, b) in enumerate(zip(own[::2], own[1::2]))]
    rows += [(100, f"{own[0]}\nPage 1 of 99\n{own[1]}", None, "y")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string")
    want = {(i, f"{a}\n\n \t\n{b}\n\n", "h", "x") for i, (a, b) in enumerate(zip(own[::2], own[1::2]))} | {rows[-1]}
    assert {tuple(r) for r in line_rules.apply_rules(frame, max_documents=10).collect()} == want


def test_licences(spark, docs, empty):
    rows = [(1, "Some prose.\nReleased under the MIT License."), (2, f"{_prose(1, 100)} Licensed under the Apache License, Version 2.0. {_prose(2, 100)}"),
            (3, "Released under the terms of the EUPL 1.2 license."), (4, "Er kommt mit dem Zug nach Hause."), (5, None)]
    found = licences.scan_licences(docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("doc_id", -F.col("doc_id"))))
    assert {(r["doc_id"], r["family"]) for r in found.collect()} == {(-1, "mit"), (-2, "apache"), (-3, "eupl")}
    assert licences.scan_licences(empty).isEmpty()


def test_licence_families_and_unlisted_licences():
    model = licences.train_licences([_prose(i, 12) for i in range(300)])
    wanted = {  # none of these wordings is one that the model learns from
        "lgpl": "This module is distributed under the GNU Lesser General Public License, version 3.", "agpl": "Licensed under the AGPL-3.0", "isc": "Released under the terms of the ISC license",
        "boost": "Distributed under the Boost Software License 1.0", "eclipse": "Available under the terms of the Eclipse Public License v2", "gpl": "SPDX-License-Identifier: GPL-3.0-or-later",
        "public-domain": "The text is dedicated to the public domain under CC0 1.0", "unknown": "Released under the terms of the Zebra Licence, version 2.", "mit": "Available under the MIT License."}
    ordinary = ["He got his driver's license under bad weather.", "The licence of the pub was extended in May.", "The Apache helicopter was released in version two.", "", _prose(7, 40)]
    found = licences.classify_paragraphs([*wanted.values(), *ordinary], model)
    assert {i: family for i, family, *_ in found} == dict(enumerate(wanted))
    assert licences.classify_paragraphs([], model) == []


def test_licence_model_depends_on_texts_only(spark, docs):
    """Copies, the order of rows and the number of partitions don't change any probability."""
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, "Some prose.\nReleased under the MIT License.")], "doc_id bigint, text string"))
    one = licences.scan_licences(rows.coalesce(1).orderBy("text"), ordinary=5).collect()
    many = licences.scan_licences(rows.unionByName(rows).repartition(7), ordinary=5).distinct().collect()
    assert one and sorted(one) == sorted(many)


def test_shards(docs, empty, tmp_path):
    dealt = sharding.shuffle_to_shards(docs, 5, bucket_bytes=4000)
    rows = dealt.collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((i, t) for i, t, *_ in _rows())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sharding.write_shards(dealt, str(tmp_path / "out"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert sharding.shuffle_to_shards(empty, 5).isEmpty()


def test_url_rules(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "news.example.org", "/"), ("block", "example.org", "/es/a/b/c"), ("block", "com", "/x"), (None, "net", "/")]
    rng = random.Random(5)
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'news.', 'a.news.'])}{rng.choice(['example.org', 'Example.ORG', 'myexample.org', 'x.com', 'y.net'])}"
            f"{rng.choice(['', '/', '/es/', '/es/a/b/c/d', '/x?q=/es/', '?a', '#/es/'])}" for _ in range(200)] + [None, "", "no scheme", "://", "http:///es/"]

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if v and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()} == {i: judge(u) for i, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "verdict string, host string, path string")).isEmpty()


@pytest.mark.parametrize("piece", [400, 10**6])
def test_near_duplicate_classes(spark, docs, empty, piece):
    rng, rows = random.Random(1), [(i, t) for i, t, *_ in _rows() if i is not None]
    for group in range(4):  # chains of copies, each with one more changed word
        words = _prose(1000 + group, 90).split(" ")
        for k in range(12):
            words[rng.randrange(len(words))] = f"new{group}x{k}"
            rows.append((1000 + 100 * group + k, " ".join(words)))
    sets = []
    for _, text in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))})
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    want = {(i, hashlib.md5((t or "").encode()).digest(), min(rows[k][0] for k in range(len(rows)) if label[k] == label[n])) for n, (i, t) in enumerate(rows)}
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(frame, piece_shingles=piece, hubs=3).collect()
    assert len(found) == len(rows) and {(r["doc_id"], bytes(r["node"]), r["class_id"]) for r in found} == want
    if piece > 400:
        kept = near_duplicates.drop_near_duplicates(frame).collect()
        assert sorted(r["doc_id"] for r in kept if r["doc_id"] != 4) == sorted({c for *_, c in want} - {4})
        assert near_duplicates.near_duplicate_classes(empty).isEmpty()


def test_near_duplicates_with_weighted_signatures(spark):
    chorus = _prose(70, 12)
    song = " ".join([_prose(71, 80), *[chorus] * 6])
    rows = [(1, song), (2, song.replace(" ", " new ", 1)), (3, _prose(72, 80)), (4, None), (5, song)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(frame, weighted=True).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 1}
