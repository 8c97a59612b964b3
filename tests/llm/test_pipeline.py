"""The whole corpus pipeline on a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuw") for _ in range(rng.randrange(2, 9))) for _ in range(words)) + "."


def _tables(spark, folder, documents):
    spark.createDataFrame([(i, t, None if i % 3 else "en", f"s{i % 2}", len(t or "")) for i, t in documents], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 500), None) for i, _ in documents if i is not None and i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(9999)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    documents = [(i, _text(i)) for i in range(120)]
    documents += [(200, documents[5][1]), (201, documents[6][1].replace(" ", " new ", 1)), (202, f"{_text(202)} {_text(9999)}"), (203, None), (204, ""), (205, "too short")]
    documents += [(500 + i, " ".join(random.Random(i).choice(["$$", "##", "||", "<>", "%1", "&&"]) + str(k % 37 * i) for k in range(60))) for i in range(80)]
    documents.append(documents[7])
    found = corpus_pipeline.run(spark, _tables(spark, tmp_path, documents)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(120))
    assert all(len(r["ids"]) > 80 for r in found)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [])).isEmpty()
