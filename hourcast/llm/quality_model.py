"""Quality scores of texts: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features turn a Gaussian kernel over the statistics of a text into a
linear model.  Its normal equations are sums over rows: every task adds up its own,
and Spark adds the tasks' cells.  They are kept by fold, so that each row
can be scored by a model that never saw it; isotonic regression on these scores gives the
calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourcast.llm.scratch import stored
from hourcast.llm.wordhash import hash_shingles, hash_words, portions, text_bytes

FEATURES = 200
FOLDS = 3
RIDGE = 1e-3
SEED = 7
#: Scores are rounded to so many steps per unit before calibration.
STEPS = 500

_CLASSES = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"#$%&*<>|{}[]=+/\\_@~^", b".,;:'\"()-", b"!?", b"\n", bytes(range(128, 192))]
_MEMBER = np.array([[b in c for b in range(256)] for c in _CLASSES])
STATISTICS = len(_CLASSES) + 6


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    score_at: np.ndarray
    quality: np.ndarray


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text: length, shares of kinds of characters, repetition of words."""
    raw, at = text_bytes(texts)
    size = np.diff(at)
    chars = np.maximum(size, 1)
    columns = [np.log1p(size)]
    for member in _MEMBER:
        sums = np.concatenate([[0], np.cumsum(member[raw])])
        columns.append((sums[at[1:]] - sums[at[:-1]]) / chars)
    words = hash_words(texts)
    columns += [size / np.maximum(np.diff(words.ends, prepend=0), 1), _distinct(words), _distinct(hash_shingles(words, 3)), _distinct(hash_shingles(words, 2))]
    owner = np.repeat(np.arange(len(size)), np.diff(words.ends, prepend=0))
    same = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    columns.append(np.bincount(owner[1:][same], minlength=len(size)) / np.maximum(np.diff(words.ends, prepend=0), 1))
    return np.column_stack(columns).astype(float) if len(size) else np.zeros((0, STATISTICS))


def _distinct(items) -> np.ndarray:
    """Share of different items in each text."""
    n = np.diff(items.ends, prepend=0)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((items.hashes, owner))
    h, o = items.hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=len(n)) / np.maximum(n, 1)


def _fourier(statistics: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((statistics - mean) / scale, -8, 8)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + shift), np.ones(len(x))])


def _solve(gram: np.ndarray, target: np.ndarray, rows: float) -> np.ndarray:
    return np.linalg.solve(gram + RIDGE * max(rows, 1) / FEATURES * np.eye(len(gram)), target)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch, column: str = "statistics") -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit_quality(documents: DataFrame, labels: DataFrame, *, text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from the rows of ``labels (doc_id, <label> 0 or 1)``; rows with nulls are left out.

    Only statistics meet the labels; no text is shuffled.  Without labels
    every text scores 0.5, and with one kind of label the label.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 1000):
                rows = text_statistics(part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"], "statistics": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32()), pa.array(rows.reshape(-1)))})

    ids = documents.select("doc_id")
    measured = documents.select("doc_id", F.col(text).alias("text")).mapInArrow(measure, ids.withColumn("statistics", F.array(F.lit(0.0))).schema)
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = stored(measured.join(known, "doc_id").select(
        "statistics", "label", F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold")), "quality-rows")

    sums = rows.agg(F.count("*"), F.avg("label"), *[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    if not sums[0] or sums[1] in (0, 1):
        constant = 0.5 if not sums[0] else float(sums[1])
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, constant))
    mean, scale = np.array(sums[2:2 + STATISTICS], float), np.maximum(np.array(sums[2 + STATISTICS:], float), 1e-6)
    upper = np.triu_indices(FEATURES + 2)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            x = np.column_stack([_fourier(_matrix(batch), mean, scale), batch["label"].to_numpy()])
            fold = batch["fold"].to_numpy()
            for k in range(FOLDS):
                total[k] += x[fold == k].T @ x[fold == k]
        for k in range(FOLDS):
            if total[k].any():
                yield pa.record_batch({"fold": pa.array(np.full(len(upper[0]), k), pa.int32()), "cell": pa.array(np.arange(len(upper[0])), pa.int32()), "value": total[k][upper]})

    cells = rows.mapInArrow(add_up, "fold int, cell int, value double").groupBy("fold", "cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
    fold, cell, value = (cells[c].to_numpy() for c in ("fold", "cell", "value"))
    total[fold, upper[0][cell], upper[1][cell]] = total[fold, upper[1][cell], upper[0][cell]] = value
    whole = total.sum(axis=0)
    weights = _solve(whole[:-1, :-1], whole[:-1, -1], sums[0])
    others = [_solve(x[:-1, :-1], x[:-1, -1], x[-2, -2]) for x in whole - total]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = _fourier(_matrix(batch), mean, scale), batch["fold"].to_numpy()
            raw = np.einsum("ij,ij->i", x, np.array(others)[fold])
            yield pa.record_batch({"step": pa.array(np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int32)), "label": batch["label"]})

    steps = rows.mapInArrow(score, "step int, label double").groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step").collect()
    step, label_mean, n = (np.array(x, float) for x in zip(*steps))
    return QualityModel(mean, scale, weights, step / STEPS, isotonic(label_mean, n))


def score_quality(documents: DataFrame, model: QualityModel, *, text: str = "text", column: str = "score") -> DataFrame:
    """Add ``score double``, the probability from 0 to 1 that a text is of label 1; null counts as empty."""
    kept = [c for c in documents.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, text, 1000):
                raw = _fourier(text_statistics(part[text]), model.mean, model.scale) @ model.weights
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(np.interp(raw, model.score_at, model.quality))], [*kept, column])

    return documents.mapInArrow(run, documents.select(*kept, F.lit(0.0).alias(column)).schema)
