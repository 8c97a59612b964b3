"""One booster fitted to the rows of all series at once.

The rows never come together.  For each level of a tree every task adds up the
residuals of its own rows by node, feature and bin; the sums of all tasks are added up
per feature, which gives that feature's best split, and only the best splits reach the driver.
What is sent depends on the number of features and bins, not on the number of rows.
The result is an ordinary ``ObliviousBooster``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.models.booster import LOW, ObliviousBooster


def _doubles(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1)


def _binned(borders: list[np.ndarray]):
    """Feature values as numbers of bins, one row per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _doubles(batch["x"])
                bins = np.stack([np.searchsorted(b, x[:, f], side="left") for f, b in enumerate(borders)], axis=1)
                yield pa.record_batch({"rows": pa.array([batch.num_rows]), "bins": pa.array([bins.astype(np.uint8).tobytes()], pa.binary()),
                                       "y": pa.array([_doubles(batch["y"]).astype(np.float32).tobytes()], pa.binary())})

    return run


def _nodes(bins: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
    node = np.zeros(len(bins), np.int64)
    for feature, border in splits:
        node = node * 2 + (bins[:, feature] > border)
    return node


def _sums(base: np.ndarray, trees: list[tuple[list[tuple[int, int]], np.ndarray]], splits: list[tuple[int, int]], width: int):
    """Residuals added up by node and bin of each feature, with the number of rows in the last place; one row per task and feature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, bins, y in zip(*(batch[c].to_pylist() for c in ("rows", "bins", "y"))):
                bins = np.frombuffer(bins, np.uint8).reshape(rows, -1)
                left = np.frombuffer(y, np.float32).reshape(rows, -1) - base
                for tree, leaves in trees:
                    left -= leaves[_nodes(bins, tree)]
                left = np.column_stack([left, np.ones(rows)])
                size, outputs = width << len(splits), left.shape[1]
                if total is None:
                    total = np.zeros((bins.shape[1], size * outputs))
                cell = _nodes(bins, splits) * width
                for f in range(bins.shape[1]):
                    place = (cell + bins[:, f])[:, None] * outputs + np.arange(outputs)
                    total[f] += np.bincount(place.ravel(), left.ravel(), size * outputs)
        if total is not None:
            yield pa.record_batch({"feature": pa.array(range(len(total)), pa.int32()), "sums": pa.array([t.tobytes() for t in total], pa.binary())})

    return run


def _best_split(nodes: int, width: int, l2: float):
    def run(table: pa.Table) -> pa.Table:
        # Added up in a fixed order, so that the same rows give the same model.
        total = np.sum([np.frombuffer(s, np.float64) for s in sorted(table["sums"].to_pylist())], axis=0).reshape(nodes, width, -1)
        left = np.cumsum(total, axis=1)
        right = left[:, -1:] - left
        score = sum((side[..., :-1] ** 2).sum(-1) / (side[..., -1] + l2) for side in (left, right)).sum(0)
        border = int(np.argmax(score[:-1]))
        leaves = np.stack([left[:, border], right[:, border]], axis=1)
        return pa.table({"feature": table["feature"][:1], "border": pa.array([border], pa.int32()), "score": [score[border]], "leaves": pa.array([leaves.tobytes()], pa.binary())})

    return run


def fit_pooled(rows: DataFrame, features: list[str], targets: list[str], depth: int = 4, iterations: int = 20, learning_rate: float = 0.25,
               l2_leaf_reg: float = 3.0, border_count: int = 32) -> ObliviousBooster | None:
    """Fit one booster to all ``rows``; None if there are none.  Features and targets are numbers without nulls."""
    shares = [i / (border_count + 1) for i in range(1, border_count + 1)]
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(t) for t in targets]).alias("base"),
                     F.array(*[F.percentile_approx(F.col(f).cast("double"), shares) for f in features]).alias("borders")).first()
    if not stats["n"]:
        return None
    base, borders = np.array(stats["base"]), [np.unique(b) for b in stats["borders"]]
    width = max(map(len, borders)) + 1
    blocks = (rows.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"), F.array(*[F.col(t).cast("double") for t in targets]).alias("y"))
              .mapInArrow(_binned(borders), "rows bigint, bins binary, y binary").checkpoint())
    trees: list[tuple[list[tuple[int, int]], np.ndarray]] = []
    for _ in range(iterations):
        splits: list[tuple[int, int]] = []
        for level in range(depth):
            best = (blocks.mapInArrow(_sums(base, trees, splits, width), "feature int, sums binary").groupBy("feature")
                    .applyInArrow(_best_split(2 ** level, width, l2_leaf_reg), "feature int, border int, score double, leaves binary").collect())
            chosen = max(best, key=lambda split: (split["score"], -split["feature"]))
            splits.append((chosen["feature"], chosen["border"]))
        sums = np.frombuffer(chosen["leaves"], np.float64).reshape(2 ** depth, -1)
        trees.append((splits, learning_rate * sums[:, :-1] / (sums[:, -1:] + l2_leaf_reg)))
    model = ObliviousBooster(depth, iterations, learning_rate, l2_leaf_reg, border_count)
    model.base, model.columns_ = base, np.array([(f, LOW, 0) for f in range(len(features))], dtype=np.float64)
    model.features_ = np.array([[f for f, _ in splits] for splits, _ in trees], dtype=np.int32).reshape(-1, depth)
    model.borders_ = np.array([[borders[f][b] if b < len(borders[f]) else np.inf for f, b in splits] for splits, _ in trees]).reshape(-1, depth)
    model.leaves_ = np.array([leaves for _, leaves in trees]).reshape(-1, 2 ** depth, len(targets))
    return model
