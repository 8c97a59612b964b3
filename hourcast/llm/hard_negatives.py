"""Hard negatives for contrastive training: rows of another label that are nearly as similar to an anchor as its positives.

Scores are exact integer inner products.  Several candidates share one multiplication:
their components, raised by a bias so that none is negative, lie in separate fields of one
wide integer, which is multiplied once by the anchor's component.  The fields are wide enough for the
whole sum, so the scores can be read from the total.  A double holds integers of 53 bits
exactly, which lets matrix products do this work.

The anchors are a stated set of rows.  They are sent to the tasks in portions of bounded size, and
each portion is compared with all rows as they are read: first to find the positives, then, with the range of scores that each positive
allows, the negatives.  A task passes on only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hourcast.llm.scratch import stored

#: Components become whole numbers of this fraction.
SCALE = 256
#: Vectors with a component of this size or more, after scaling, take no part.
MAX_COMPONENT = 1 << 24
#: Anchors that are sent to the tasks at once.
PORTION = 50_000

_ANCHORS_AT_ONCE = 256
_EXACT_BITS = 53


class Queries(NamedTuple):
    """What is looked for: for each query an anchor's place, and the least and greatest score of a hit."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    size = max(anchors.shape[1], candidates.shape[1])
    anchors, candidates = (np.pad(m.astype(np.float64), ((0, 0), (0, size - m.shape[1]))) for m in (anchors, candidates))
    bias_a, bias_c = (max(-m.min(initial=0), 0) for m in (anchors, candidates))
    width = max(int(size * (anchors.max(initial=0) + bias_a) * (candidates.max(initial=0) + bias_c)).bit_length(), 1)
    fields = _EXACT_BITS // width
    if not fields:
        return (anchors.astype(np.int64).astype(object) @ candidates.astype(np.int64).astype(object).T).astype(np.int64)
    count = len(candidates)
    groups = np.pad(candidates, ((0, -count % fields), (0, 0))).reshape(-1, fields, size) + bias_c
    wide = (anchors + bias_a) @ np.tensordot(groups, 2.0 ** (width * np.arange(fields)), (1, 0)).T
    scores = np.empty((len(anchors), wide.shape[1] * fields))
    for field in reversed(range(fields)):
        scores[:, field::fields] = np.floor(wide * 2.0 ** (-width * field))
        wide -= scores[:, field::fields] * 2.0 ** (width * field)
    scores = scores[:, :count]
    scores -= bias_a * candidates.sum(1)
    scores -= (bias_c * anchors.sum(1) + size * bias_a * bias_c)[:, None]
    return scores.astype(np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), int(lengths.max(initial=0))), np.float32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return matrix


def _search(sent, same_label: bool, count: int):
    """Finds the best ``count`` rows of each query in one part of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = sent.value
        blocks = [slice(i, i + _ANCHORS_AT_ONCE) for i in range(0, len(queries.ids), _ANCHORS_AT_ONCE)]
        # The queries of each block of anchors, the lowest score that still counts for each, and the best rows so far.
        number = [np.flatnonzero((queries.anchor >= b.start) & (queries.anchor < b.stop)) for b in blocks]
        least = queries.low.copy()
        best = [np.zeros((3, 0), np.int64)] * len(blocks)
        for batch in batches:
            ids, labels, rows = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])
            for b, block in enumerate(blocks):
                scores = products(queries.vectors[block], rows)
                fits = (queries.labels[block, None] == labels) == same_label
                if same_label:
                    fits &= queries.ids[block, None] != ids
                at = queries.anchor[number[b]] - block.start
                query, row = np.nonzero(fits[at] & (scores[at] >= least[number[b], None]) & (scores[at] <= queries.high[number[b], None]))
                if len(query):
                    best[b] = _first(np.concatenate([best[b], [number[b][query], scores[at[query], row], ids[row]]], 1), count)
                    full, last = np.unique(best[b][0][::-1], return_index=True)
                    held = np.bincount(best[b][0] - number[b][0], minlength=1)[full - number[b][0]]
                    least[full[held == count]] = best[b][1][::-1][last[held == count]]
        for found in best:
            yield pa.record_batch(list(found), ["query", "score", "id"])

    return run


def _first(found: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` columns (query, score, id) of each query, by falling score, then by id."""
    found = found[:, np.lexsort([found[2], -found[1], found[0]])]
    begins = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - begins < count]


def _ranked(rows: DataFrame, queries: Queries, same_label: bool, count: int) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(queries)
    found = rows.mapInArrow(_search(sent, same_label, count), "query bigint, score bigint, id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().astype(np.int64)


def mine_negatives(rows: DataFrame, anchors: Column, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), portion: int = PORTION) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    Anchors are the rows where ``anchors`` holds.  The positives of an anchor are the ``positives`` other rows of its
    label with the highest scores, its negatives for one of them the ``negatives`` rows of other labels with the highest scores within
    ``percent`` of the positive's score, both ends included.  Ties go to the smaller key.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Keys and labels are whole numbers.  Rows with a null key, label or vector, or with a component that is null, not finite
    or too large, take no part.  A shorter vector counts as if it ended in zeros.  Rows that share a key count each, but are no positives of one another.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT / SCALE))
    usable_rows = rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(usable, F.lit(False)))
    columns = [F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector")]
    candidates = usable_rows.select(columns)
    asked = stored(usable_rows.filter(anchors).select(*columns, F.monotonically_increasing_id().alias("number")), "anchors")
    portions = -(-asked.count() // portion)
    spark, parts = rows.sparkSession, []
    for i in range(portions):
        table = asked.filter(F.pmod(F.xxhash64("number"), F.lit(portions)) == i).toArrow()
        count = table.num_rows
        if not count:
            continue
        anchor_rows = _numbers(table, "id"), _numbers(table, "label"), _matrix(table["vector"].combine_chunks())
        everything = np.iinfo(np.int64)
        first = Queries(*anchor_rows, np.arange(count), np.full(count, everything.min), np.full(count, everything.max))
        best = _ranked(candidates, first, True, positives).orderBy("query", "rank").toArrow()
        anchor, score = _numbers(best, "query"), _numbers(best, "score")
        found = _ranked(candidates, Queries(*anchor_rows, anchor, -(-percent[0] * score // 100), percent[1] * score // 100), False, negatives)
        pairs = spark.createDataFrame(pa.table({"query": np.arange(len(anchor)), "anchor_id": anchor_rows[0][anchor], "positive_id": _numbers(best, "id"), "positive_score": score}))
        result = found.join(pairs, "query").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        parts.append(stored(result, "negatives") if portions > 1 else result)
    empty = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], empty)
