"""Log-probabilities of texts under a backoff n-gram model that is never in one place.

Texts are packed into chunks.  Each chunk asks for the corpus counts of its own
n-grams: requests go to buckets by hash, where equal n-grams of all chunks meet,
and the counts return in the order of the request.  A very frequent n-gram
costs one entry per chunk, like any other.  A chunk then builds the part of the
model that its texts can reach, as an automaton:

- a state is an n-gram seen in training, the context of the next word;
- an arc reads a word that was seen after the context, with the smoothed probability
  (c(hw) + m * p(w | h')) / (c(h) + m), where h' is h without its first word;
- the failure arc leads from h to h' with weight m / (c(h) + m).

One pass over a text from left to right carries the state and adds up logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from hourcast.llm.scratch import arrow_batches, stored
from hourcast.llm.wordhash import from_planes, hash_words, mix, to_planes

ORDER = 2
#: Weight of the shorter context, in observations.
PRIOR = 20.0
CHUNK_BYTES = 2 << 20
#: Requests that one task adds up, in n-grams.
BUCKET_GRAMS = 1_500_000
#: Chunks whose texts are passed to Python together.
CHUNKS_AT_ONCE = 4
#: Tokens whose part of the model is built at once, or one longer text.
PART_TOKENS = 1 << 15
#: Bytes of text that are hashed at once.
HASH_BYTES = 1 << 18

_END = np.uint64(0x51ED270B9F1C3A55)


def _pack(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its documents, its distinct words and its texts as numbers of words."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum([0 if n is None else n for n in batch["size"].to_pylist()])
        if not len(size):
            continue
        n = max(1, round(size[-1] / chunk_bytes))  # of nearly equal sizes, so that no small rest is left
        cuts = np.unique([0, *np.searchsorted(size, size[-1] * np.arange(1, n) / n) + 1, batch.num_rows]).tolist()
        for first, last in pairwise(cuts):
            part = batch.slice(first, last - first)
            words = hash_words(part["text"], lower=True, block=HASH_BYTES)
            hashes = np.insert(words.hashes, words.ends, _END)
            distinct, tokens = np.unique(hashes, return_inverse=True)
            row = {"ids": part["doc_id"], "train": part["train"], "ends": pa.array(words.ends + np.arange(1, part.num_rows + 1))}
            columns = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()}
            yield pa.record_batch({"chunk": pa.array([chunk]), **columns, "words": pa.array([to_planes(distinct)], pa.binary()),
                                   "tokens": pa.array([to_planes(tokens.astype(np.int32))], pa.binary())})
            chunk += 1


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and number of each position, and its place within the document."""
    tokens, ends = from_planes(row["tokens"], np.int32), np.array(row["ends"], np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    return from_planes(row["words"], np.uint64)[tokens], tokens, np.arange(len(tokens)) - np.repeat(begins, ends - begins)


def _grams(hashes: np.ndarray, place: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: positions where such an n-gram ends, its distinct hashes in order, where each is first, and which one is at each position."""
    gram = hashes
    for length in range(1, order + 1):
        if length > 1:
            gram = mix(np.concatenate([gram[:1], gram[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + hashes)
        at = np.flatnonzero(place >= length - 1)
        yield at, *np.unique(gram[at], return_index=True, return_inverse=True)


def _request(batches: Iterator[pa.RecordBatch], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            hashes, _, place = _read(row)
            train = np.repeat(np.array(row["train"], bool), np.diff(row["ends"], prepend=0))
            for length, (at, distinct, _, which) in enumerate(_grams(hashes, place, order), 1):
                counts = np.bincount(which[train[at]], minlength=len(distinct)).astype(np.uint32)
                cuts = np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])
                full = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch({
                    "bucket": pa.array(full, pa.int64()), "chunk": pa.array(np.full(len(full), row["chunk"])), "length": pa.array(np.full(len(full), length), pa.int32()),
                    "grams": pa.array([to_planes(distinct[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
                    "counts": pa.array([to_planes(counts[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())})


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every request of a bucket; the bucket's training tokens and different words on its first row."""
    lengths = table["length"].to_numpy()
    answers: list[bytes] = [b""] * len(lengths)
    tokens, types = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    grams, counts = ([x.as_buffer() for x in table[c]] for c in ("grams", "counts"))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        distinct, which = np.unique(np.concatenate([from_planes(grams[i], np.uint64) for i in rows]), return_inverse=True)
        total = np.bincount(which, np.concatenate([from_planes(counts[i], np.uint32) for i in rows]), len(distinct)).astype(np.int64)
        begin = 0
        for i in rows:
            end = begin + grams[i].size // 8
            answers[i], begin = to_planes(total[which[begin:end]]), end
        if length == 1:
            tokens[rows[0]], types[rows[0]] = total.sum(), (total > 0).sum()
    return pa.table({"chunk": table["chunk"], "length": table["length"], "bucket": table["bucket"], "totals": pa.array(answers, pa.binary()), "tokens": tokens, "types": types})


class Automaton:
    """The states and arcs of the model that some texts can reach.

    ``totals`` holds for each length the corpus count of the n-gram that ends at each position.
    """

    def __init__(self, hashes: np.ndarray, tokens: np.ndarray, place: np.ndarray, totals: list[np.ndarray], n_tokens: int, n_types: int, prior: float) -> None:
        order, self.words = len(totals), int(tokens.max(initial=0)) + 1
        self.arcs: dict[int, tuple[float, int]] = {}
        self.fail, self.fail_weight = [0], [0.0]
        # State, count and probability of the n-gram of the last length that ends at each position.
        state, count, chance = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64), np.zeros(len(tokens))
        for length, ((at, _, first, which), counts) in enumerate(zip(_grams(hashes, place, order), totals), 1):
            where = at[first]
            total = counts[where]
            if length == 1:
                context, p, used = np.zeros(len(where), np.int64), (total + 1) / (n_tokens + n_types + 1), np.ones(len(where), bool)
            else:
                context, p, used = state[where - 1], (total + prior * chance[where]) / (count[where - 1] + prior), total > 0
            target = state[where]
            if length < order:
                seen = total > 0
                target = np.where(seen, len(self.fail) - 1 + np.cumsum(seen), 0)
                self.fail += state[where[seen]].tolist()
                self.fail_weight += np.log10(prior / (total[seen] + prior)).tolist()
            keys = (context * self.words + tokens[where])[used]
            self.arcs.update(zip(keys.tolist(), zip(np.log10(p[used]).tolist(), target[used].tolist())))
            state, count, chance = np.zeros_like(state), np.zeros_like(count), np.zeros_like(chance)
            state[at], count[at], chance[at] = target[which], total[which], p[which]

    def score(self, tokens: list[int]) -> float:
        arcs, fail, fail_weight, words = self.arcs, self.fail, self.fail_weight, self.words
        total, state = 0.0, 0
        for word in tokens:
            while (arc := arcs.get(state * words + word)) is None:
                total += fail_weight[state]
                state = fail[state]
            total += arc[0]
            state = arc[1]
        return total


def _score(chunk: pa.Table, answers: pa.Table, n_tokens: int, n_types: int, order: int, prior: float) -> pa.Table:
    found = sorted(zip(*(answers[c].to_pylist() for c in ("length", "bucket", "totals"))))
    totals = [np.concatenate([from_planes(t, np.int64) for k, _, t in found if k == length] or [np.zeros(0, np.int64)]) for length in range(1, order + 1)]
    row = chunk.to_pylist()[0]
    hashes, tokens, place = _read(row)
    for length, (at, _, _, which) in enumerate(_grams(hashes, place, order)):
        found, totals[length] = totals[length][which], np.zeros(len(tokens), np.int64)
        totals[length][at] = found
    counts = totals[0]
    base = np.log10((counts + 1) / (n_tokens + n_types + 1))
    ends = np.array(row["ends"])
    begins = np.concatenate([[0], ends[:-1]])
    scores, first = [], 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + PART_TOKENS, "right")))
        part = slice(begins[first], ends[last - 1])
        model = Automaton(hashes[part], tokens[part], place[part], [t[part] for t in totals], n_tokens, n_types, prior)
        scores += [model.score(tokens[a:b].tolist()) for a, b in zip(begins[first:last], ends[first:last])]
        first = last
    return pa.table({
        "doc_id": chunk["ids"].combine_chunks().flatten(), "held_out": [not x for x in row["train"]],
        "n_tokens": ends - begins, "n_known": np.add.reduceat(counts > 0, begins, dtype=np.int64), "base_score": np.add.reduceat(base, begins),
        "score": scores})


def score_texts(documents: DataFrame, train: Column, *, text: str = "text", order: int = ORDER, prior: float = PRIOR,
                chunk_bytes: int = CHUNK_BYTES, bucket_grams: int = BUCKET_GRAMS) -> DataFrame:
    """Score every whole text by a model learnt from the rows where ``train`` holds.

    Words are runs of characters other than space and \\t \\n \\v \\f \\r, with A-Z in lower case;
    each text ends with one end token.  A null or empty text is that token alone.
    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both as
    sums of log10 probabilities.  A null ``train`` means held out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select("doc_id", whole.alias("text"), F.coalesce(train, F.lit(False)).alias("train"), F.octet_length(whole).alias("size"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    spark = documents.sparkSession
    with arrow_batches(spark, CHUNKS_AT_ONCE * chunk_bytes):
        chunks = stored(rows.mapInArrow(lambda batches: _pack(batches, chunk_bytes),
                                        f"chunk bigint, ids array<{id_type}>, train array<boolean>, ends array<bigint>, words binary, tokens binary"), "chunks")
    n = chunks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    buckets = int(n * order // bucket_grams) + 1
    requests = chunks.select("chunk", "train", "ends", "words", "tokens").mapInArrow(
        lambda batches: _request(batches, order, buckets), "bucket bigint, chunk bigint, length int, grams binary, counts binary")
    with arrow_batches(spark, CHUNKS_AT_ONCE * chunk_bytes):
        answers = stored(requests.groupBy("bucket").applyInArrow(_answer, "chunk bigint, length int, bucket bigint, totals binary, tokens bigint, types bigint"), "counts")
    n_tokens, n_types = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types")).first())
    scored = chunks.groupBy("chunk").cogroup(answers.select("chunk", "length", "bucket", "totals").groupBy("chunk")).applyInArrow(
        lambda a, b: _score(a, b, n_tokens, n_types, order, prior),
        f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
