"""Removal of long strings that occur more than once in a corpus, to the byte.

A suffix array brings suffixes that begin alike next to each other.  Only the first
``min_bytes`` bytes matter here, so suffixes are ordered by a fingerprint of these, and
long matches are equal neighbours.  The arrays are kept as a logarithmic family: the suffixes
of a new batch of texts are sorted, merge-scanned against the levels that exist, and
become a level themselves; levels of about equal size merge, so a suffix is moved
only as often as the number of batches has binary digits.

One entry for every byte would be far larger than the texts.  So each string of ``min_bytes``
bytes belongs to the least fingerprint among its short grams, its anchor, which
equal strings share wherever they are.  Neighbouring strings with the same anchor form a run,
about eighty strings long, and the search takes two steps:

1. Runs and anchors: a run found elsewhere is repeated as a whole, as inside copied text.
   An anchor whose runs all are equal needs nothing more.
2. Only where runs with one anchor differ, as at the ends of copied passages, or where a run
   holds its anchor twice, the strings of one copy of each such run are looked up one by one.

A batch sends an entry once however often it holds it, so a passage in a third of all
documents costs one entry per batch.  Texts travel compressed, as chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from hourcast.llm.scratch import stored
from hourcast.llm.wordhash import from_planes, mix, text_bytes, to_planes

MIN_BYTES = 200
#: Length of the grams that anchors are chosen from.
GRAM_BYTES = 64
CHUNK_BYTES = 4 << 20
#: Entries that one task holds as levels.
BUCKET_ENTRIES = 2_000_000

_BLOCK = 1 << 15
_BASE = 0x5851F42D4C957F2D
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_ELSEWHERE, _FIRST = 1, 2


class Levels:
    """Sorted arrays of different fingerprints, each at most half as long as the one before.

    A fingerprint has a mark.  The mark becomes 0 when the fingerprint is added again with another mark.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, marks: np.ndarray) -> None:
        """Add the sorted array of a batch, in which each fingerprint occurs once."""
        marks, new = marks.copy(), np.ones(len(keys), bool)
        for old, old_marks, _ in self.levels:
            at, found = _scan(old, keys)
            differs = found & (old_marks[at] != marks)
            old_marks[at[differs]] = 0
            marks[differs] = 0
            new &= ~found
        keys, marks = keys[new], marks[new]
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            old, old_marks, _ = self.levels.pop()
            keys, marks = np.concatenate([old, keys]), np.concatenate([old_marks, marks])
            order = np.argsort(keys, kind="stable")  # merges the two sorted parts
            keys, marks = keys[order], marks[order]
        if len(keys):
            self.levels.append((keys, marks, np.zeros(len(keys), bool)))

    def claim(self, keys: np.ndarray) -> np.ndarray:
        """For each fingerprint of a batch whether its mark is 0 (bit 0) and whether no batch has claimed it before (bit 1)."""
        state = np.zeros(len(keys), np.uint8)
        for old, marks, claimed in self.levels:
            at, found = _scan(old, keys)
            at = at[found]
            state[found] = (marks[at] == 0) * _ELSEWHERE + ~claimed[at] * np.uint8(_FIRST)
            claimed[at] = True
        return state


def _scan(level: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a level that isn't empty, and whether it is there."""
    at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
    return at, level[at] == keys


@cache
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Text:
    """The texts of a chunk as one array of bytes; ``at`` has the place where each begins, and the end of the last."""

    def __init__(self, raw: np.ndarray, at: np.ndarray, min_bytes: int) -> None:
        self.raw, self.size = raw, min_bytes
        long = np.diff(at) >= min_bytes
        change = np.zeros(len(raw) + 1, np.int8)
        change[at[:-1][long]] += 1
        change[at[1:][long] - min_bytes + 1] -= 1
        #: Whether a string of ``min_bytes`` bytes begins here and ends in the same text.
        self.begins = np.cumsum(change[:-1], dtype=np.int8).astype(bool)

    def _blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of strings: place of the first, which of them count, and sums from which fingerprints of any part follow."""
        for first in range(0, len(self.raw) - self.size + 1, _BLOCK):
            begins = self.begins[first:min(first + _BLOCK, len(self.raw) - self.size + 1)]
            if begins.any():
                part = self.raw[first:first + len(begins) + self.size - 1]
                sums = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(_VALUES[part] * _powers(_BASE, _BLOCK + self.size)[:len(part)], out=sums[1:])
                yield first, begins, sums

    def _prints(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), _BLOCK + self.size)[start] + (end - start).astype(np.uint64))

    def runs(self, gram: int) -> tuple[np.ndarray, ...]:
        """First string and end of every run, fingerprint of its anchor, fingerprint of all its bytes, and whether the anchor occurs in it twice."""
        found = []
        for first, begins, sums in self._blocks():
            grams = (sums[gram:] - sums[:-gram]) * _powers(pow(_BASE, -1, 1 << 64), _BLOCK + self.size)[:len(sums) - gram]
            least = grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            width, size = self.size - gram + 1, 1
            while 2 * size <= width:
                least, size = np.minimum(least[:-size], least[size:]), 2 * size
            least = np.minimum(least[:len(begins)], least[width - size:][:len(begins)])
            cut = np.flatnonzero((least[1:] != least[:-1]) | (begins[1:] != begins[:-1])) + 1
            start, end = np.concatenate([[0], cut]), np.append(cut, len(begins))
            start, end = start[begins[start]], end[begins[start]]
            anchor = least[start]
            low = np.flatnonzero(grams <= anchor.max())
            low = low[np.argsort(grams[low], kind="stable")]
            again = grams[low[1:]][(grams[low[1:]] == grams[low[:-1]]) & (np.diff(low) <= width)]
            found.append((start + first, end + first, mix(anchor), self._prints(sums, start, end + self.size - 1), np.isin(anchor, again)))
        if not found:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
        return tuple(np.concatenate(c) for c in zip(*found))

    def strings(self, wanted: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings that begin where ``wanted`` is true."""
        found = [np.zeros(0, np.uint64)]
        for first, begins, sums in self._blocks():
            start = np.flatnonzero(wanted[first:first + len(begins)])
            found.append(self._prints(sums, start, start + self.size))
        return np.concatenate(found)


def _cover(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` places lie in at least one of the ranges; no two begin or end together."""
    depth = np.zeros(length + 1, np.int32)
    depth[start] += 1
    depth[end] -= 1
    return np.cumsum(depth[:length]) > 0


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _pack(batches: Iterator[pa.RecordBatch], min_bytes: int, gram: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its documents, its texts, and its different anchors and runs in order."""
    chunk = (TaskContext.get().partitionId() << 32) + 1
    for batch in batches:
        size = np.cumsum(batch["size"].to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + chunk_bytes, "right")))
            part = batch.slice(first, last - first)
            raw, at = text_bytes(part["text"])
            _, _, anchor, run, twice = Text(raw, at, min_bytes).runs(gram)
            runs = _distinct(run)
            # The run that an anchor has here; 0 if it has several, or one that may repeat strings itself.
            order = np.lexsort([np.where(twice, np.uint64(0), run), anchor])
            anchors, begin = np.unique(anchor[order], return_index=True)
            last_run = run[order][np.append(begin[1:], len(run)) - 1] if len(run) else run
            own = np.where((run[order][begin] == last_run) & ~twice[order][begin], last_run, np.uint64(0))
            yield pa.record_batch({
                "chunk": pa.array([chunk]), "ids": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["doc_id"]),
                "places": pa.array([at.tobytes()], pa.binary()), "data": pa.array([pa.compress(raw.tobytes(), "zstd", asbytes=True)], pa.binary()),
                "anchors": pa.array([to_planes(anchors)], pa.binary()), "own": pa.array([to_planes(own)], pa.binary()),
                "runs": pa.array([to_planes(runs)], pa.binary())})
            chunk, first = chunk + 1, last


def _entries(batches: Iterator[pa.RecordBatch], kinds: dict[str, str | None], buckets: int) -> Iterator[pa.RecordBatch]:
    """The sorted fingerprints of each chunk, cut at the borders of the buckets."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    for batch in batches:
        for i, chunk in enumerate(batch["chunk"].to_pylist()):
            for kind, mark in kinds.items():
                keys = from_planes(batch[kind][i].as_py(), np.uint64)
                marks = from_planes(batch[mark][i].as_py(), np.uint64) if mark else None
                cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
                full = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[b], cuts[b + 1]) for b in full]
                yield pa.record_batch({
                    "kind": pa.array([kind] * len(full), pa.string()), "bucket": pa.array(full, pa.int64()), "chunk": pa.array([chunk] * len(full), pa.int64()),
                    "keys": pa.array([to_planes(keys[p]) for p in parts], pa.binary()),
                    "marks": pa.array([None if marks is None else to_planes(marks[p]) for p in parts], pa.binary())})


def _match(table: pa.Table) -> pa.Table:
    """Add the part of every batch that falls into this bucket to the levels, then tell each batch about its own entries."""
    levels = Levels()
    batches = [from_planes(k, np.uint64) for k in table["keys"].to_pylist()]
    for keys, marks, chunk in zip(batches, table["marks"].to_pylist(), table["chunk"].to_pylist()):
        levels.add(keys, np.full(len(keys), chunk, np.uint64) if marks is None else from_planes(marks, np.uint64))
    states = pa.array([levels.claim(keys).tobytes() for keys in batches], pa.binary())
    return pa.table({"chunk": table["chunk"], "kind": table["kind"], "bucket": table["bucket"], "state": states})


def _look_up(chunks: DataFrame, kinds: dict[str, str | None], bucket_entries: int) -> DataFrame:
    """For each chunk and bucket a state of every fingerprint, in the chunk's order."""
    n = chunks.agg(F.sum(sum(F.octet_length(k) for k in kinds) / 8)).first()[0] or 0
    buckets = int(n / len(kinds) // bucket_entries) + 1
    columns = [c for c in dict.fromkeys([*kinds, *kinds.values()]) if c]
    entries = chunks.select("chunk", *columns).mapInArrow(lambda batches: _entries(batches, kinds, buckets), "kind string, bucket bigint, chunk bigint, keys binary, marks binary")
    return entries.groupBy("kind", "bucket").applyInArrow(_match, "chunk bigint, kind string, bucket bigint, state binary")


def _states(answers: pa.Table) -> dict[str, np.ndarray]:
    parts: dict[str, list[bytes]] = {}
    for kind, _, state in sorted(zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "state")))):
        parts.setdefault(kind, []).append(state)
    return {kind: np.frombuffer(b"".join(states), np.uint8) for kind, states in parts.items()}


def _read(chunk: pa.Table, min_bytes: int) -> tuple[Text, np.ndarray]:
    at = np.frombuffer(chunk["places"][0].as_py(), np.int64)
    return Text(np.frombuffer(pa.decompress(chunk["data"][0].as_py(), int(at[-1]), "zstd"), np.uint8), at, min_bytes), at


def _resolve(chunk: pa.Table, answers: pa.Table, min_bytes: int, gram: int) -> pa.Table:
    """What is known after the first step: where a repeated string surely begins, and where strings are to be looked up."""
    text, _ = _read(chunk, min_bytes)
    start, end, anchor, run, _ = text.runs(gram)
    states = _states(answers)
    none = np.zeros(0, np.uint8)
    _, which, times = np.unique(run, return_inverse=True, return_counts=True)
    state = states.get("runs", none)[which]
    repeated = (state & _ELSEWHERE > 0) | (times[which] > 1)
    mixed = states.get("anchors", none)[np.unique(anchor, return_inverse=True)[1]] & _ELSEWHERE > 0
    asked = mixed & (state & _FIRST > 0)
    length = len(text.begins)
    known, wanted = _cover(length, start[repeated], end[repeated]), _cover(length, start[asked], end[asked])
    return pa.table({"chunk": chunk["chunk"], "known": [_bits(known)], "wanted": [_bits(wanted)], "strings": [to_planes(_distinct(text.strings(wanted)))]},
                    pa.schema({"chunk": pa.int64(), "known": pa.binary(), "wanted": pa.binary(), "strings": pa.binary()}))


def _bits(flags: np.ndarray) -> bytes:
    return pa.compress(np.packbits(flags).tobytes(), "zstd", asbytes=True)


def _flags(data: bytes, length: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(pa.decompress(data, -(-length // 8), "zstd"), np.uint8), count=length).astype(bool)


def _cut(chunk: pa.Table, found: pa.Table, min_bytes: int) -> pa.Table:
    """Each document of the chunk with its repeated spans and the bytes outside them."""
    text, at = _read(chunk, min_bytes)
    length = len(text.raw)
    step = found.filter(pc.is_valid(found["known"]))
    repeated, wanted = (_flags(step[c][0].as_py(), length) for c in ("known", "wanted"))
    state = _states(found.filter(pc.is_valid(found["state"]))).get("strings", np.zeros(0, np.uint8))
    _, which, times = np.unique(text.strings(wanted), return_inverse=True, return_counts=True)
    repeated[wanted] |= ((state & _ELSEWHERE > 0) | (times > 1))[which]
    begin = np.flatnonzero(repeated)
    removed = _cover(length, begin, begin + min_bytes)
    inside = np.concatenate([[False], removed, [False]])
    edge = np.zeros(length + 1, bool)
    edge[at] = True
    opens = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    closes = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    owner = np.searchsorted(at, opens, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(opens - at[owner]), pa.array(closes - at[owner])], ["start", "end"])
    cuts = pa.array(np.searchsorted(opens, at).astype(np.int32))
    kept = text.raw[~removed]
    left = np.concatenate([[0], np.cumsum(~removed)])[at]
    return pa.table({"doc_id": chunk["ids"].combine_chunks().flatten(), "n_bytes": np.diff(at), "spans": pa.ListArray.from_arrays(cuts, spans),
                     "kept": pa.array([kept[a:b].tobytes() for a, b in zip(left[:-1], left[1:])], pa.binary())})


def remove_repeats(documents: DataFrame, *, text: str = "text", min_bytes: int = MIN_BYTES, gram_bytes: int = GRAM_BYTES,
                   chunk_bytes: int = CHUNK_BYTES, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Cut out every byte covered by a string of ``min_bytes`` bytes that also begins anywhere else in the corpus.

    Texts are compared as UTF-8 and as they came in: the first occurrence goes too, occurrences
    may overlap or lie in one text, and none reaches across two texts.  Returns one row
    per row of ``documents``, in any order: ``doc_id``, ``n_bytes``, ``spans`` (the removed places as
    ``start`` and ``end``, as long as possible) and ``kept``, the other bytes joined.  Other
    columns are left out.  A null text counts as empty; rows that are repeated count as different texts.

    A string is taken for another one with probability 2^-64 per pair.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select("doc_id", whole.alias("text"), F.octet_length(whole).alias("size"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    gram = min(gram_bytes, min_bytes)
    chunks = stored(rows.mapInArrow(lambda batches: _pack(batches, min_bytes, gram, chunk_bytes),
                                    f"chunk bigint, ids array<{id_type}>, places binary, data binary, anchors binary, own binary, runs binary"), "chunks")
    texts = chunks.select("chunk", "ids", "places", "data")
    answers = _look_up(chunks, {"anchors": "own", "runs": None}, bucket_entries)
    steps = stored(texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda a, b: _resolve(a, b, min_bytes, gram), "chunk bigint, known binary, wanted binary, strings binary"), "steps")
    found = steps.drop("strings").unionByName(_look_up(steps, {"strings": None}, bucket_entries), allowMissingColumns=True)
    return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        lambda a, b: _cut(a, b, min_bytes), f"doc_id {id_type}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
