"""Benchmark passages inside documents, found with at most a given rate of edits.

A passage of m characters that occurs in a text with k edits still shares at least
m + 1 - q * (k + 1) of its q-grams with the text, and these lie within k
diagonals (place in the text minus place in the passage).  So shared q-grams are
counted in overlapping bands of diagonals; a band that reaches the bound is
verified by an alignment restricted to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hourcast.llm.scratch import stored

Q = 10
EDIT_RATE = 0.08
#: Longer passages are looked for in pieces of this length.
PIECE_CHARS = 400
#: Characters of passages that are searched for in one go over the documents.
BLOCK_CHARS = 10_000_000
#: Characters of texts that a task compares at once, beyond one text.
TEXT_CHARS = 1_000_000

#: Places of q-grams in passages that are looked at together.
HITS = 500_000

_FILTER_BITS = 22


class Passages(NamedTuple):
    """Pieces of passages and where each of their q-grams occurs, in the order of the hashes.

    A q-gram that a piece repeats has one entry for all neighbouring places, from ``place`` to ``last``.
    """

    items: np.ndarray
    codes: list[np.ndarray]
    edits: np.ndarray
    bound: np.ndarray
    grams: np.ndarray
    begins: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    last: np.ndarray
    filter: np.ndarray


def code_points(text: str) -> np.ndarray:
    """Code points with A-Z in lower case and white space as blanks; places stay the same."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hashes of all runs of q characters, joined from runs of 1, 2, 4, ... characters."""
    total, length = np.zeros(max(len(codes) - q + 1, 0), np.uint64), 0
    run, size, base = codes.astype(np.uint64), 1, 0x5851F42D4C957F2D
    while size <= q and len(total):
        if q & size:
            total *= np.uint64(base)
            total += run[length:length + len(total)]
            length += size
        run = run[:-size] * np.uint64(base) + run[size:]
        size, base = 2 * size, base * base % 2**64
    return total * np.uint64(0x9E3779B97F4A7C15) ^ total >> np.uint64(31)


def index_passages(texts: list[str], q: int = Q, edit_rate: float = EDIT_RATE) -> Passages:
    """``items`` are places in ``texts``.  A text shorter than q characters has no piece."""
    items, codes = [], []
    for i, text in enumerate(texts):
        whole = code_points(text.strip())
        cuts = np.linspace(0, len(whole), -(-len(whole) // PIECE_CHARS) + 1).astype(int) if len(whole) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= q:
                items.append(i)
                codes.append(whole[a:b])
    size = np.array([len(c) for c in codes], np.int64)
    # As many edits as asked for, but few enough that one shared q-gram is sure.
    edits = np.minimum((size * edit_rate).astype(np.int64), size // q - 1)
    grams = [_grams(c, q) for c in codes]
    flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
    piece = np.repeat(np.arange(len(codes)), [len(g) for g in grams])
    place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(flat, kind="stable")
    flat, piece, place = flat[order], piece[order], place[order]
    near = (flat[1:] == flat[:-1]) & (piece[1:] == piece[:-1]) & (np.diff(place) <= edits[piece[1:]] + 1)
    first = np.flatnonzero(np.concatenate([[True] * bool(len(flat)), ~near]))
    last = place[np.append(first[1:], len(flat)) - 1] if len(first) else place
    distinct, begins = np.unique(flat[first], return_index=True)
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[(distinct >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    return Passages(np.array(items, np.int64), codes, edits, size + 1 - q * (edits + 1), distinct, np.append(begins, len(first)), piece[first], place[first], last, known)


def align(passage: np.ndarray, text: np.ndarray, edits: int, band: int) -> tuple[int, int] | None:
    """The fewest edits, and the end in ``text``, of an occurrence of ``passage`` that begins within the first ``band`` places.

    Row by row over the passage; column j of row i stands for place i + j - edits of
    the text.  None if it takes more than ``edits``.
    """
    same = text.tobytes().find(passage.tobytes())
    if same >= 0 and same % 4 == 0 and same // 4 < band:
        return 0, same // 4 + len(passage)
    width = band + 2 * edits + 1
    padded = np.full(len(passage) + width + edits, 0xFFFFFFFF, np.uint32)
    padded[edits:edits + len(text)] = text[:len(padded) - edits]
    steps = np.arange(width)
    cost = np.where(steps >= edits, 0, edits + 1)
    for i, code in enumerate(passage):
        new = cost + (padded[i:i + width] != code)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
        if cost.min() > edits:
            return None
    best = int(cost.argmin())
    return int(cost[best]), len(passage) + best - edits


def _expand(values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``values[i]``, ``values[i] + 1``, ..., ``times[i]`` numbers for each i."""
    return np.repeat(values - np.cumsum(times) + times, times) + np.arange(times.sum())


def _bands(at: np.ndarray, slot: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Bands of diagonals of each piece (piece << 40 | band) and how many places of the text share a q-gram with it there.

    A place counts once for a band, however often the piece repeats its q-gram, since an
    alignment uses it once.  Places are worked through in portions, so memory doesn't grow with the number of hits.
    """
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.cumsum(passages.begins[slot + 1] - passages.begins[slot])
    first = 0
    while first < len(at):
        part = slice(first, max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + HITS, "right"))))
        times = passages.begins[slot[part] + 1] - passages.begins[slot[part]]
        hit, place = _expand(passages.begins[slot[part]], times), np.repeat(at[part], times) + PIECE_CHARS
        piece = passages.piece[hit]
        step = passages.edits[piece] + 1
        low, high = (place - passages.last[hit]) // step, (place - passages.place[hit]) // step
        # Bands are two steps wide and begin at every step, so any k + 1 diagonals lie in one of them.
        low = np.maximum(low - 1, 0)
        band, new = np.unique(np.repeat(piece << 40, high - low + 1) | _expand(low, high - low + 1), return_counts=True)
        keys, which = np.unique(np.concatenate([keys, band]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([counts, new]), len(keys)).astype(np.int64)
        first = part.stop
    return keys, counts


def find_passages(texts: list[str], passages: Passages, q: int = Q) -> list[tuple[int, int, int, int]]:
    """``(text, item, end, edits)`` for each text and passage piece that it holds, at the best place."""
    codes = [code_points(t) for t in texts]
    begins = np.cumsum([0, *[len(c) + q for c in codes]])
    joined = np.full(begins[-1], 0xFFFFFFFE, np.uint32)
    for c, b in zip(codes, begins):
        joined[b:b + len(c)] = c
    grams = _grams(joined, q)
    at = np.flatnonzero(passages.filter[(grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    slot = np.minimum(np.searchsorted(passages.grams, grams[at]), len(passages.grams) - 1)
    known = passages.grams[slot] == grams[at]
    at, slot = at[known], slot[known]
    keys, counts = _bands(at, slot, passages)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for key in keys[counts >= passages.bound[keys >> 40]]:
        p, band = int(key >> 40), int(key & ((1 << 40) - 1))
        edits = int(passages.edits[p])
        first = band * (edits + 1) - PIECE_CHARS - edits
        # The text in which most of the region lies.
        t = int(np.clip(np.searchsorted(begins, first + edits + len(passages.codes[p]) // 2, "right") - 1, 0, len(codes) - 1))
        if found.get((t, p), (1, 0))[0] == 0:
            continue
        start = max(first - int(begins[t]), 0)
        region = codes[t][start:start + len(passages.codes[p]) + 4 * edits + 2]
        best = align(passages.codes[p], region, edits, 4 * edits + 2)
        if best and best[0] < found.get((t, p), (edits + 1, 0))[0]:
            found[t, p] = best[0], start + best[1]
    return [(t, int(passages.items[p]), end, cost) for (t, p), (cost, end) in found.items()]


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list[Any], list[str]]]:
    """Item ids and texts in blocks of bounded size; the driver holds one block at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.dropna(subset=["text"]).select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", q: int = Q, edit_rate: float = EDIT_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Documents that hold a passage of ``benchmark (item_id, text)``: a row per document row and passage piece.

    Returns ``documents`` without its text, with ``item_id``, ``end`` (the place after the
    occurrence, in characters) and ``edits``.  Letter case and kinds of white
    space don't matter.  Null texts hold nothing; passages of fewer than q
    characters are no evidence and are left out.  A benchmark beyond
    ``block_chars`` is searched for in several passes over the documents.
    """
    kept = [c for c in documents.columns if c not in (text, "item_id", "end", "edits")]
    id_type = benchmark.schema["item_id"].dataType
    schema = documents.select(*kept, F.lit(None).cast(id_type).alias("item_id"), F.lit(0).cast("bigint").alias("end"), F.lit(0).alias("edits")).schema
    context, parts = documents.sparkSession.sparkContext, []
    for ids, texts in _blocks(benchmark, block_chars):
        if parts:  # more than one block: keep results, not indexes
            parts[-1] = stored(parts[-1], "leaks")
        passages = index_passages(texts, q, edit_rate)
        if len(passages.codes):
            parts.append(documents.mapInArrow(_search(context.broadcast((ids, passages)), kept, text, q, to_arrow_type(id_type)), schema))
    if not parts:
        return documents.sparkSession.createDataFrame([], schema)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _portions(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of at most ``TEXT_CHARS`` together, or one longer text, and the place of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > TEXT_CHARS:
            yield first, [t or "" for t in texts[first:i]]
            first, size = i, 0
        size += len(text or "")
    if texts:
        yield first, [t or "" for t in texts[first:]]


def _search(sent, kept: list[str], text: str, q: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, passages = sent.value
        for batch in batches:
            for first, texts in _portions(batch[text].to_pylist()):
                if found := find_passages(texts, passages, q):
                    rows, items, ends, edits = zip(*found)
                    owner = pa.array([first + r for r in rows])
                    columns = [pa.array([ids[i] for i in items], id_type), pa.array(ends, pa.int64()), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays([*[batch[c].take(owner) for c in kept], *columns], [*kept, "item_id", "end", "edits"])

    return run


def drop_leaks(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", q: int = Q, edit_rate: float = EDIT_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no passage of ``benchmark``, unchanged.

    Rows are dropped where they lie, so nothing is shuffled.  The result of each block of a large
    benchmark but the last is written to the shared folder.
    """
    context, clean = documents.sparkSession.sparkContext, documents
    for ids, texts in _blocks(benchmark, block_chars):
        if clean is not documents:
            clean = stored(clean, "clean")
        passages = index_passages(texts, q, edit_rate)
        if len(passages.codes):
            clean = clean.mapInArrow(_filter_clean(context.broadcast(passages), text, q), documents.schema)
    return clean


def _filter_clean(sent, text: str, q: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for first, texts in _portions(batch[text].to_pylist()):
                keep[[first + t for t, *_ in find_passages(texts, sent.value, q)]] = False
            yield batch.filter(pa.array(keep))

    return run
