"""Byte-level BPE with the tiktoken library and a rank file: texts to token ids and back to bytes."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: How a text is split into pieces before merging; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut at safe boundaries near every multiple of so many characters.
PART_CHARS = 50_000

_SPLIT = regex.compile(SPLIT_PATTERN)
#: No piece holds white space after another character, so a cut between the two changes no piece.
_SAFE = regex.compile(r"(?<=\S)(?=\s)")
_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding for the content of a rank file, kept per process."""
    name = hashlib.sha256(rank_file).hexdigest()
    if name not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[name]


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut ``text`` at the first safe boundary after every ``size`` characters."""
    begin = 0
    while len(text) - begin > size:
        cut = _SAFE.search(text, begin + size)
        if not cut:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode_text(enc: tiktoken.Encoding, text: str, size: int = PART_CHARS) -> list[int]:
    """Token ids of a whole text, without special tokens.

    The library's pattern matcher runs out of stack on runs of about a million
    characters, so a part without a boundary is split here, piece by piece.
    """
    if len(text) <= size:
        return enc.encode_ordinary(text)
    ids: list[int] = []
    for part in parts(text, size):
        if len(part) <= 2 * size:
            ids += enc.encode_ordinary(part)
        else:
            for piece in _SPLIT.findall(part):
                ids += enc._encode_single_piece(piece.encode())
    return ids


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32), kind))


def _over_batches(documents: DataFrame, add, column: str, kind: str, replaces: str | None, rows: int) -> DataFrame:
    """Put the arrays that ``add`` makes of slices of ``rows`` rows into a new last column."""
    kept = [c for c in documents.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], add(part[replaces])], [*kept, column])

    schema = documents.select(*kept, F.lit(None).cast(kind).alias(column)).schema
    return documents.mapInArrow(run, schema)


def encode(documents: DataFrame, rank_path: str, *, text: str = "text", ids: str = "ids", part_chars: int = PART_CHARS) -> DataFrame:
    """Add ``ids array<int>``, the token ids of the whole ``text``; a null text has none.

    ``rank_path`` is read once, where the session runs, and sent to the tasks: rank
    files hold one line per token of a fixed vocabulary.  Other columns stay as
    they are; an existing column named ``ids`` is replaced.
    """
    with open(rank_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def add(texts: pa.Array) -> pa.Array:
        enc = encoding(ranks.value)
        return _lists([np.array(encode_text(enc, t or "", part_chars), np.int32) for t in texts.to_pylist()], pa.int32())

    return _over_batches(documents, add, ids, "array<int>", text, 500)


def decode(documents: DataFrame, rank_path: str, *, ids: str = "ids", data: str = "data") -> DataFrame:
    """Add ``data binary``, the bytes that the token ids stand for; a null list gives no bytes.

    Tokens can end within a character, so bytes are returned and not text.
    """
    with open(rank_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def add(lists: pa.Array) -> pa.Array:
        enc = encoding(ranks.value)
        return pa.array([enc.decode_bytes(x or []) for x in lists.to_pylist()], pa.binary())

    return _over_batches(documents, add, data, "binary", ids, 500)


def id_digest(documents: DataFrame, *, ids: str = "ids", digest: str = "ids_sha256") -> DataFrame:
    """Add the SHA-256, in hex, of the ids written as little-endian unsigned 32-bit integers."""

    def add(lists: pa.Array) -> pa.Array:
        filled = pc.fill_null(lists, pa.scalar([], lists.type))
        return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in filled])

    return _over_batches(documents, add, digest, "string", ids, 500)
