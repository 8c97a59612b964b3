"""Token counts of whole texts under a tokenizer file, without shuffling text or pieces.

A byte-level BPE tokenizer first splits a text into pieces and then merges
within each piece, so a text has as many tokens as its pieces together.  Most
pieces of a corpus are the same few thousand strings: their lengths go to every task in
one small table.  Other pieces are encoded by the library once and kept in the
worker's own cache.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from hourcast.llm.bpe import SPLIT_PATTERN

#: Entries of the table that all tasks get, and strings tracked to find them.
FREQUENT = 10_000
TRACKED = 16_384
#: A worker's cache starts anew beyond so many pieces or characters.
CACHE_PIECES = 400_000
CACHE_CHARS = 20_000_000

_SPLIT = regex.compile(SPLIT_PATTERN)
#: Characters that this module's regular expressions and the library's class alike; other
#: texts hold letters of newer Unicode versions and go to the library whole.
_KNOWN = regex.compile(r"[\u0000-ӿऀ-௿ഀ-᯿ᴀ-῿‐-‧‰-⁞₠-₿℀-⯿　-鿿가-힣＀-￯\U0001f300-\U0001f6d7]*")

_workers: dict[str, _Lengths] = {}


class _Lengths(dict):
    """Piece -> number of tokens; unknown pieces are encoded on first use."""

    def __init__(self, tokenizer_json: str, table: dict[str, int]) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(table)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.table, self.chars = table, 0
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self.chars += len(piece)
        return n

    def count(self, text: str) -> int:
        if len(self) > CACHE_PIECES + len(self.table) or self.chars > CACHE_CHARS:
            self.clear()
            self.update(self.table)
            self.chars = 0
        if not _KNOWN.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.special and (marks := len(self.special.findall(text))):
            return marks + sum(sum(map(self.__getitem__, _SPLIT.findall(part))) for part in self.special.split(text))
        return sum(map(self.__getitem__, _SPLIT.findall(text)))


def frequent_pieces(documents: DataFrame, *, text: str = "text", size: int = FREQUENT, tracked: int = TRACKED) -> list[str]:
    """About the ``size`` most frequent pieces of all texts, from mergeable counters of fixed size.

    Each task counts its own texts; only its counters move, first to 64 groups
    and then to one.
    """
    pieces = documents.select(F.explode(F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))).alias("piece"))
    groups = pieces.groupBy(F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")).agg(F.expr(f"approx_top_k_accumulate(piece, {tracked})").alias("state"))
    top = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(state, {tracked})").alias("state")).select(F.expr(f"approx_top_k_estimate(state, {size})").alias("top"))
    row = top.first()
    return [x["item"] for x in (row["top"] if row and row["top"] else []) if len(x["item"]) <= 100]


def count_tokens(documents: DataFrame, tokenizer_path: str, *, text: str = "text", column: str = "n_tokens", frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_tokens bigint``, as many tokens as the tokenizers library gives for the whole text.

    No begin, end or padding tokens are counted; the string of a special token
    within a text is one token, as is the library's default.  A null text has
    none.  The table of frequent pieces only saves work: counts don't depend on it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    lengths = _Lengths(tokenizer_json, {})
    table = {piece: lengths[piece] for piece in frequent_pieces(documents, text=text, size=frequent)}
    sent = documents.sparkSession.sparkContext.broadcast((tokenizer_json, table))
    name = f"{tokenizer_path} {id(sent)} {os.getpid()}"
    kept = [c for c in documents.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _workers:
            _workers.clear()
            _workers[name] = _Lengths(*sent.value)
        count = _workers[name].count
        for batch in batches:
            numbers = pa.array([count(x.as_py() or "") for x in batch[text]], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], numbers], [*kept, column])

    return documents.mapInArrow(run, documents.select(*kept, F.lit(0).cast("bigint").alias(column)).schema)
