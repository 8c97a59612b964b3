"""Near-duplicate documents: weighted MinHash signatures, banded joining, exact check.

Two texts are linked when the sets of their runs of five words have a Jaccard
similarity of at least 0.8.  A class is a connected component of links;
equal texts always share a class.

1. Texts are named by their MD5, so copies of a text are one node from here on.
2. Every text gets a signature by dart throwing (``darts``).  Texts that agree in
   all five values of one of 24 bands are candidates; a pair at similarity 0.8
   is missed with probability 0.00007.
3. Candidates form coarse groups through the least text of each band value, so
   that a value shared by very many texts costs one row for each.
4. Within a coarse group the links are found exactly, by searching outwards
   from one text at a time over those not yet reached.  Groups beyond one
   task's memory are dealt out in pieces that compare hubs of the other pieces
   with their own texts, until every text outside the largest cluster was a hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.darts import signatures
from hourcast.llm.scratch import stored
from hourcast.llm.wordhash import hash_shingles, hash_words, mix, portions

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5
#: Shingles of a coarse group that one task compares (4 bytes each).
PIECE_SHINGLES = 4_000_000
#: Texts of a group in pieces that are compared with all its pieces in one step.
HUBS = 256
#: Shingles looked up at once, or those of one larger text.
BLOCK = 1 << 18


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The shingles of each text, as views of the column's memory."""
    found = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].tolist()
        raw = np.frombuffer(data or b"", np.uint8)
        found += [raw[begin:end].view(np.uint32) for begin, end in zip(ends, ends[1:])]
    return found


def _sign(batches: Iterator[pa.RecordBatch], weighted: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch, "text", 256):
            runs = hash_shingles(hash_words(part["text"]), SHINGLE_WORDS)
            sets, counts = [], []
            for begin, end in zip(np.r_[0, runs.ends[:-1]], runs.ends):
                values, times = np.unique(runs.hashes[begin:end], return_counts=True)
                sets.append(values)
                counts.append(times)
            ends = np.cumsum([len(x) for x in sets])
            weights = np.concatenate(counts).astype(float) if weighted else np.ones(ends[-1])
            rows = signatures(np.concatenate(sets), weights, ends, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(rows), 0)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            yield pa.record_batch({
                "node": part["node"],
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
                "shingles": pa.array([np.unique(x.astype(np.uint32)).tobytes() for x in sets], pa.binary()),
                "size": pa.array(np.diff(ends, prepend=0)),
            })


def _overlaps(hub: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of ``hub`` with each set; sets lie one after another in ``values`` and aren't empty."""
    shared, ends, first = np.empty(len(starts), np.int64), starts + sizes, 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
        part = values[starts[first]:ends[last - 1]]
        found = hub[np.minimum(np.searchsorted(hub, part), len(hub) - 1)] == part
        shared[first:last] = np.add.reduceat(found, starts[first:last] - starts[first], dtype=np.int64)
        first = last
    return shared / (len(hub) + sizes - shared)


def cluster(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each sorted set the index of the first set of its component of links."""
    label = np.full(len(sets), -1)
    left = np.flatnonzero([len(x) > 0 for x in sets])
    label[[len(x) == 0 for x in sets]] = next((i for i, x in enumerate(sets) if not len(x)), -1)
    while len(left):
        first, left = left[0], left[1:]
        label[first], queue = first, [first]
        sizes = np.array([len(sets[i]) for i in left], np.int64)
        values = np.concatenate([sets[i] for i in left]) if len(left) else None
        while queue and len(left):
            hub = sets[queue.pop()]
            near = _overlaps(hub, values, np.cumsum(sizes) - sizes, sizes) >= similarity
            if near.any():
                label[left[near]] = first
                queue += left[near].tolist()
                values, left, sizes = values[np.repeat(~near, sizes)], left[~near], sizes[~near]
    return label


def _cluster_piece(table: pa.Table) -> pa.Table:
    nodes = table["node"].to_pylist()
    order = sorted(range(len(nodes)), key=nodes.__getitem__)
    sets = _sets(table["shingles"])
    label = cluster([sets[i] for i in order], SIMILARITY)
    return pa.table({"node": pa.array([nodes[i] for i in order], pa.binary()), "label": pa.array([nodes[order[i]] for i in label], pa.binary())})


def _link_hubs(table: pa.Table) -> pa.Table:
    """Links between the clusters of a piece's texts and those of the hubs sent to it."""
    is_hub = np.array(table["hub"].to_pylist())
    sets = _sets(table["shingles"])
    labels = np.array(table["label"].to_pylist(), object)
    own = np.array([i for i in np.flatnonzero(~is_hub) if len(sets[i])], int)
    found = set()
    if len(own):
        sizes = np.array([len(sets[i]) for i in own])
        values = np.concatenate([sets[i] for i in own])
        for i in np.flatnonzero(is_hub):
            if len(sets[i]):
                near = _overlaps(sets[i], values, np.cumsum(sizes) - sizes, sizes) >= SIMILARITY
                found |= {(labels[i], x) for x in labels[own[near]] if x != labels[i]}
    return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})


def _link_pieces(members: DataFrame, labels: DataFrame, hubs: int) -> DataFrame:
    """Join the clusters of groups that lie in more than one piece; returns their ``(node, label)``.

    Each step sends about ``hubs`` texts of every group to all pieces of the group.  First come the
    texts that name a cluster, one each, which joins most clusters of a large class at once; then
    the others that still are outside.  The cluster that is largest at the start, its home, needs no hubs: a link to
    it is found from the other side.  So the number of steps grows with the texts outside the largest class, not with its size.
    """
    state = stored(members.join(labels, "node").withColumn("names", F.col("node") == F.col("label")), "pieces")
    sizes = state.groupBy("component", "label").agg(F.count("*").alias("n"))
    homes = stored(sizes.groupBy("component").agg(F.max_by("label", F.struct("n", "label")).alias("home")), "homes")
    pieces = stored(state.select("component", "piece").distinct(), "piece-list")
    columns = ["component", "piece", "hub", "label", "shingles"]
    for names in (True, False):
        outside = state.join(homes, "component").filter((F.col("label") != F.col("home")) & (F.col("names") == names))
        steps = stored(outside.groupBy("component").agg(F.ceil(F.count("*") / hubs).alias("steps")), "steps")
        for step in range(steps.agg(F.max("steps")).first()[0] or 0):
            sent = (state.join(homes, "component").join(steps, "component")
                    .filter((F.col("label") != F.col("home")) & (F.col("names") == names) & (F.pmod(F.xxhash64("node"), "steps") == step)))
            if sent.isEmpty():
                continue
            sent = sent.drop("piece").join(pieces, "component").withColumn("hub", F.lit(True))
            links = (state.withColumn("hub", F.lit(False)).select(columns).unionByName(sent.select(columns))
                     .groupBy("component", "piece").applyInArrow(_link_hubs, "a binary, b binary"))
            merged = stored(connected_components(links).toDF("label", "joined"), "merged")
            state = stored(state.join(merged, "label", "left").withColumn("label", F.coalesce("joined", "label")).drop("joined"), "pieces")
            homes = stored(homes.join(merged.withColumnRenamed("label", "home"), "home", "left").withColumn("home", F.coalesce("joined", "home")).drop("joined"), "homes")
    return state.select("node", "label")


def near_duplicate_classes(documents: DataFrame, *, weighted: bool = False, piece_shingles: int = PIECE_SHINGLES, hubs: int = HUBS) -> DataFrame:
    """``(doc_id, node, class_id)`` for every row of ``documents (doc_id, text, ...)``.

    ``node`` is the MD5 of the text and ``class_id`` the least doc_id of the class.
    A null text counts as empty.  Texts without words share one class; a text of
    one to four words is one run.  Repeated rows get the same class.
    ``weighted`` lets the signature count how often a run occurs in a text;
    links are decided on sets of runs either way.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    named = stored(rows.select("doc_id", "node"), "nodes")
    signed = stored(rows.select("node", "text").mapInArrow(
        lambda batches: _sign(batches, weighted), "node binary, bands array<bigint>, shingles binary, size bigint"), "signatures")

    bands = signed.select("node", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b <> last").drop("last")
    groups = stored(connected_components(bands.join(least, "band").select(F.col("node").alias("a"), "b").filter("a <> b")), "coarse")

    sizes = (signed.select("node", "size").join(groups, "node").distinct().groupBy("component")
             .agg(F.ceil(F.sum("size") / piece_shingles).alias("pieces")))
    sizes = stored(sizes, "sizes")
    # Members of groups grow with the corpus: sort-merge joins keep the plan the same at every size.
    members = (signed.select("node", "shingles").join(groups.hint("merge"), "node").dropDuplicates(["node"]).join(sizes, "component")
               .withColumn("piece", F.pmod(F.xxhash64("node"), F.greatest("pieces", F.lit(1)))))
    labels = stored(members.groupBy("component", "piece").applyInArrow(_cluster_piece, "node binary, label binary"), "labels")
    if not sizes.filter("pieces > 1").isEmpty():
        joined = _link_pieces(members.filter("pieces > 1").drop("pieces"), labels, hubs)
        labels = labels.join(joined.withColumnRenamed("label", "joined"), "node", "left").select("node", F.coalesce("joined", "label").alias("label"))

    nodes = named.groupBy("node").agg(F.min("doc_id").alias("first")).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = nodes.groupBy("label").agg(F.min("first").alias("class_id"))
    return named.join(nodes.join(classes, "label").select("node", "class_id"), "node").select("doc_id", "node", "class_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that give their class its name, one of each class, with all their columns.

    Of rows that repeat both doc_id and text one stays.  Classes whose doc_ids
    are all null keep one row each as well.
    """
    classes = near_duplicate_classes(documents)
    kept = (classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("doc_id", "node").agg(F.count("*").alias("times"))
            .select(F.col("doc_id").alias("kept_id_"), F.col("node").alias("kept_node_"), F.col("times").alias("kept_times_")))
    found = documents.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("kept_id_")) & (F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("kept_node_")))
    once = found.filter("kept_times_ = 1").select(documents.columns)
    again = found.filter("kept_times_ > 1").dropDuplicates(["kept_id_", "kept_node_"]).select(documents.columns)
    return once.unionByName(again)
