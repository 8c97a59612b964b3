"""A Merkle tree over the rows of a data set: one digest for all, and a short proof for each row.

Each row is a leaf.  The leaves of one tree stand in order, and every eight consecutive nodes
become the digest of their digests until one is left, the subroot.  The subroots, in the order of their trees, likewise
give the root.  The proof of a row is the digests beside its way up; with them anyone can
compute the root from the row alone.

The place of a leaf, in digits to the base eight, says where it belongs at every level.
Grouping by all digits but the last joins siblings; their structs go into the struct of the
parent, the next digit goes, and so on for four levels.  So a block of 4,096 leaves becomes
one nested row, whatever the size of the tree, and the blocks are the leaves of the next,
much smaller, step.  On the way back each block learns the path above it, and its rows are unfolded with their
siblings by ``transform`` and ``explode``.  Leaves are never joined; only block rows are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from hourcast.llm.scratch import stored

WIDTH = 8
#: Levels that are nested in one row.
LEVELS = 4
BLOCK = WIDTH ** LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _no_path() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>")


def leaf_digest(*values: str | Column) -> Column:
    """Digest of a row: of each value its size in bytes, a colon and the value; ``-`` for a null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _ranked(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Number the rows of each ``tree`` from 0, add the tree's size ``n``, and return the size of the largest.

    Rows are sorted in ranges, so a tree with most of the rows is spread over many tasks; a
    row's number follows from its place in its part and the sizes of the parts before.
    """
    by = [F.col("tree"), *order]
    sorted_rows = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("row", 33)
    sizes = sorted_rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    ranked = sorted_rows.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")
    return ranked, starts.agg(F.max("n")).first()[0] or 0


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes (tree, n, rank, hash, item)``, with its digest and its nested nodes."""
    digits = [f"digit{i}" for i in range(LEVELS)]
    split = nodes.select("tree", "n", F.expr(f"rank div {BLOCK}").alias("block"), *[F.expr(f"rank div {WIDTH ** i} % {WIDTH}").alias(d) for i, d in enumerate(digits)], "hash", F.col("item").alias("below"))
    split = split.repartition("tree", "block")
    for level, digit in enumerate(digits):
        split = split.groupBy("tree", "n", "block", *digits[level + 1:]).agg(F.sort_array(F.collect_list(F.struct(digit, "hash", "below"))).alias("below"))
        # A node that is alone at its level is the subroot already.
        split = split.withColumn("hash", F.when(F.col("n") > WIDTH ** level, F.sha2(F.array_join("below.hash", ""), 256)).otherwise(F.col("below")[0]["hash"]))
    return split


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with the siblings on its way up added to the ``path`` above its block."""
    for level in reversed(range(LEVELS)):
        hashes = F.col("below.hash")
        beside = F.transform("below", lambda node, at: F.struct(node["hash"].alias("hash"), node["below"].alias("below"), F.struct(
            F.array_join(F.slice(hashes, 1, at), "").alias("left"), F.array_join(F.slice(hashes, at + 2, WIDTH), "").alias("right")).alias("beside")))
        step = F.when(F.col("n") > WIDTH ** level, F.array("node.beside")).otherwise(_no_path())
        blocks = blocks.withColumn("node", F.explode(beside)).select("n", "subroot", "root", F.concat(step, "path").alias("path"), F.col("node.hash").alias("hash"), F.col("node.below").alias("below"))
    return blocks.select(F.col("below").alias("item"), "hash", "path", "subroot", "root")


def _climb(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """Path, subroot and root of every node; ``above`` gives the path from each tree's subroot to the root."""
    blocks = stored(_nested(nodes), "blocks")
    if largest > BLOCK:
        upper = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("rank"), "hash", F.struct("tree", "block").alias("item"))
        paths = _climb(upper, -(-largest // BLOCK), above).select("item.tree", "item.block", "path", "subroot", "root")
        return _unfolded(blocks.drop("hash").join(paths, ["tree", "block"]))
    blocks = blocks.withColumnRenamed("hash", "subroot")
    if above is None:
        return _unfolded(blocks.withColumn("root", F.col("subroot")).withColumn("path", _no_path()))
    return _unfolded(blocks.join(above(blocks.select("tree", "subroot")), "tree"))


def _join_trees(subroots: DataFrame) -> DataFrame:
    trees, count = _ranked(subroots.select(F.lit("").alias("tree"), F.col("subroot").alias("hash"), F.col("tree").alias("item")), [F.col("item")])
    return _climb(trees, count, None).select(F.col("item").alias("tree"), "path", "root")


def prove_rows(documents: DataFrame, *, tree: str = "lang", key: str = "doc_id", fields: tuple[str, ...] = FIELDS, keep: dict[str, Column] | None = None) -> DataFrame:
    """A proof for every row of ``documents``.

    The rows with one value of ``tree``, nulls among them, form a tree, in the order of ``key``, nulls first; rows that
    share a key are ordered by digest, so the input's order never matters.  Returns ``key``,
    ``leaf``, ``subroot``, ``root``, ``path`` (for each level, from the leaf up, the digests ``left`` and ``right`` of the
    node, joined) and the columns of ``keep``, computed from the row.  Other columns are left out.
    """
    kept = keep or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = documents.select(group.alias("tree"), leaf_digest(*fields).alias("hash"), F.struct(F.col(key).alias("key"), *[c.alias(f"kept_{name}") for name, c in kept.items()]).alias("item"))
    leaves, largest = _ranked(rows, [F.col("item.key"), F.col("hash"), F.col("item")])
    return _climb(leaves, largest, _join_trees).select(
        F.col("item.key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "path", *[F.col(f"item.kept_{name}").alias(name) for name in kept])


def check_copy(documents: DataFrame, received: str, *, text: str = "text") -> DataFrame:
    """Check texts that came back from elsewhere, in the column ``received``, against the proofs of ``documents``.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings), ``folded_root`` (the root that
    follows from the received text) and ``verified``, whether it is the true one.
    """
    copy = leaf_digest(*[received if f == text else f for f in FIELDS])
    proved = prove_rows(documents, keep={"copy": copy})
    folded = proved.withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
