"""Random order for a corpus of any size, dealt out to shards: a two-pass external shuffle.

The first pass scatters the records at random over buckets that fit in
memory and writes them down.  The second pass gives each bucket a random order of its own.
The buckets one after another are then a uniformly random order of all
records, which is dealt to the shards in turn like cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hourcast.llm.scratch import stored

SEED = 20240601
BUCKET_BYTES = 16 << 20


def shuffle_to_shards(documents: DataFrame, shards: int, *, text: str = "text", seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of ``documents`` with ``shard`` (from 0) and ``slot``, the place within the shard (gapless from 0).

    Shards differ by one row at most.  The scatter depends on where a row
    lies and not on what it holds, so repeated rows and keys spread like any others.  Every row
    stays, also with nulls; existing columns named ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    place = F.struct(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    rows = stored(documents.select(F.struct(*columns).alias("record"), place.alias("place")), "scatter")

    size = rows.agg(F.sum(F.coalesce(F.octet_length(f"record.{text}"), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place.part", "place.row"), F.lit(buckets)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))

    # shuffle() is Spark's Fisher-Yates; sorting first makes the order repeatable when a task runs again.
    ordered = (rows.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("records"))
               .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("at", "found")))
    turn = F.col("begin") + F.col("at")
    return (ordered.join(begins, "bucket")
            .select("found.record.*", F.pmod(turn, F.lit(shards)).cast("int").alias("shard"), F.floor(turn / shards).cast("bigint").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, its rows in the order of their slots over one or more files.

    The random order is written down before rows move again, so a repeated task can't change it halfway.
    """
    stored(sharded, "order").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
