"""The corpus operators applied to the tables of a data folder, each over all rows and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourcast.llm import bpe, decontaminate, licences, line_rules, near_duplicates, ngram_model, quality_model, repeats, sharding, token_counts, url_rules

SHARDS = 24
MAX_TOKENS = 1024
MIN_QUALITY = 0.3
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of ids and bytes, to compare two runs or versions."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    decoded = bpe.decode(bpe.id_digest(encoded), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage, its place and the number of edits."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.find_leaks(documents, _read(spark, data_dir, "benchmark"))


def text_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by an n-gram model that learns from six sevenths of them."""
    train = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) != 2
    return ngram_model.score_texts(_read(spark, data_dir, "documents"), train)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels to learn from; a fifth, by doc_id, is held out."""
    return _read(spark, data_dir, "labels").filter(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents as a probability, and whether it reaches the limit for keeping them."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_model.score_quality(documents, quality_model.fit_quality(documents, training_labels(spark, data_dir)))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than a context of 1,024 tokens."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(documents, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts within every document, and whether it passes them and has enough text of its own."""
    documents = _read(spark, data_dir, "documents").select("doc_id", "text", "source")
    depleted = line_rules.depleted_texts(documents).withColumn("depleted", F.lit(True))
    measured = line_rules.text_rules(documents).select("*", line_rules.text_key(F.col("text")).alias("key"), line_rules.host_key(F.col("source")).alias("host")).drop("text", "source")
    return measured.join(depleted, ["host", "key"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("depleted").isNull()).alias("kept"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.scan_licences(_read(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a random order over 24 shards of equal row counts."""
    dealt = sharding.shuffle_to_shards(_read(spark, data_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page may be used."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near copies, named by the least doc_id in it."""
    return near_duplicates.near_duplicate_classes(_read(spark, data_dir, "documents")).select("doc_id", "class_id")


def unique_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how much of it repeats strings of 200 bytes found elsewhere, and a digest of the rest."""
    cut = repeats.remove_repeats(_read(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
