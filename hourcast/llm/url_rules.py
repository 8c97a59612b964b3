"""Allow and block rules for URLs, found by a sorted sweep over nested prefixes.

A rule has a host and the beginning of a path.  It fits the host and all its
subdomains; of the rules that fit a URL the longest decides.

Written with its labels reversed, a host lies in an interval that begins at the
key of each domain above it, and a path in one that begins at each of its own
beginnings.  Intervals of prefixes are nested or apart.  So when keys and rules are sorted
together, the last rule before a key and the rules around that rule are the only ones that
can hold the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "\x00"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` and for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    """``a.example.org`` -> ``org.example.a.``; the last dot keeps ``org`` from holding ``organic``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def enclosing_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``(key, active)`` for the keys that some prefix begins; ``active`` runs from the shortest to the longest.

    Both inputs have one column ``key`` without repeats.  Keys are dealt out in
    slices, each with all prefixes, and each slice is swept in order.
    """
    slices = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    begins = prefixes.select("key", F.explode(F.transform(F.sequence(F.lit(0), F.length("key")), lambda i: F.substring("key", F.lit(1), i))).alias("begin"))
    stacks = (begins.join(prefixes.select(F.col("key").alias("begin")), "begin").groupBy("key")
              .agg(F.array_sort(F.collect_list("begin")).alias("stack")))
    rules = stacks.select("key", F.lit(0).alias("turn"), "stack", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    points = keys.select("key", F.lit(1).alias("turn"), F.lit(None).cast("array<string>").alias("stack"),
                         F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int").alias("slice"))
    sweep = Window.partitionBy("slice").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = points.unionByName(rules).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("turn = 1")
    return swept.select("key", F.filter("stack", lambda rule: F.col("key").startswith(rule)).alias("active")).filter(F.size("active") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules (verdict, host, path)``; rules with a null are left out, and of
    rules for the same host and path ``block`` wins.  ``rule`` is host and path of the longest rule
    that fits, by characters of both together and then of the host, else null; the verdict is then
    ``default``.  Work is done once per host and path, so a host with very many
    pages isn't a hot key.  Existing columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    host, path = host_and_path(F.col(url))
    urls = pages.select(*[c for c in pages.columns if c not in added], host.alias("host"), path.alias("path"))
    rules = (rules.dropna(subset=["verdict", "host", "path"]).groupBy(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("rule_verdict")).withColumn("key", F.concat("rule_path", F.lit(_END), _reversed(F.col("rule_host")))))
    pairs = urls.select("host", "path").distinct()

    paths = enclosing_prefixes(pairs.select(F.col("path").alias("key")).distinct(), rules.select(F.col("rule_path").alias("key")).distinct())
    tried = (pairs.join(paths.select(F.col("key").alias("path"), F.explode("active").alias("begin")), "path")
             .withColumn("key", F.concat("begin", F.lit(_END), _reversed(F.col("host")))))
    hosts = enclosing_prefixes(tried.select("key").distinct(), rules.select("key"))
    best = hosts.select("key", F.element_at("active", -1).alias("rule_key")).join(rules.withColumnRenamed("key", "rule_key"), "rule_key")
    rule = F.struct("rule_host", "rule_path", "rule_verdict")
    found = (tried.join(best, "key").groupBy("host", "path")
             .agg(F.max_by(rule, F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))).alias("found")))
    return urls.join(found, ["host", "path"], "left").select(
        *[c for c in urls.columns if c not in added], "host", "path",
        F.concat("found.rule_host", "found.rule_path").alias("rule"), F.coalesce("found.rule_verdict", F.lit(default)).alias("verdict"))
