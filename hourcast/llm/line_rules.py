"""Quality rules for documents: counts within a text, and lines that very many documents of a host share.

Everything is a DataFrame expression.  Texts are read where they lie: only hashes of lines
are shuffled, and what to reject or remove comes back as a list of keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.scratch import stored

#: White space that parts words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: A line in more than so many documents of one host is boilerplate.
MAX_DOCUMENTS = 100
#: Texts are near copies if they share this part of their runs of five words, as estimated from the least hashes of each.
SIMILARITY = 0.8
SKETCH = 128
#: Texts are compared if they share one of so many least hashes.
PROBES = 12
#: A document is depleted if less than this part of its words is outside such lines.
MIN_LEFT_PERCENT = 20


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _covered(windows: Column) -> Column:
    """Words inside those windows whose hash occurs again in ``windows``."""

    def repeated(found: Column) -> Column:
        again = F.filter(F.transform(found, lambda x, i: F.when(
            (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"]), x["at"])), lambda at: at.isNotNull())
        return _let(F.sort_array(again), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x))

    # sort_array compares values directly; array_sort would call a function for each comparison.
    marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_let(marked, repeated))


def text_measures(text: Column) -> Column:
    """Struct of ``n_words`` and ``n_repeat_words``."""

    def measure(hashes: Column) -> Column:
        n = F.size(hashes)
        windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))
        return _let(F.coalesce(windows, F.array().cast("array<bigint>")), lambda w: F.struct(
            n.cast("bigint").alias("n_words"), _covered(w).cast("bigint").alias("n_repeat_words")))

    return _let(F.transform(_words(text), lambda w: F.xxhash64(w)), measure)


def _lines(text: Column) -> Column:
    """Lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _fails(measures: Column) -> Column:
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"])


def text_rules(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    ``word_chars`` are the characters of all words, ``n_dup_lines`` the lines equal to an
    earlier one, ``n_repeat_words`` the words inside runs of five words that the text
    has twice or more.  A null text counts as empty and fails.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    measures = text_measures(whole)
    return (documents.withColumn("measures_", measures)
            .withColumn("n_words", F.col("measures_.n_words"))
            .withColumn("word_chars", F.length(F.regexp_replace(F.replace(whole, F.lit(" "), F.lit("")), r"[\x09-\x0D]+", "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(whole) - F.length(F.regexp_replace(whole, f"[{SYMBOLS}]+", ""))).cast("bigint"))
            .withColumn("n_dup_lines", _let(_lines(whole), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
            .withColumn("n_repeat_words", F.col("measures_.n_repeat_words"))
            .withColumn("base_failed", _fails(F.col("measures_")))
            .drop("measures_"))


def _count(text: Column, *chars: str) -> Column:
    """How often these characters occur in a text."""
    rest = text
    for char in chars:
        rest = F.replace(rest, F.lit(char), F.lit(""))
    return F.length(text) - F.length(rest)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _sketch(text: Column) -> Column:
    """The least hashes of runs of five words, in order; a shorter text is one run."""

    def least(words: Column) -> Column:
        n = F.size(words)
        runs = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.hash(*[F.get(words, i + k) for k in range(WINDOW)])))
        return F.slice(F.sort_array(F.array_distinct(F.coalesce(runs, F.array(F.hash(words))))), 1, SKETCH)

    return _let(F.transform(_words(text), lambda w: F.xxhash64(w)), least)


def _similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets, estimated from their sketches; exact for sets that fit into them."""
    return _let(F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH), lambda both: F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def near_copies(texts: DataFrame) -> DataFrame:
    """``(node, component)`` for those of ``texts (key, sketch)`` that have near copies; each group of them is a component.

    Texts that share a hash are compared with the first and the last of them only, so a
    group costs a few rows for each of its texts, however large it is.
    """
    probes = texts.select("key", F.explode(F.slice("sketch", 1, PROBES)).alias("hash"))
    ends = probes.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first <> last")
    pairs = (probes.join(ends, "hash").select("key", F.explode(F.array("first", "last")).alias("other")).filter("key <> other")
             .select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct())
    links = (pairs.join(texts.select(F.col("key").alias("a"), F.col("sketch").alias("x")), "a").join(texts.select(F.col("key").alias("b"), F.col("sketch").alias("y")), "b")
             .filter(_similarity(F.col("x"), F.col("y")) >= SIMILARITY).select("a", "b"))
    return connected_components(links)


def host_key(host: Column) -> Column:
    """A host as ``depleted_texts`` names it; null is a host of its own."""
    return F.coalesce(host.cast("string"), F.lit("\x00"))


def boilerplate(documents: DataFrame, *, text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS,
                min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """``(host, key, lines, depleted)`` of the texts with boilerplate lines.

    ``lines`` are the places of these lines among the lines of the text that hold a word, from 0;
    ``depleted`` tells whether they leave too little of it.
    Lines are compared in lower case, with white space joined and digits as 0.
    A line is boilerplate on a host if more than ``max_documents`` documents of the host have it,
    however many the host has.  Copies and near copies of a text count as one document,
    so that a popular text isn't taken for boilerplate.  A null host is a host of its own.
    """

    # The whole text is brought into its compared form at once; functions over array elements would be interpreted.
    flat = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20[\x20\x09\x0B-\x0D]+", " ")
    flat = F.regexp_replace(F.regexp_replace(flat, r"\d+", "0"), r" ?\n[ \n]*", "\n")
    rows = (documents.select(host_key(F.col(host)).alias("host"), text_key(F.col(text)).alias("key"), F.btrim(flat, F.lit(" \n")).alias("flat"))
            .withColumn("n_words", _count(F.col("flat"), " ", "\n") + 1)
            .select("host", "key", "n_words", F.posexplode_outer(F.split("flat", "\n")).alias("at", "line"))
            .filter("line != ''")
            .select("host", "key", "n_words", "at", F.xxhash64("line").alias("line"), (_count(F.col("line"), " ") + 1).alias("words")))
    rows = stored(rows, "lines")
    # Only lines that many different texts have can be boilerplate; near copies are searched among these texts.
    held = rows.select("host", "line", "key").distinct()
    often = held.groupBy("host", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") > max_documents).select("host", "line")
    held = stored(held.join(often, ["host", "line"]), "shared-lines")
    sketches = documents.select(text_key(F.col(text)).alias("key"), _sketch(F.coalesce(F.col(text), F.lit(""))).alias("sketch")).dropDuplicates(["key"])
    copies = near_copies(stored(sketches.join(held.select("key").distinct(), "key"), "sketches")).withColumnRenamed("node", "key")
    common = (held.join(copies, "key", "left").select("host", "line", F.coalesce("component", "key").alias("group")).distinct()
              .groupBy("host", "line").agg(F.count("*").alias("documents"))
              .filter(F.col("documents") > max_documents).select("host", "line"))
    # Copies of a text give the same lines at the same places, and are one text here.
    removed = (rows.join(common, ["host", "line"]).groupBy("host", "key", "at").agg(F.max(F.struct("n_words", "words")).alias("x"))
               .groupBy("host", "key").agg(F.sum("x.words").alias("removed"), F.first("x.n_words").alias("n_words"), F.collect_list("at").alias("lines")))
    left = F.col("n_words") - F.col("removed")
    return removed.select("host", "key", "lines", ((100 * left < min_left_percent * F.col("n_words")) | (left < MIN_WORDS)).alias("depleted"))


def depleted_texts(documents: DataFrame, **options) -> DataFrame:
    """``(host, key)`` of the texts that boilerplate lines leave too little of; options as for ``boilerplate``."""
    return boilerplate(documents, **options).filter("depleted").select("host", "key")


def without_lines(text: Column, places: Column) -> Column:
    """A text without some of its lines, given by their places among the lines that hold a word."""

    def rest(lines: Column) -> Column:
        worded = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull())
        gone = _let(worded, lambda found: F.transform(places, lambda at: F.get(found, at)))
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n")

    return _let(F.split(text, "\n"), rest)


def apply_rules(documents: DataFrame, *, text: str = "text", host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that pass the rules within their text and aren't depleted, without their boilerplate lines.

    The rules within a text judge it as it came.  All other columns stay as they are.
    """
    found = boilerplate(documents, text=text, host=host, max_documents=max_documents).select(
        F.col("host").alias("found_host_"), F.col("key").alias("found_key_"), F.col("lines").alias("found_lines_"), F.col("depleted").alias("depleted_"))
    key, at = text_key(documents[text]), host_key(documents[host])
    kept = documents.join(found, (key == F.col("found_key_")) & (at == F.col("found_host_")), "left").filter("depleted_ is null or not depleted_")
    cleaned = F.when(F.col("found_lines_").isNull(), F.col(text)).otherwise(without_lines(F.col(text), F.col("found_lines_")))
    passed = kept.filter(~_let(text_measures(F.coalesce(F.col(text), F.lit(""))), _fails))
    return passed.select([cleaned.alias(c) if c == text else F.col(c) for c in documents.columns])
