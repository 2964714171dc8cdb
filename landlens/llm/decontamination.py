"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of ten words, whose hashes are broadcast while they are few.
A document need not look up all its windows: each of them holds a whole five-word piece that
starts at a multiple of six, so only these pieces are looked up among the benchmark's. Around the
ones found, every window is looked up, and hits are verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, stored, without_documents

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows of the benchmark up to which their table is broadcast (about 100 bytes each).
BROADCAST_WINDOWS = 500_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def _hash(words: str, at: Column, length: int | Column) -> Column:
    # lower() finds a superset of the ASCII-only matches, which the exact words then decide.
    return F.xxhash64(F.transform(F.slice(words, at + 1, length), F.lower))


def _starts(words: str, length: int | Column, step: int = 1) -> Column:
    """Starts of the runs of ``length`` words at multiples of ``step``; NULL if there are fewer words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)))


def _exact(words: str, at: Column, length: Column) -> Column:
    return F.translate(F.array_join(F.slice(words, at + 1, length), " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(length, hash, passage, items)``: the distinct windows of ``benchmark(item_id, text)``.

    An item of fewer words than a window is one window of its own length; NULL texts and
    texts without words have none. Repeated items are listed once.
    """
    words = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    words = words.withColumn("length", F.least(F.size("words"), F.lit(window)))
    return (words.select("item_id", "words", "length", F.explode(_starts("words", F.col("length"))).alias("pos"))
            .select("length", _hash("words", F.col("pos"), F.col("length")).alias("hash"), "item_id",
                    _exact("words", F.col("pos"), F.col("length")).alias("passage"))
            .groupBy("length", "hash", "passage")
            .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))


def _hits(words: DataFrame, known: DataFrame, lengths: list[int],
          small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Occurrences ``(doc_id, text_key, pos, length, items)`` of the benchmark windows.

    Every piece carries only the words of the windows that can hold it, so what is shuffled for a
    large benchmark grows with the texts, however long one of them is.
    """
    def pieces(length: int) -> Column:
        step = length // 2 + 1
        size = length - step + 1
        found = F.transform(_starts("words", size, step), lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("at"), _hash("words", i, size).alias("part")))
        return F.when(F.size("words") >= length, found)

    length, step = F.col("length"), F.expr("int(length div 2 + 1)")
    parts = known.select("length", F.split("passage", " ").alias("own")).select("length", F.explode(
        F.transform(F.sequence(F.lit(0), step - 1), lambda i: _hash("own", i, length - step + 1))).alias("part"))
    first = F.greatest(F.col("at") - step + 1, F.lit(0))
    last = F.least(F.col("at"), F.size("words") - length)
    near = (words.select("doc_id", "text_key", "words",
                         F.inline(F.flatten(F.array_compact(F.array(*map(pieces, lengths))))))
            .select("doc_id", "text_key", "length", "part", first.alias("first"),
                    F.slice("words", first + 1, last - first + length).alias("near"))
            .join(small(parts.distinct()), ["length", "part"], "left_semi"))
    return (near.select("doc_id", "text_key", "length", "first", "near",
                        F.explode(F.sequence(F.lit(0), F.size("near") - length)).alias("nth"))
            .withColumn("hash", _hash("near", F.col("nth"), length))
            .join(small(known), ["length", "hash"])
            .where(_exact("near", F.col("nth"), length) == F.col("passage"))
            .select("doc_id", "text_key", (F.col("first") + F.col("nth")).alias("pos"), "length", "items"))


def _covered(spans: Column) -> Column:
    """Words covered by a sorted array of (pos, length)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.pos + s.length - F.greatest(a.end, s.pos))).alias("n"),
        F.greatest(a.end, s.pos + s.length).alias("end")), lambda a: a.n)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Benchmark passages in every row of ``docs(doc_id, text, ...)``.

    Words are runs of digits, letters and non-ASCII characters; A-Z equal a-z. ``n_hit`` words
    lie in an occurrence of a benchmark window, ``n_items`` items have one, and
    ``items_sha256`` is the SHA-256 of their ids, sorted as strings and joined by commas. NULL
    texts have no words. Rows that repeat both doc_id and text are returned as often as they
    occur, with equal results. An empty benchmark contaminates nothing. A benchmark of more than
    ``broadcast_windows`` distinct windows is joined by a shuffle, with the same result.
    """
    known = stored(docs.sparkSession, benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = known.groupBy("length").count().collect()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    words = keyed.select("doc_id", "text_key", _words("text").alias("words"))
    few = sum(r["count"] for r in sizes) <= broadcast_windows
    counted = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    if not sizes:
        joined = counted.withColumns({"n_hit": F.lit(0), "items": F.array().cast("array<string>")})
    else:
        hits = _hits(words, known, sorted(r["length"] for r in sizes), F.broadcast if few else lambda table: table)
        per_doc = hits.groupBy("doc_id", "text_key").agg(
            _covered(F.sort_array(F.collect_set(F.struct("pos", "length")))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")) \
            .toDF("hit_id", "hit_key", "n_hit", "items")
        joined = counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                              & (F.col("text_key") == F.col("hit_key")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window.

    Rows that share a doc_id go together; rows without doc_id are kept.
    """
    found = contamination(docs, benchmark, window).where("contaminated")
    return without_documents(spark, docs, found.select("doc_id"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
