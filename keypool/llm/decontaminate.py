"""Benchmark passages inside training documents, found by winnowing.

From every window of ten words only the smallest hash of its four-word groups
is kept.  Equal windows keep equal hashes, so comparing the kept ones finds
every shared window; each hit is then extended to the exact words.  Everything
runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import BROADCAST_ROWS, ascii_lower, for_join, read_table, saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # everything in ASCII but digits and lower-case letters
WINDOW = 10
GROUP = 4
GROUPS = WINDOW - GROUP + 1  # word groups in a window


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def group_hashes(words: Column, size: int) -> Column:
    """A hash of the ``size`` words from each position on."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, size))))


def window_minima(hashes: Column) -> Column:
    """The smallest group hash in the window from each position on."""
    return F.transform(hashes, lambda h, i: F.least(h, *(F.get(hashes, i + j) for j in range(1, GROUPS))))


def kept_minima(words: Column) -> Column:
    """The window minima of ``words``, null where one stays the same.

    A minimum is kept where it changes and every ``GROUPS`` words, so it stands
    for the windows that start within ``GROUPS`` words from it.
    """

    def changes(minima: Column) -> Column:
        begins = lambda m, i: (i % GROUPS == 0) | (m != F.get(minima, i - 1))
        return F.transform(minima, lambda m, i: F.when((i <= F.size(words) - WINDOW) & begins(m, i), m))

    return once(group_hashes(words, GROUP), lambda hashes: once(window_minima(hashes), changes))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, start and hash of the kept minima of ``texts`` (lowered)."""
    kept = once(words(F.col("lowered")), kept_minima)
    return texts.select(*keys, F.posexplode(kept).alias("start", "hash")).where("hash is not null")


def short_groups(texts: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``keys``, start and hash of all groups of ``size`` words."""
    whole = lambda w: F.slice(group_hashes(w, size), 1, F.greatest(F.size(w) - size + 1, F.lit(0)))
    return texts.select(*keys, F.posexplode(once(words(F.col("lowered")), whole)).alias("start", "hash"))


def matching(found: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``found`` whose hash is in ``benchmark``."""
    hashes = benchmark.select("hash").distinct()
    small = hashes.count() <= BROADCAST_ROWS
    return found.join(F.broadcast(hashes) if small else hashes, "hash", "left_semi")


def windows_at(text: Column, places: Column | None = None) -> Column:
    """Start, size and words of the windows of ``text`` at ``places``, by default at all."""

    def cut(words: Column) -> Column:
        size = F.least(F.size(words), F.lit(WINDOW))
        every = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.struct(i.alias("start"), size.alias("size")))
        inside = F.filter(every if places is None else places, lambda p: p["start"] + p["size"] <= F.size(words))
        window = lambda p: F.array_join(F.slice(words, p["start"] + 1, p["size"]), " ")
        return F.transform(inside, lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"), window(p).alias("window")))

    return once(words(ascii_lower(text)), cut)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) inside passages of ``benchmark`` (item_id, text).

    A passage is any ten consecutive words of an item, or all words of a
    shorter one; A-Z count as lower case.  Returns a row per document with
    doc_id, n_words, n_hit (words inside passages) and items (the item_ids
    found, as sorted strings).  Null and empty texts have no words.  Rows with
    the same doc_id are judged by their own texts.  Items with a null item_id
    mark words but are not listed; items without words match nothing.
    """
    items = benchmark.select("item_id", "text", F.size(words(ascii_lower(F.col("text")))).alias("n_words")).where("n_words > 0")
    item_windows = items.select("item_id", F.explode(windows_at(F.col("text"))).alias("at")).select("item_id", "at.size", "at.window").distinct()

    # Unicode lower case would not do: it turns a capital sigma into one of two letters, by what follows the word.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    keys = ["doc_id", "text_hash"]
    texts = keyed.select(*keys, ascii_lower(F.col("text")).alias("lowered"))
    tests = items.select("item_id", "n_words", ascii_lower(F.col("text")).alias("lowered"))
    near = matching(fingerprints(texts, keys), fingerprints(tests, ["item_id"]))
    near = near.select(*keys, F.explode(F.sequence(F.col("start"), F.col("start") + GROUPS - 1)).alias("start"), F.lit(WINDOW).alias("size"))
    for (short,) in items.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect():
        same = short_groups(tests.where(F.col("n_words") == short), ["item_id"], short)
        near = near.union(matching(short_groups(texts, keys, short), same).select(*keys, "start", F.lit(short)))

    near = near.groupBy(*keys).agg(F.collect_set(F.struct("start", "size")).alias("places"))
    near = saved(near.select(F.col("doc_id").alias("near_id"), F.col("text_hash").alias("near_hash"), "places"), "suspected-places")
    same_text = F.col("doc_id").eqNullSafe(F.col("near_id")) & (F.col("text_hash") == F.col("near_hash"))
    # Only texts under suspicion are dealt out for the exact comparison.
    suspects = keyed.join(for_join(near.select("near_hash").distinct(), "suspects"), F.col("text_hash") == F.col("near_hash"), "left_semi")
    exact = suspects.join(near, same_text).select(*keys, F.explode(windows_at(F.col("text"), F.col("places"))).alias("at"))
    exact = exact.select(*keys, "at.*").distinct()
    hits = exact.join(item_windows, ["size", "window"])
    covered = F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    hits = hits.groupBy(*keys).agg(
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    hits = hits.select(F.col("doc_id").alias("near_id"), F.col("text_hash").alias("near_hash"), "n_hit", "items")
    counted = keyed.select(*keys, F.size(words(ascii_lower(F.col("text")))).cast("long").alias("n_words"))
    return counted.join(hits, same_text, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mark benchmark passages in all ``documents``.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the item_ids
    joined by commas) and contaminated.
    """
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
