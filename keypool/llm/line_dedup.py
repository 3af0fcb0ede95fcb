"""Removal of lines that many documents share.

Two Bloom filters find the few lines worth comparing.  Each task sends 8-byte
hashes of its lines, at most two of a kind, to the task that owns their slice
of the filters.  A hash already in the once-seen filter enters the twice-seen
one.  Only lines in the twice-seen filter are then shuffled and counted
exactly, so a false hit costs time and changes nothing.  Both filters and the
number of slices follow the size of the texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import fresh_name, read_table, saved

SPACE = " \t\n\x0b\x0c\r"
BITS = 10  # of a filter for each line it may hold: about one false hit in a hundred
ONCE_BITS = 1 << 27  # at most in a slice's once-seen filter, held by one task at a time
TWICE_BITS = 1 << 30  # at most in all twice-seen filters, which every executor gets


def line_key(line: str, shortest: int) -> bytes | None:
    """What makes two lines equal: outer white space and the case of A-Z don't
    count.  None for keys under ``shortest`` characters."""
    key = line.strip(SPACE)
    return key.encode().lower() if len(key) >= shortest else None


def line_keys(text: str | None, shortest: int) -> set[bytes]:
    return {k for line in (text or "").split("\n") if (k := line_key(line, shortest))}


class FilterSizes(NamedTuple):
    """Number of slices, and bits of each slice's two filters (multiples of 8)."""

    slices: int
    once: int
    twice: int


def filter_sizes(docs: DataFrame, shortest: int) -> FilterSizes:
    """Sizes for the most lines of ``shortest`` characters that the texts can hold.

    The twice-seen filters have room for a third of the lines, up to 100
    million repeated ones.  Beyond that, more other lines are shuffled with them.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    lines = size // (max(shortest, 1) + 1) + 1
    slices = max(docs.sparkSession.sparkContext.defaultParallelism, -(-lines * BITS // ONCE_BITS))
    once = -(-lines * BITS // slices)
    twice = min(once // 3, TWICE_BITS // slices)
    return FilterSizes(slices, once + -once % 8, twice + -twice % 8 or 8)


class BloomFilter:
    """A set of 64-bit hashes that may hold more than was added, never less.

    ``data`` may join the filters of several slices.
    """

    def __init__(self, bits: int, data: bytes | None = None):
        self.bits = np.uint64(bits)
        self.data = np.frombuffer(data, np.uint8) if data else np.zeros(bits // 8, np.uint8)
        self.slices = np.uint64(8 * len(self.data) // bits)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        first = hashes % self.slices * self.bits
        for i in range(4):
            place = first + ((hashes >> np.uint64(8)) + np.uint64(i) * step) % self.bits
            yield place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for at, bit in self._places(hashes):
            np.bitwise_or.at(self.data, at, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at, bit in self._places(hashes):
            found &= self.data[at] & bit > 0
        return found


def hashes_of(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def twice_seen(docs: DataFrame, shortest: int, sizes: FilterSizes) -> dict[int, bytes]:
    """The twice-seen filter's slices, compressed."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k for text in batch.column(0) for k in line_keys(text.as_py(), shortest)]
            hashes, counts = np.unique(hashes_of(keys), return_counts=True)
            hashes = np.concatenate([hashes, hashes[counts > 1]])
            slices = hashes % np.uint64(sizes.slices)
            order = np.argsort(slices, kind="stable")
            found, starts = np.unique(slices[order], return_index=True)
            packed = [own.tobytes() for own in np.split(hashes[order], starts[1:])][: len(found)]
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(packed, pa.binary())], ["slice", "hashes"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = once = twice = None

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"slice": pa.array([current], pa.int32()), "filter": [zlib.compress(twice.data.tobytes(), 1)]})

        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part != current:
                    if twice:
                        yield close()
                    current, once, twice = part, BloomFilter(sizes.once), BloomFilter(sizes.twice)
                hashes, counts = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
                twice.add(hashes[(counts > 1) | once.has(hashes)])
                once.add(hashes)
        if twice:
            yield close()

    sent = docs.select("text").mapInArrow(send, "slice int, hashes binary")
    built = sent.repartition(sizes.slices, "slice").sortWithinPartitions("slice").mapInArrow(build, "slice int, filter binary")
    return {r["slice"]: bytes(r["filter"]) for r in built.collect()}


def repeated_lines(docs: DataFrame, min_docs: int, shortest: int, sizes: FilterSizes | None = None) -> DataFrame:
    """Lines to drop: doc_id and keys, digests of the lines that ``min_docs``
    documents or more hold and a larger doc_id keeps."""
    spark = docs.sparkSession
    sizes = sizes or filter_sizes(docs, shortest)
    filters = spark.sparkContext.broadcast(twice_seen(docs, shortest, sizes))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = zlib.compress(bytes(sizes.twice // 8))
        known = BloomFilter(sizes.twice, b"".join(zlib.decompress(filters.value.get(s, none)) for s in range(sizes.slices)))
        for batch in batches:
            keys = [list(line_keys(text.as_py(), shortest)) for text in batch.column(1)]
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [k for own in keys for k in own]
            hit = known.has(hashes_of(flat))
            digests = [hashlib.sha256(flat[i]).digest() for i in np.flatnonzero(hit)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[hit])), pa.array(digests, pa.binary())], ["doc_id", "key"])

    suspects = docs.select("doc_id", "text").mapInArrow(suspect, f"doc_id {kind}, key binary").distinct()
    kept = suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("kept_in")).where(F.col("n") >= min_docs)
    kept = saved(kept, "shared-lines")
    extra = suspects.join(kept, "key").where(~F.col("doc_id").eqNullSafe(F.col("kept_in")))
    return extra.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def without_lines(text: Column, keys: Column, shortest: int) -> Column:
    """Struct of text (without the lines in ``keys``), n_lines and n_dropped."""

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def drop(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        made, before, after = [], [], []
        for text, keys in zip(texts, dropped):
            text = text.as_py() or ""
            before.append(text.count("\n") + 1)
            after.append(0)
            if keys.is_valid:
                keys = set(keys.as_py())
                lines = text.split("\n")
                kept = [x for x in lines if not ((k := line_key(x, shortest)) and hashlib.sha256(k).digest() in keys)]
                text, after[-1] = "\n".join(kept), len(lines) - len(kept)
            made.append(text)
        return pa.StructArray.from_arrays([pa.array(made, pa.string()), pa.array(before, pa.int64()), pa.array(after, pa.int64())], ["text", "n_lines", "n_dropped"])

    return drop(text, keys)


def dedup_lines(docs: DataFrame, min_docs: int = 3, shortest: int = 20) -> DataFrame:
    """Drop lines of ``docs`` (doc_id, text) that ``min_docs`` documents share.

    Only the document with the largest doc_id keeps such a line, with all its
    repeats there.  Lines whose key has under ``shortest`` characters stay.
    Returns doc_id, text, n_lines (before) and n_dropped, a row per input row.
    A null text is one empty line.  Rows that share a doc_id count as one
    document; null is a doc_id below all others.
    """
    lines = repeated_lines(docs, min_docs, shortest).withColumnRenamed("doc_id", "holder")
    joined = docs.select("doc_id", "text").join(lines, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
    found = joined.select("doc_id", without_lines(F.col("text"), F.col("keys"), shortest).alias("found"))
    return found.select("doc_id", "found.*")


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, shortest: int = 20) -> DataFrame:
    """``docs`` with the same columns and rows and the text :func:`dedup_lines`
    leaves; a column n_chars is brought up to date."""
    holder, dropped = fresh_name(docs, "holder"), fresh_name(docs, "lines_to_drop")
    lines = repeated_lines(docs, min_docs, shortest).select(F.col("doc_id").alias(holder), F.col("keys").alias(dropped))
    text = without_lines(F.col("text"), F.col(dropped), shortest)["text"]
    made = docs.join(lines, F.col("doc_id").eqNullSafe(F.col(holder)), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return made.select(docs.columns)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop shared lines from all ``documents``.

    Columns: doc_id, n_lines, n_dropped and kept_sha256 of the text that is left.
    """
    cleaned = dedup_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
