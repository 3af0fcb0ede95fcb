"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set gives ``BANDS`` x ``ROWS`` minima.  The minima of
a band together choose a bucket, so near-duplicates meet in some bucket.  Of
each minimum one low bit is kept; counting equal bits, corrected for those
equal by chance, estimates the similarity of two documents in a bucket and
drops most pairs that are not alike.  What remains is confirmed on the full
shingle sets.

Only connections matter, so no group's pairs are listed.  Inside a group a
document is compared with the others only while it isn't connected with the
group's first.  Large groups are cut into blocks: each block gets a copy of
the first document, and the documents left unconnected visit all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import for_join, read_table, runs, saved, text_groups
from keypool.llm.components import connected_components
from keypool.llm.shingles import mixed, shingle_sets

BANDS, ROWS = 32, 5  # finds a pair of similarity 0.8 with probability 0.999997
GROUP_CHARS = 500_000  # of the texts that are cut into shingles at once
SLACK = 0.3  # six standard deviations of the estimate from the kept bits
BLOCK_BYTES = 8_000_000  # of signatures or sets that one block of a group holds
RANDOM = np.random.default_rng(23)
FACTORS = RANDOM.integers(0, 2**31, BANDS * ROWS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = RANDOM.integers(0, 2**32, BANDS * ROWS).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits and band hashes of non-empty shingle sets."""
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(hashes * a + b, starts) for a, b in zip(FACTORS, OFFSETS)], axis=1)
    bands, keys = minima.reshape(len(sets), BANDS, ROWS).astype(np.uint64), np.arange(BANDS).astype(np.uint64)
    for row in range(ROWS):
        keys = mixed(keys + bands[:, :, row] * np.uint64(0x9E3779B97F4A7C15))
    return np.packbits(mixed(minima.astype(np.uint64)) & np.uint64(1) > 0, axis=1), keys.view(np.int64)


def sign(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, and for documents with words: digest of the set, low bits, bands."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column(1), GROUP_CHARS):
                sets = shingle_sets(texts, size)
                full = np.array([len(s) > 0 for s in sets], bool)
                rows = np.where(full, np.cumsum(full) - 1, -1)
                bits, bands = signatures([s for s in sets if len(s)]) if full.any() else (np.zeros((0, 1), np.uint8), np.zeros((0, 1), np.int64))
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([bits[r].tobytes() if r >= 0 else None for r in rows], pa.binary()),
                    pa.array([bands[r] if r >= 0 else None for r in rows], pa.list_(pa.int64())),
                ]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bits", "bands"])

    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {kind}, n_shingles long, digest binary, bits binary, bands array<long>")


class LowBits:
    """Estimates similarity from the kept low bits of the minima."""

    def __init__(self, payloads: list[bytes], percent: int):
        self.bits = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
        # Unequal minima agree in one bit half of the time.
        self.most = int(BANDS * ROWS * (1 - (percent / 100 - SLACK)) / 2)

    def similar(self, payload: bytes) -> np.ndarray:
        return np.bitwise_count(self.bits ^ np.frombuffer(payload, np.uint8)).sum(axis=1, dtype=np.int64) <= self.most


class FullSets:
    """Exact similarity of shingle sets, from an index of their hashes."""

    def __init__(self, payloads: list[bytes], percent: int):
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]

    def similar(self, payload: bytes) -> np.ndarray:
        own = np.frombuffer(payload, np.uint64)
        starts, stops = (np.searchsorted(self.hashes, own, side) for side in ("left", "right"))
        counts = stops - starts
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.sizes))
        return 100 * shared >= self.percent * (self.sizes + len(own) - shared)


def connect(payloads: list[bytes], index: LowBits | FullSets) -> np.ndarray:
    """A label for each payload, equal for those that similarity connects.

    A payload connected with the first needs no comparison of its own: any
    that isn't will be compared with it.
    """
    labels = np.arange(len(payloads))
    for i, payload in enumerate(payloads):
        if i == 0 or labels[i] != labels[0]:
            near = index.similar(payload)
            near[i] = True
            joined = np.unique(labels[near])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
    return labels


def links_in_groups(members: DataFrame, kind: Callable, percent: int) -> DataFrame:
    """Links (a, b) that connect similar members (grp, id, payload) of each group."""
    weight = F.sum(F.octet_length("payload") + 64)
    groups = members.groupBy("grp").agg(weight.alias("bytes"), F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = saved(groups.select("grp", "first", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")), "groups")
    placed = members.join(groups, "grp")
    own = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    )
    placed = placed.withColumn("block", F.explode(own)).withColumn("visits", F.lit(False))

    def link(batches: Iterator[pa.RecordBatch], visiting: bool) -> Iterator[pa.RecordBatch]:
        key, ids, payloads, index = None, [], [], None

        def close() -> pa.RecordBatch:
            labels = connect(payloads, kind(payloads, percent)) if len(ids) > 1 else np.zeros(len(ids), np.int64)
            return pa.RecordBatch.from_pydict({"a": [ids[x] for x in labels], "b": ids, "alone": labels != labels[0], "grp": [key[0]] * len(ids)}, schema=arrow)

        for found, piece in runs(batches, ["grp", "block", "visits"] if visiting else ["grp", "block"]):
            if found[:2] != key:
                if ids and not visiting:
                    yield close()
                key, ids, payloads, index = found[:2], [], [], None
            if visiting and found[2]:
                index = index or kind(payloads, percent)
                for a, payload in zip(piece.column("id").to_pylist(), piece.column("payload").to_pylist()):
                    near = [ids[i] for i in np.flatnonzero(index.similar(payload))]
                    yield pa.RecordBatch.from_pydict({"a": [a] * len(near), "b": near, "alone": [False] * len(near), "grp": [key[0]] * len(near)}, schema=arrow)
            else:
                ids += piece.column("id").to_pylist()
                payloads += piece.column("payload").to_pylist()
        if ids and not visiting:
            yield close()

    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("alone", pa.bool_()), ("grp", pa.int64())])
    schema = "a long, b long, alone boolean, grp long"
    columns = ["grp", "block", "visits", "id", "payload"]
    dealt = lambda df: df.select(columns).repartition("grp", "block").sortWithinPartitions("grp", "block", "visits", "id")
    links = saved(dealt(placed).mapInArrow(lambda batches: link(batches, False), schema), "links")

    large = placed.where("blocks > 1")
    if not large.isEmpty():
        left = links.where("alone").select("grp", F.col("b").alias("id")).distinct()
        visitors = members.join(left, ["grp", "id"]).join(groups.where("blocks > 1"), "grp")
        visitors = visitors.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("visits", F.lit(True))
        met = dealt(large.select(columns).union(visitors.select(columns))).mapInArrow(lambda batches: link(batches, True), schema)
        links = links.union(met)
    return links.where("a != b").select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (doc_id, text) whose shingle sets are alike.

    Two documents are linked when 100 times the shingles they share is at
    least ``percent`` times those of either; shingles have ``size`` words.
    Returns a row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (doc_id is component_id).

    Null and empty texts have no shingles and are linked with nothing.  A row
    with a null doc_id is kept and linked with nothing.  Rows with the same
    doc_id count as one document with several texts.
    """
    signed = saved(sign(docs, size), "signatures")
    usable = signed.where("digest is not null and doc_id is not null")
    # Documents with equal sets are one from here on.
    distinct = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "bits", "bands")).alias("of")).select("digest", "of.*")
    distinct = saved(distinct, "distinct-sets")
    buckets = distinct.select(F.explode("bands").alias("grp"), F.col("doc_id").alias("id"), F.col("bits").alias("payload"))
    shared = for_join(buckets.groupBy("grp").count().where("count > 1").select("grp"), "shared-buckets")
    near = connected_components(links_in_groups(buckets.join(shared, "grp", "left_semi"), LowBits, percent))

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for part in text_groups(texts, GROUP_CHARS) for s in shingle_sets(part, size)], pa.binary())

    members = docs.select(F.col("doc_id").alias("node"), "text").join(for_join(near, "candidates"), "node")
    members = members.select(F.col("component").alias("grp"), F.col("node").alias("id"), full_set("text").alias("payload"))
    same = usable.join(distinct.select("digest", F.col("doc_id").alias("first")), "digest").where("doc_id != first").select("first", "doc_id")
    # Filtered after saving: before, Spark would move the filter, and with it the sets' making, to all documents.
    members = saved(members, "shingle-sets").where("octet_length(payload) > 0")
    confirmed = links_in_groups(members, FullSets, percent)
    components = connected_components(confirmed.union(same))
    joined = signed.join(components, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group all ``documents`` that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4)
