"""Removal of long byte strings that occur more than once in a corpus.

Sorting all suffixes brings equal strings together, but most of a corpus needs
no sorting.  Three steps leave only the doubtful part to the suffix order:

1. Every window of ``length`` bytes has an anchor, its 32 bytes of smallest
   hash.  Neighbouring windows mostly share it and form a run.  Equal windows
   have equal anchors, so a run whose anchor occurs once is unique, and runs
   with one anchor and one text are copies of each other.
2. Other runs are cut into blocks of ``BLOCK`` windows, placed by the anchor.
   All windows of a block contain its core.  A core that occurs once, or
   always with the same bytes around it, settles its block too.
3. In what is left, a core becomes one symbol between the few bytes before and
   after it.  A window is then ``BLOCK`` symbols long, and the suffix order of
   these short texts shows which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import read_table, saved, text_groups
from keypool.llm.shingles import mixed, powers
from keypool.llm.suffix_order import suffix_order

GRAM = 32
BLOCK = 16
MOST_TEXTS = 20_000  # different texts around one core that are sorted in one task
SYMBOLS = 200_000  # sorted at once, about
PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a position while minima are taken
BYTES = np.random.default_rng(9).integers(1, 2**63, 256).astype(np.uint64)
KEYS = ["doc", "text_hash"]


def window_runs(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, first start, count of
    starts, place of the anchor from the first start, hashes of anchor and bytes."""
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    offsets = np.cumsum([0, *map(len, texts)])
    inside = np.zeros(len(least) + 1, np.int64)
    whole = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - length + 1, -1)
    inside = np.cumsum(inside)[:-1] > 0
    new_text = np.isin(np.arange(len(least)), offsets)
    begins = np.flatnonzero(inside & (new_text | np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]])))
    stops = np.append(begins[1:], len(least))
    owner = np.searchsorted(offsets, begins, "right") - 1
    stops = np.minimum(stops, offsets[owner + 1] - length + 1)
    anchors = (least[begins] & PLACE).astype(np.int64)
    return {
        "owner": owner,
        "start": begins - offsets[owner],
        "starts": stops - begins,
        "anchor_at": anchors - begins,
        "anchor": grams[anchors].view(np.int64),
        "content": mixed((sums[stops + length - 1] - sums[begins]) * down[begins]).view(np.int64),
    }


def find_runs(keyed: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_groups(batch.column("text").to_pylist()):
                found = window_runs([(t or "").encode() for t in texts], length)
                rows = pa.array(found.pop("owner") + at)
                at += len(texts)
                keys = [batch.column(k).take(rows) for k in KEYS]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(v.astype(np.int64)) for v in found.values())], [*KEYS, *found])

    return keyed.mapInArrow(find, "doc long, text_hash long, start long, starts long, anchor_at long, anchor long, content long")


def blocks_of(text: bytes, run: dict, length: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """The blocks of a run: first start in the run, hash of the core, and the
    bytes of the block's windows before and after the core."""
    start, starts, anchor = run["start"], run["starts"], run["anchor_at"]
    for block in range((anchor - starts + 1) // BLOCK, anchor // BLOCK + 1):
        core = anchor - block * BLOCK
        first, last = max(0, core - BLOCK + 1), min(starts - 1, core)
        core_end = core + length - BLOCK + 1
        yield first, xxhash.xxh3_64_intdigest(text[start + core : start + core_end]) - 2**63, text[start + first : start + core], text[start + core_end : start + last + length]


def equal_windows(rows: list[tuple[int, int, bytes, bytes]]) -> list[np.ndarray]:
    """For each (core, copies, before, after): which of its windows occur twice or more."""
    cores = {core: chr(256 + i) for i, core in enumerate(dict.fromkeys(r[0] for r in rows))}
    texts = [before.decode("latin-1") + cores[core] + after.decode("latin-1") for core, _, before, after in rows]
    end = chr(0x10FFFF)
    text = end.join(texts) + end
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.repeat(np.arange(len(rows)), np.diff(offsets))
    order = np.array(suffix_order(text))
    order = order[order + BLOCK < offsets[owner[order] + 1]]  # starts of whole windows
    windows = [text[i : i + BLOCK] for i in order.tolist()]
    group = np.cumsum([0, *(a != b for a, b in zip(windows, windows[1:]))])
    copies = np.bincount(group, np.array([r[1] for r in rows])[owner[order]])
    repeated = np.zeros(len(text), bool)
    repeated[order] = copies[group] > 1
    return [repeated[a : b - BLOCK] for a, b in zip(offsets, offsets[1:])]


def sort_blocks(blocks: DataFrame) -> DataFrame:
    """Windows of ``blocks`` that occur elsewhere: anchor, content, at (start in the run)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def close() -> pa.RecordBatch:
            found = equal_windows([(r["core"], r["copies"], r["before"], r["after"]) for r in held])
            made = [(r["anchor"], r["content"], r["first"] + int(i)) for r, own in zip(held, found) for i in np.flatnonzero(own)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*made) if made else ([], [], []))], ["anchor", "content", "at"])

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SYMBOLS and row["core"] != held[-1]["core"]:
                    yield close()
                    held, size = [], 0
                held.append(row)
                size += len(row["before"]) + len(row["after"]) + 2
        if held:
            yield close()

    return blocks.repartition("core").sortWithinPartitions("core").mapInArrow(find, "anchor long, content long, at long")


def count_windows(blocks: DataFrame) -> DataFrame:
    """As :func:`sort_blocks`, for cores with too many texts for one task: the
    windows themselves are grouped, which spreads them."""
    each = blocks.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.length("before") + F.length("after") + 1 - BLOCK)))
    left = F.length("before") - F.col("i")
    each = each.withColumns({"l": F.expr("substring(before, int(i) + 1)"), "r": F.substring("after", F.lit(1), (BLOCK - 1 - left).cast("int"))})
    repeated = each.groupBy("core", "l", "r").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return each.join(repeated, ["core", "l", "r"]).select("anchor", "content", (F.col("first") + F.col("i")).alias("at"))


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """``KEYS`` and spans: where windows that occur elsewhere begin and end."""
    runs = saved(find_runs(keyed, length), "all-runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("copied"))
    runs = saved(runs.join(saved(anchors.where("n > 1").drop("n"), "anchors"), "anchor"), "runs")

    doubtful = runs.where("not copied")
    one = doubtful.groupBy("anchor", "content").agg(F.min(F.struct(*KEYS, "start", "starts", "anchor_at")).alias("of"), F.count("*").alias("copies"))
    one = one.select("of.*", "anchor", "content", "copies").groupBy(*KEYS).agg(F.collect_list(F.struct("start", "starts", "anchor_at", "anchor", "content", "copies")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text = text.as_py().encode()
                made = [(r["anchor"], r["content"], r["copies"], *b) for r in runs.as_py() for b in blocks_of(text, r, length)]
                columns = [pa.array(c, t) for c, t in zip(zip(*made), [*[pa.int64()] * 5, *[pa.binary()] * 2])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "copies", "first", "core", "before", "after"])

    blocks = keyed.join(one, KEYS).select("text", "runs").mapInArrow(cut, "anchor long, content long, copies long, first long, core long, before binary, after binary")
    blocks = saved(blocks, "all-blocks")
    around = F.xxhash64("before", F.lit(0), "after")
    cores = blocks.groupBy("core").agg(F.sum("copies").alias("n"), F.count("*").alias("texts"), (F.min(around) == F.max(around)).alias("equal"))
    blocks = saved(blocks.join(saved(cores.where("n > 1").drop("n"), "cores"), "core"), "blocks")
    starts = F.sequence(F.col("first"), F.col("first") + F.length("before") + F.length("after") + 1 - BLOCK)
    settled = blocks.where("equal").select("anchor", "content", F.explode(starts).alias("at"))
    found = settled.union(sort_blocks(blocks.where(~F.col("equal") & (F.col("texts") <= MOST_TEXTS))))
    found = found.union(count_windows(blocks.where(~F.col("equal") & (F.col("texts") > MOST_TEXTS))))
    found = found.groupBy("anchor", "content").agg(F.array_sort(F.collect_set("at")).alias("at"))

    whole = runs.where("copied").select(*KEYS, "start", (F.col("start") + F.col("starts") - 1 + length).alias("stop"))
    ends = lambda step: F.filter("at", lambda x: ~F.array_contains("at", x + step))
    parts = F.explode(F.arrays_zip(ends(-1).alias("first"), ends(1).alias("last"))).alias("part")
    found = saved(found.select("anchor", "content", parts), "repeated-windows")
    part = doubtful.join(found, ["anchor", "content"]).select(
        *KEYS, (F.col("start") + F.col("part.first")).alias("start"), (F.col("start") + F.col("part.last") + length).alias("stop")
    )
    return whole.union(part).groupBy(*KEYS).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """Struct of kept (the bytes outside ``spans``), n_bytes, n_removed and n_spans."""

    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            data, kept, at, removed = (text.as_py() or "").encode(), [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in own.as_py() or []):
                if start > at or not removed:
                    kept.append(data[at:start])
                    removed += 1
                at = max(at, stop)
            left = b"".join([*kept, data[at:]])
            rows.append((left, len(data), len(data) - len(left), removed))
        columns = list(zip(*rows)) or [()] * 4
        names = ["kept", "n_bytes", "n_removed", "n_spans"]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

    return remove(text, spans)


def dedup_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated byte strings from ``docs`` (doc_id, text).

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same document or another; no copy stays.  Returns a
    row per input row: doc_id, kept (UTF-8 bytes, which a cut may split inside
    a character), n_bytes (before), n_removed and n_spans (removed runs).  A
    null text is empty.  Repeated rows are copies of each other.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_spans(keyed.select(*KEYS, "text"), length)
    found = keyed.join(spans, KEYS, "left").select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("found"))
    return found.select("doc_id", "found.*")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 200 bytes that occur twice or more in ``documents``.

    Columns: doc_id, n_bytes, n_removed, n_spans and kept_sha256.
    """
    found = dedup_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
