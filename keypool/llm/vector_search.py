"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors get binary codes from rotations learned on a sample (iterative
quantization: principal axes, then the rotation that brings the vectors
closest to the corners of a cube).  A code is cut into substrings of 16 bits,
each with an index of its own.  Codes that differ in fewer than m * (reach + 1)
bits differ in at most ``reach`` bits in one of m substrings, so probing every
substring that far retrieves them all.  What is found is ranked by exact
distance.  The reach and the number of substrings are measured: the cheapest
pair that finds nearly all true neighbours of some queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keypool.llm.common import read_table

SAMPLE = 10_000  # vectors at most that the codes are learned from
BLOCK = 8_192  # vectors about in an indexed block
QUERIES = 4_096  # queries about that meet a block at once
TRIALS = 256  # queries at most that the reach is measured on
CODE_BITS = 1024  # of a code at least
BITS = 16  # of a substring
REACHES = 5  # reaches to choose from, 0 and up; beyond them every row is compared
ONES = np.bitwise_count(np.arange(1 << BITS, dtype=np.uint16))
PROBES = [np.flatnonzero(ONES <= reach) for reach in range(REACHES)]


@dataclass(frozen=True)
class BinaryCodes:
    """Centre and rotations that turn a vector into a code of 16-bit substrings."""

    centre: np.ndarray
    axes: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1).view(np.uint16)


def learn_codes(vectors: np.ndarray, bits: int = CODE_BITS, rounds: int = 20, seed: int = 11) -> BinaryCodes:
    """Learn rotations from different starts, one bit per dimension each, until a code has ``bits``."""
    random = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov((vectors - centre).T).reshape(vectors.shape[1], -1))
    projected, learned = (vectors - centre) @ axes.T, []
    for _ in range(-(-bits // vectors.shape[1])):
        turn, _ = np.linalg.qr(random.normal(size=(vectors.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turn))
            turn = left @ right
        learned.append(axes.T @ turn)
    codes = np.concatenate(learned, axis=1)
    codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % BITS)))
    return BinaryCodes(centre, codes)


class MultiIndex:
    """An index of codes for each of their first ``substrings`` substrings."""

    def __init__(self, codes: np.ndarray, substrings: int):
        used = codes[:, :substrings]
        self.rows = len(codes)
        self.order = np.argsort(used, axis=0, kind="stable").T
        counts = np.stack([np.bincount(column, minlength=1 << BITS) for column in used.T])
        self.starts = np.pad(np.cumsum(counts, axis=1, dtype=np.int32), ((0, 0), (1, 0)))

    def candidates(self, code: np.ndarray, reach: int) -> np.ndarray:
        """Rows with a substring that differs from that of ``code`` in at most ``reach`` bits."""
        if reach >= REACHES:
            return np.arange(self.rows)
        found = np.zeros(self.rows, bool)
        for value, order, starts in zip(code, self.order, self.starts):
            probes = PROBES[reach] ^ int(value)
            first, counts = starts[probes], starts[probes + 1] - starts[probes]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found[order[np.repeat(first, counts) + within]] = True
        return np.flatnonzero(found)


def true_neighbours(
    ids: np.ndarray, vectors: np.ndarray, learned: BinaryCodes, k: int
) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that compares batches of rows with all of ``vectors``.

    It returns the ``k`` nearest rows of its batches for each vector, as
    query_id, vec_id, score (squared distance) and needed: for each reach, how
    many substrings an index needs to find the row.
    """
    centred, codes = vectors - learned.centre, learned.codes(vectors)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0), "needed": np.zeros(0, object)})
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                own, rows = part["vec_id"].to_numpy(), np.stack(part["embedding"]).astype(float)
                near = rows - learned.centre
                score = (near**2).sum(axis=1) - 2 * centred @ near.T + (centred**2).sum(axis=1)[:, None]
                score[ids[:, None] == own] = np.inf
                column = np.argpartition(score, min(k, len(own)) - 1, axis=1)[:, :k]
                query = np.repeat(np.arange(len(ids)), column.shape[1])
                column = column.ravel()
                apart = ONES[learned.codes(rows)[column] ^ codes[query]]
                hits = [np.pad(apart <= reach, ((0, 0), (0, 1)), constant_values=True) for reach in range(REACHES)]
                needed = np.stack([hit.argmax(axis=1) + 1 for hit in hits], axis=1)
                found = pd.DataFrame({"query_id": ids[query], "vec_id": own[column], "score": score[query, column], "needed": list(needed)})
                best = pd.concat([best, found[np.isfinite(found["score"])]]).sort_values(["score", "vec_id"]).groupby("query_id").head(k)
        yield best

    return compare


def measured_reach(rows: DataFrame, is_query, learned: BinaryCodes, k: int, recall: float) -> tuple[int, int]:
    """Reach and number of substrings that find the share ``recall`` of the true
    neighbours with the fewest rows compared.

    The neighbours come from comparing up to ``TRIALS`` of the queries with every row.
    """
    trials = rows.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).collect()
    if not trials:
        return REACHES, 1
    compare = true_neighbours(np.array([r.vec_id for r in trials]), np.array([r.embedding for r in trials]), learned, k)
    found = rows.mapInPandas(compare, "query_id long, vec_id long, score double, needed array<long>")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    needed = np.array([r.needed for r in found.withColumn("rank", rank).where(F.col("rank") <= k).select("needed").collect()])
    if not len(needed):
        return REACHES, 1
    counts = np.quantile(needed, recall, axis=0, method="higher")
    substrings = learned.codes(learned.centre[None]).shape[1]
    choices = [(n * len(PROBES[reach]), reach, int(n)) for reach, n in enumerate(counts) if n <= substrings]
    return min(choices)[1:] if choices else (REACHES, 1)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, learned: BinaryCodes, k: int, reach: int, substrings: int
) -> pd.DataFrame:
    """The ``k`` nearest found in a block for each query, without the query's own row.

    The reach grows until ``k`` rows are found or all are.
    """
    index, found = MultiIndex(learned.codes(vectors), substrings), []
    for query_id, query, code in zip(query_ids, queries, learned.codes(queries)):
        own = reach
        while len(rows := (r := index.candidates(code, own))[ids[r] != query_id]) < k and own < REACHES:
            own += 1
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[rows], distance))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": distance[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query, k: int = 10, recall: float = 0.98) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each query row.

    ``is_query`` is a condition on vec_id.  Returns query_id, rank, vec_id and
    score, the Euclidean distance; ties go to the smaller vec_id; a query with
    fewer other rows gets all of them.  The index is made to find the share
    ``recall`` of the true neighbours of up to ``TRIALS`` of the queries.
    Larger shares find more and take longer.

    Vectors that are null, all zero, hold a null or non-finite number, or
    differ in length from most of the learning sample take no part.  Rows are
    indexed in blocks; each block meets the queries in bounded groups and
    hands on at most ``k`` rows per query.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    usable = F.size(value) > 0
    usable &= F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable &= F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", value.alias("embedding")).where("vec_id is not null").where(usable)
    schema = "query_id long, vec_id long, score double"

    total = rows.count()
    sample = [r.embedding for r in rows.select("embedding").sample(min(1.0, SAMPLE / max(total, 1)), 5).limit(SAMPLE).collect()]
    sample = sample or [r.embedding for r in rows.select("embedding").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count)
    learned = learn_codes(np.array([v for v in sample if len(v) == size]))
    rows = rows.where(F.size("embedding") == size)
    reach, substrings = measured_reach(rows, is_query, learned, k, recall)

    blocks, groups = -(-total // BLOCK), -(-max(1, rows.where(is_query).count()) // QUERIES)
    hashed = F.xxhash64("vec_id")
    kept = rows.withColumns({"block": F.pmod(hashed, F.lit(blocks)), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    asked = rows.where(is_query).withColumns(
        {"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), "group": F.pmod(hashed, F.lit(groups)).cast("int")}
    )

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        sides = [x for df in (block, queries) for x in (df["vec_id"].to_numpy(), np.stack(df["embedding"]).astype(float))]
        return search_block(*sides, learned, k, reach, substrings)

    found = kept.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows of ``embeddings`` for every vec_id divisible by 100."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
