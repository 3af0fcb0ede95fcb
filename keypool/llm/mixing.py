"""Mixing document sources to target weights by systematic sampling.

The documents of a source stand in a row, each as long as the number of copies
expected of it.  A ruler with marks at every whole number is laid beside the
row, shifted by one random offset per source, and a document is taken once for
every mark it covers.  Documents are ordered by size, so what the marks take
too much of one document they take too little of a neighbour of nearly the
same size: a source's total misses its target by about its largest document
at most.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keypool.llm.common import fresh_name, read_table, saved
from keypool.llm.numbering import numbered

WEIGHTS = (5.0, 2.0, 1.0)  # by source in the order of names, repeating
MOST_COPIES = 3.0
OFFSETS = 1 << 32


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``, each one's part of the mix.

    The mix is as large as all sources together.  It is shared out by weight,
    but no source gives more than ``most`` times its size; what it cannot give
    goes to the others by weight.  So all sources below their limit give the
    same amount per weight.  That level follows from one sorted pass, as the
    sources at their limit are those with the least room per weight; the pass
    holds one row per source.
    """
    limit, weight = most * F.col("source_size"), F.col("weight")
    by_room = Window.orderBy(limit / weight, "weight", "source_size")
    everywhere = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everywhere) - full) / open_weight
    levels = sources.withColumn("level", F.when(level <= limit / weight, level))
    common = F.coalesce(F.max("level").over(everywhere), F.lit(float("inf")))
    return levels.withColumn("target", F.least(common * weight, limit)).drop("level")


def mix_sources(docs: DataFrame, size: str, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, source and the column ``size``) with the copies that a mix takes.

    Adds source_size, target (of the document's source, in units of ``size``)
    and copies; columns of these names are replaced, all others kept.  Sources
    take ``weights`` in turn, in the order of their names by code point; a null
    source is one of its own and comes last.  The same rows give the same
    copies whatever their order.  A source without any size gets no copies.
    Sizes must not be null or negative.
    """
    docs = docs.drop("source_size", "target", "copies")
    number, first, key, rate = (fresh_name(docs, c) for c in ("number", "first_number", "source_key", "rate"))
    rows = numbered(docs, [F.col("source").asc_nulls_last(), F.col(size), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")], number)

    sources = rows.groupBy("source").agg(F.sum(size).alias("source_size"), F.min(number).alias(first))
    turn = F.row_number().over(Window.orderBy(first)) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)))
    sources = saved(source_targets(sources, most), "sources").withColumnRenamed("source", key).drop("weight")

    mixed = rows.join(sources, rows["source"].eqNullSafe(sources[key]))
    offset = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(OFFSETS)) / OFFSETS
    # All documents of a source expect the same number of copies, so their running sum is a product, free of rounding drift.
    marks = lambda documents: F.floor(documents * F.col(rate) + offset)
    place = F.col(number) - F.col(first)
    mixed = mixed.withColumn(rate, F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    return mixed.withColumn("copies", marks(place + 1) - marks(place)).drop(number, first, key, rate)


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``mixed`` as many times as its ``copies`` say."""
    copy = fresh_name(mixed, "copy")
    return mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(copy, "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The part that each of ``documents`` has in a mix of all sources.

    Columns: doc_id, size (its words), source_size, target (words wanted of its
    source) and taken (words the mix takes of it, copies counted).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(saved(docs, "document-sizes"), "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
