"""From raw documents to token ids, in five stages.

Each stage takes and returns documents as a DataFrame; its result is written
to the shared folder and read back, so a stage never repeats the ones before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.byte_bpe import RANKS, decode, encode
from keypool.llm.common import for_join, fresh_name, read_table, saved, tokenizer_file
from keypool.llm.decontaminate import find_contamination
from keypool.llm.language_id import UNKNOWN, VOCABULARY, language, learn_languages
from keypool.llm.line_dedup import drop_shared_lines
from keypool.llm.near_dedup import near_duplicates

LEAST_SCORE = 0.5  # probability that the likeliest language must have
BATCH_ROWS = 500  # documents that a Python worker gets at once
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand documents to Python a few hundred at a time, so that an executor needs less memory for them.

    The setting stays, as a stage's rows are only computed when they are
    written; a smaller number that was set before holds.
    """
    before = int(spark.conf.get(BATCH_SETTING))
    if not 0 < before <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear."""
    small_batches(spark)
    found = language(F.col("text"), learn_languages(docs, tokenizer_file(VOCABULARY)))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= LEAST_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that three documents or more share from all but one of them."""
    small_batches(spark)
    return drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows with the same doc_id are one document, which stays or goes as a whole.
    """
    small_batches(spark)
    extra = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return without(docs, extra, "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return without(docs, found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but those whose doc_id is in ``dropped``."""
    key = fresh_name(docs, "dropped_id")
    gone = for_join(dropped.select(F.col("doc_id").alias(key)), name)
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col(key)), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token_ids, n_tokens, and whether the ids decode to the text's bytes."""
    small_batches(spark)
    ranks = tokenizer_file(RANKS)
    coded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), encode(F.col("text"), ranks).alias("token_ids"))
    exact = decode(F.col("token_ids"), ranks) == F.col("text").cast("binary")
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
