"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.session import run_dir

BROADCAST_ROWS = 1_000_000  # rows of a few numbers up to which a table is sent to every executor
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder name in the shared folder, as a URI pyarrow can open."""
    path = f"{run_dir(spark, name)}-{uuid.uuid4().hex[:12]}"
    return re.sub(r"^file:/+", "file:///", path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.  An
    aggregate that is joined back on its key is saved first, too: Spark splits
    a very frequent key over tasks only where both sides of a join are
    shuffled for the join itself.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_join(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, a few numbers each, saved and ready to be joined with whole texts.

    Up to ``BROADCAST_ROWS`` rows go to every executor, so that the texts stay
    where they are; more are joined by a shuffle of both sides.
    """
    rows = saved(rows, name)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_groups(texts: Iterable[str | None] | pa.Array, chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """``texts`` in lists of about ``chars`` characters, or a single longer text.

    Of an Arrow array only one list at a time is turned into Python strings.
    """
    if isinstance(texts, pa.Array):
        texts = (text.as_py() for text in texts)
    own, size = [], 0
    for text in texts:
        own.append(text)
        size += len(text or "")
        if size >= chars:
            yield own
            own, size = [], 0
    if own:
        yield own


def runs(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches sorted by ``keys`` into (key, rows of that key) pieces.

    A long run arrives as several pieces with the same key, so the caller
    holds one piece at a time.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            values = list(zip(*(piece.column(k).to_pylist() for k in keys)))
            start = 0
            for i in range(1, len(values) + 1):
                if i == len(values) or values[i] != values[start]:
                    yield values[start], piece.slice(start, i - start)
                    start = i
