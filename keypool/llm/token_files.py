"""Token ids in Arrow files of equal-length sequences.

Documents are tokenized, each ends with an end id, and the ids of a file's
documents are cut into sequences of one fixed length.  A file is an Arrow IPC
file whose record batches hold fixed-size lists, so a reader that maps it into
memory reaches any sequence and its masks without copying:

* ``input_ids``: the ids, 16-bit where the vocabulary allows it;
* ``real``: false on the padding behind the file's last document;
* ``doc_end``: true on the last id of each document;
* ``doc_ids``: the documents that end in the sequence, in order.

Files follow each other in ascending doc_id order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keypool.llm.common import new_dir, read_table, text_groups, tokenizer_file
from keypool.llm.pieces import SPACE_RUN, leading_piece_and_rest

ROWS = 256  # sequences in a record batch
GROUP_CHARS = 8_000_000  # of the texts encoded at once
TOGETHER = 20_000  # new pieces encoded as one text
SPACE = "\u0120"  # how byte-level vocabularies write a space


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of pieces seen.

    A byte-level tokenizer never merges across the space before a word, so a
    text's ids are those of its space-led pieces joined, unless it spells one
    of the tokenizer's added tokens.  The memory holds about ``limit`` pieces;
    when it is full the older half stays, as common words come early.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.led_by_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.led_by_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, most of them as running text whose ids are cut before every space."""
        spaced = [p for p in pieces if " " in p]
        self.known.update(zip(spaced, self._encode([" " + p for p in spaced])))
        plain = [p for p in pieces if " " not in p]
        for at in range(0, len(plain), TOGETHER):
            part = plain[at : at + TOGETHER]
            ids = self._encode([" " + " ".join(part)])[0]
            cuts = np.flatnonzero(self.led_by_space[np.frombuffer(ids, self.dtype)]) * self.dtype.itemsize
            ends = [*cuts[1:].tolist(), len(ids)]
            self.known.update(zip(part, (ids[i:j] for i, j in zip(cuts.tolist(), ends)), strict=True))

    def _cut(self, texts: list[str]) -> pa.ListArray:
        """The pieces of each text, without the spaces between them."""
        whole = [any(token in text for token in self.added) for text in texts]
        if not any(whole) and not any(map(SPACE_RUN.search, texts)):
            return pc.split_pattern(pa.array(texts, pa.string()), " ")
        cut = [(text, []) if w else leading_piece_and_rest(text) for text, w in zip(texts, whole)]
        return pa.array([[first, *rest] for first, rest in cut], pa.list_(pa.string()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian integers."""
        cut = self._cut(texts)
        words = cut.flatten().dictionary_encode()
        pieces, at = words.dictionary.to_pylist(), words.indices.to_numpy().copy()
        # A text's first piece has no space before it, so it gets ids of its own.
        starts = cut.offsets.to_numpy()[:-1]
        leading = [pieces[i] for i in at[starts]]
        at[starts] = len(pieces) + np.arange(len(texts))
        used = np.bincount(at)[: len(pieces)].tolist()
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        ids = list(map(self.known.get, pieces))
        new = [i for i, (found, n) in enumerate(zip(ids, used)) if found is None and n]
        self._learn([pieces[i] for i in new])
        for i in new:
            ids[i] = self.known[pieces[i]]
        ids += self._encode(leading)
        ids = pa.LargeListArray.from_arrays(cut.offsets.cast(pa.int64()), pa.array(ids, pa.large_binary()).take(pa.array(at)))
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


class SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.ids, self.ends, self.docs = bytearray(), [], []
        ids = pa.uint16() if dtype.itemsize == 2 else pa.uint32()
        self.schema = pa.schema(
            [
                ("input_ids", pa.list_(ids, length)),
                ("real", pa.list_(pa.bool_(), length)),
                ("doc_end", pa.list_(pa.bool_(), length)),
                ("doc_ids", pa.list_(pa.int64())),
            ]
        )
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids += ids
        self.ends.append(len(self.ids) // self.dtype.itemsize - 1)
        self.docs.append(doc_id)
        size = self.length * ROWS
        while len(self.ids) >= size * self.dtype.itemsize:
            self._write(size)

    def _write(self, size: int) -> None:
        """Write the first ``size`` ids, padded to whole sequences."""
        width, length = self.dtype.itemsize, self.length
        rows = -(-size // length)
        ids = np.zeros(rows * length, self.dtype)
        ids[:size] = np.frombuffer(bytes(self.ids[: size * width]), self.dtype)
        done = int(np.searchsorted(self.ends, size))
        ends = np.array(self.ends[:done], np.int64)
        marks = np.zeros(rows * length, bool)
        marks[ends] = True
        at = np.concatenate([[0], np.searchsorted(ends, np.arange(1, rows + 1) * length)]).astype(np.int32)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < size), length),
            pa.FixedSizeListArray.from_arrays(pa.array(marks), length),
            pa.ListArray.from_arrays(pa.array(at), pa.array(self.docs[:done], pa.int64())),
        ]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        del self.ids[: size * width], self.docs[:done]
        self.ends = [e - size for e in self.ends[done:]]

    def close(self) -> None:
        if self.ids:
            self._write(len(self.ids) // self.dtype.itemsize)
        self.file.close()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, length: int = 2048, end_id: int = 0
) -> list[tuple[str, int]]:
    """Write ``docs`` (doc_id, text) to Arrow files under the URI ``path``.

    Returns each file with the number of ids in all files before it, one
    entry per file.  A null text gives the end id alone; a null doc_id sorts
    first; rows that share a doc_id are ordered by text.  No document, no
    file.  A task that runs again writes the same file anew and puts it in
    place in one step.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, total = None, 0
        store, root = fs.FileSystem.from_uri(path)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.arrow"
        draft = f"{root}/_{name}-{task.taskAttemptId()}"
        encoder = piece_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            if writer is None and batch.num_rows:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(draft)
                writer = SequenceWriter(sink, length, encoder.dtype)
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in text_groups(batch.column(1), GROUP_CHARS):
                for ids in encoder.encode([t or "" for t in texts]):
                    total += len(ids) // encoder.dtype.itemsize + 1
                    writer.add(next(doc_ids), ids + end)
        if writer:
            writer.close()
            sink.close()
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [f"{path}/{name}"], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted(ordered.mapInArrow(write, "file string, n_tokens long").collect())
    starts = np.cumsum([0, *(f.n_tokens for f in files)])
    return [(f.file, int(s)) for f, s in zip(files, starts)]


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """The sequences of a local file, mapped into memory: batches are views of it."""
    return pa.ipc.open_file(pa.memory_map(path))


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """The documents in ``files``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before, ``n_tokens`` the
    document's own with its end id, and ``ids`` packs them as little-endian
    unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in (x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            store, where = fs.FileSystem.from_uri(file)
            with store.open_input_file(where) as source:
                reader, begun = pa.ipc.open_file(source), []
                for i in range(reader.num_record_batches):
                    part = reader.get_batch(i)
                    ids = part.column("input_ids").flatten().to_numpy()
                    real = part.column("real").flatten().true_count
                    ends = np.flatnonzero(part.column("doc_end").flatten().to_numpy(zero_copy_only=False)) + 1
                    cuts = np.split(ids[:real].astype("<u4"), ends)
                    found = []
                    for cut in cuts[:-1]:
                        found.append(b"".join([*begun, cut.tobytes()]))
                        begun = []
                    begun.append(cuts[-1].tobytes())
                    sizes = np.array([len(x) // 4 for x in found], np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    columns = [part.column("doc_ids").flatten(), pa.array(starts), pa.array(sizes), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    listed = spark.createDataFrame(files, "file string, start long")
    return listed.repartition(max(1, len(files))).mapInArrow(read, schema)


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` to token files and index the files.

    Columns: doc_id, start, n_tokens and ids_crc32, a checksum of the
    document's ids as read back.
    """
    path = new_dir(spark, "token-files")
    files = write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
