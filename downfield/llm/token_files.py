"""Token ids of a corpus as Arrow files of equal-length sequences.

Each file holds record batches of two fixed-size-list columns: `tokens`, the
ids, and `mask`, false where a file's last sequence is padded. Sequences all
have the same length, so a trainer maps a file into memory and reads any
sequence in place, without decoding. The documents follow each other in
ascending key order, each closed by an end id. Beside each file lies a second
one that names its documents and where each starts.

Files are written by the tasks that encode, each under a name of its own, and
only those of finished tasks are listed in the manifest. A repeated task thus
leaves an unlisted file at most.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.llm.bpe import read_vocabulary, worker_codec
from downfield.sources.tables import read_table
from downfield.workspace import file_system, new_run_dir

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 128
END_ID = 2

MANIFEST = "shard bigint, path string, n_ids bigint, n_docs bigint"
PLACES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})


def id_type(vocabulary: str) -> pa.DataType:
    """The narrowest unsigned type that holds every id of the vocabulary."""
    model = json.loads(vocabulary)
    top = max([*model["model"]["vocab"].values(), *(x["id"] for x in model["added_tokens"]), END_ID])
    return pa.uint16() if top < 2**16 else pa.uint32()


class _Writer:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, folder: str, shard: int, ids: pa.DataType, length: int):
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:8]}"
        self.uri, self.length, self.ids = f"{folder}/{name}", length, ids
        self.schema = pa.schema({"tokens": pa.list_(ids, length), "mask": pa.list_(pa.uint8(), length)})
        self.files = [system.open_output_stream(f"{path}/{name}.{kind}.arrow") for kind in ("sequences", "documents")]
        self.tokens = pa.ipc.new_file(self.files[0], self.schema)
        self.places = pa.ipc.new_file(self.files[1], PLACES)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_docs = 0

    def add(self, keys: pa.Array, texts: Iterator[bytes]) -> None:
        starts, counts = [], []
        for ids in texts:
            numbers = np.append(np.frombuffer(ids, "<u4"), END_ID).astype(self.ids.to_pandas_dtype())
            starts.append(self.n_ids)
            counts.append(len(numbers))
            self.n_ids += len(numbers)
            self.waiting.append(numbers)
            self.n_waiting += len(numbers)
            # Only full batches, so that a sequence's number tells its batch.
            if batches := self.n_waiting // (self.length * SEQUENCES_PER_BATCH):
                self._flush(batches * SEQUENCES_PER_BATCH)
        self.n_docs += len(counts)
        self.places.write_batch(pa.record_batch([keys.cast(pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=PLACES))

    def _flush(self, sequences: int) -> None:
        ids, size = np.concatenate(self.waiting), sequences * self.length
        self.waiting, self.n_waiting = [ids[size:].copy()], max(0, len(ids) - size)
        mask = (np.arange(size) < len(ids)).view(np.uint8)
        ids = np.concatenate([ids[:size], np.zeros(max(0, size - len(ids)), ids.dtype)])
        for a in range(0, size, self.length * SEQUENCES_PER_BATCH):
            b = a + self.length * SEQUENCES_PER_BATCH
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[a:b]), self.length) for x in (ids, mask)]
            self.tokens.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._flush(-(-self.n_waiting // self.length))
        for x in (self.tokens, self.places, *self.files):
            x.close()


def write_token_files(docs: DataFrame, vocabulary: Broadcast, folder: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Encode `docs` in ascending key order into files below `folder` and return their manifest.

    One row per file: shard (its place in the order), path (without the two
    endings), n_ids and n_docs. Null keys come first, rows with equal keys in
    any order; null texts consist of the end id alone. No rows give no files.
    The manifest is itself stored in `folder`.
    """
    ids = id_type(vocabulary.value)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, shard = None, TaskContext.get().partitionId()
        for batch in batches:
            if batch.num_rows:
                writer = writer or _Writer(folder, shard, ids, length)
                writer.add(batch.column(0), worker_codec(vocabulary).encode_all(x.as_py() for x in batch.column(1)))
        if writer:
            writer.close()
            yield pa.record_batch([[shard], [writer.uri], [writer.n_ids], [writer.n_docs]], names=["shard", "path", "n_ids", "n_docs"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence `number` of a file and its mask, as views of the mapped file where it is local."""
    system, at = file_system(f"{path}.sequences.arrow")
    source = pa.memory_map(at) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(at)
    batch = pa.ipc.open_file(source).get_batch(number // SEQUENCES_PER_BATCH)
    tokens, mask = (batch.column(k)[number % SEQUENCES_PER_BATCH].values for k in (0, 1))
    return tokens.to_numpy(), mask.to_numpy().view(bool)


def _documents(path: str) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """The documents of one file, with the crc32 of each one's ids, reading a batch of sequences at a time."""
    systems = [file_system(f"{path}.{kind}.arrow") for kind in ("sequences", "documents")]
    tokens, places = (pa.ipc.open_file(system.open_input_file(at)) for system, at in systems)
    held, at, number = np.empty(0, "<u4"), 0, 0
    for k in range(places.num_record_batches):
        batch, sums = places.get_batch(k), []
        for start, count in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            crc = 0
            while count:
                if at + len(held) <= start:
                    at += len(held)
                    held = tokens.get_batch(number).column(0).flatten().to_numpy().astype("<u4")
                    number += 1
                piece = held[start - at : start - at + count]
                crc = zlib.crc32(piece, crc)
                start, count = start + len(piece), count - len(piece)
            sums.append(crc)
        yield batch, sums


def read_documents(manifest: DataFrame) -> DataFrame:
    """Each document's place in the whole corpus and the crc32 of its ids, read back from the files."""
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for places, sums in _documents(path):
                    starts = pa.array(places.column(1).to_numpy() + before, pa.int64())
                    yield pa.record_batch([places.column(0), starts, places.column(2), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    spread = files.select("path", "before").repartition(tasks)
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in document order and list them as read back from the files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return read_documents(write_token_files(docs, read_vocabulary(spark), new_run_dir(spark, "tokens")))
