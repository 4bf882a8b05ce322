"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending order of ``doc_id``, an end id follows each,
and the ids of a file run on through rows of ``sequence_length`` ids.  A file
is an Arrow IPC file whose batches have two fixed-size-list columns, ``ids``
(unsigned 16-bit where the vocabulary allows it, else 32-bit) and ``mask``
(false for the padding of the last row), so a memory map gives any sequence
without reading or copying the others.  Beside each data file lies
``<name>.docs``, an Arrow IPC file with the ``doc_id``, first id and number of
ids of its documents.

Tasks write under names of their own; only files of finished tasks are listed
in the result, so a task that is run again leaves nothing double.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinewire.llm.encoding import encoder
from cinewire.llm.text_batches import slices, utf8_texts
from cinewire.workspace import cut_lineage, join_path

SEQUENCE_LENGTH = 2048
# Text encoded at a time, which bounds what a worker holds.
SLICE_BYTES = 4 << 20
END_ID = 2
# Sequences of one record batch.
BATCH_ROWS = 256


class SequenceWriter:
    """Cuts a stream of ids into rows of equal length and writes them as they fill up."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.length, self.parts, self.held, self.total = length, [], 0, 0
        self.id_type = pa.from_numpy_dtype(dtype)
        self.dtype = dtype
        self.schema = pa.schema([("ids", pa.list_(self.id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        full = self.length * BATCH_ROWS
        if self.held >= full:
            ids = np.concatenate(self.parts)
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at:at + full], full)
            self.parts = [ids[len(ids) // full * full:]]
            self.held = len(self.parts[0])

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.parts)
            padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
            padded[:len(ids)] = ids
            self._write(padded, len(ids))
        self.file.close()

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids, self.id_type), pa.array(np.arange(len(ids)) < real)]
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, sequence_length: int = SEQUENCE_LENGTH,
                      end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` below ``folder``, a new folder that all workers share, and list the files.

    Returns (path, n_docs, n_tokens, start) with ``start`` the number of ids in
    all earlier files; the files in order of ``start`` hold the documents in
    ascending order of ``doc_id``, nulls first.  Null and empty texts give
    their end id alone, repeated rows are written each, and columns besides
    ``doc_id`` and ``text`` are ignored.  No rows give no files.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype)
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        path, writer, docs_file, n_docs = f"{root}/{part:06d}-{uuid.uuid4().hex}.arrow", None, None, 0
        for batch in slices(batches, "text", SLICE_BYTES):
            ids = [part for t in utf8_texts(batch.column("text")) for part in (encode.encode(t), end)]
            sizes = np.array([len(i) + 1 for i in ids[::2]], np.int64)
            if writer is None:
                store.create_dir(root)
                sinks = store.open_output_stream(path), store.open_output_stream(f"{path}.docs")
                writer = SequenceWriter(sinks[0], encode.dtype, sequence_length)
                schema = pa.schema([batch.schema.field("doc_id"), ("start", pa.int64()), ("n_tokens", pa.int64())])
                docs_file = pa.ipc.new_file(sinks[1], schema)
            starts = writer.total + np.concatenate([[0], np.cumsum(sizes)[:-1]])
            docs_file.write_batch(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(starts, pa.int64()), pa.array(sizes)], schema=schema))
            writer.add(np.concatenate(ids))
            n_docs += batch.num_rows
        if writer is not None:
            writer.close()
            docs_file.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "name": path.removeprefix(root), "n_docs": n_docs, "n_tokens": writer.total}])

    ordered = docs.select(F.col("doc_id").cast(doc_type), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = cut_lineage(ordered.mapInArrow(run, "part long, name string, n_docs long, n_tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(folder.rstrip("/")), "name").alias("path"), "n_docs", "n_tokens",
                        F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))


def open_sequences(path: str) -> tuple[pa.ipc.RecordBatchFileReader, pa.Table]:
    """A data file's batches, memory-mapped where the file is local, and the table of its documents."""
    if ":" in path:
        store, path = fs.FileSystem.from_uri(path)
    else:
        store = fs.LocalFileSystem()
    local = isinstance(store, fs.LocalFileSystem)
    data = pa.memory_map(path) if local else store.open_input_file(path)
    with store.open_input_file(f"{path}.docs") as f:
        return pa.ipc.open_file(data), pa.ipc.open_file(f).read_all()


def read_documents(path: str) -> Iterator[tuple[object, int, np.ndarray]]:
    """(doc_id, place of its first id in the file, its ids) for every document of a data file, in order."""
    sequences, docs = open_sequences(path)
    batch, held, at = 0, np.empty(0, np.uint16), 0
    for doc_id, start, size in zip(*(docs.column(c).to_pylist() for c in ("doc_id", "start", "n_tokens"))):
        parts = [held[start - at:]]
        have = len(parts[0])
        while have < size:
            parts.append(sequences.get_batch(batch).column("ids").flatten().to_numpy())
            have += len(parts[-1])
            batch += 1
        held = np.concatenate(parts) if len(parts) > 1 else parts[0]
        at = start
        yield doc_id, start, held[:size]


def document_checksums(files: DataFrame, doc_type: str = "bigint") -> DataFrame:
    """Read the listed files back: (doc_id, start among all ids, n_tokens, ids_crc32) of every document.

    ``ids_crc32`` is the CRC-32 of the document's ids as little-endian
    unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out = [(doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                       for doc_id, start, ids in read_documents(row["path"])]
                _, docs = open_sequences(row["path"])
                types = [docs.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = f"doc_id {doc_type}, start long, n_tokens long, ids_crc32 long"
    # With their number given, the few small rows are not put back into one task.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(run, schema)
