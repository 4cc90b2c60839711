"""Token files of independently compressed documents, and their readers.

A file holds one zstandard frame per document, in document order, each with
its content checksum. Two skippable frames follow, which any zstandard reader
passes over: the document ids (64-bit, ``NO_ID`` for null) and the seek table in
zstandard's seekable format (per frame its compressed size, its size and the
low half of its xxh64 hash; then the frame count, a flag byte and the magic
number). A reader loads the two tables from the file's end and then only the
frames of the documents it wants.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.common import slices, utf8_values, write_table
from envpulse.llm.tokens import word_tokenizer
from envpulse.session import run_folder

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(2**63)
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("hash", "<u4")])
MANIFEST = "part int, file string, docs long, tokens long"


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and inner path of a folder given as a path or URI."""
    path = re.sub("^file:/(?!/)", "file:///", path)
    return pyarrow.fs.FileSystem.from_uri(path)


def _skippable(content: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE, len(content)) + content


class FrameWriter:
    """Writes one token file: a frame per document, then the id and seek tables."""

    def __init__(self, sink):
        self._sink = sink
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        frame = self._compress(content)
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        footer = struct.pack("<IBI", len(self._entries), CHECKSUMS, SEEKABLE)
        self._sink.write(_skippable(np.array(self._ids, "<i8").tobytes()))
        self._sink.write(_skippable(np.array(self._entries, ENTRY).tobytes() + footer))
        self._sink.close()


class FrameReader:
    """Random access to the documents of one token file."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        table = size - 9 - ENTRY.itemsize * count
        self.entries = np.frombuffer(source.read_at(ENTRY.itemsize * count, table), ENTRY)
        self.doc_ids = np.frombuffer(source.read_at(8 * count, table - 8 - 8 * count), "<i8")
        self._starts = np.append(0, np.cumsum(self.entries["packed"], dtype=np.int64))
        self._decompress = zstandard.ZstdDecompressor().decompress

    def read(self, index: int) -> bytes:
        """The ids of the document at ``index``; a damaged frame raises an error."""
        entry = self.entries[index]
        content = self._decompress(self._source.read_at(int(entry["packed"]), int(self._starts[index])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["hash"]:
            raise ValueError(f"checksum of document {index} does not match")
        return content


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Tokenise documents (``doc_id`` long, ``text``) and write them in ascending ``doc_id`` order.

    Each document's ids are closed by ``end_id``; null ids come first, null texts
    count as empty and rows with equal ids follow each other. Every task writes
    one file under a name of its own, so a repeated task never touches a file in
    use; only the files named in the returned manifest count. The manifest has
    ``part, file, docs, tokens`` and, as ``first``, the ids in all files before.
    """
    folder = folder or run_folder(docs.sparkSession, "token-files")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        writer, name, docs_written, tokens = None, f"{part:06d}-{uuid.uuid4().hex}.zst", 0, 0
        for batch in slices(batches):
            if writer is None:
                store, inner = open_store(folder)
                store.create_dir(inner)
                writer = FrameWriter(store.open_output_stream(f"{inner}/{name}", compression=None))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(utf8_values(batch.column(1)))):
                writer.add(doc_id, ids + end)
                docs_written, tokens = docs_written + 1, tokens + len(ids) // 4 + 1
        if writer:
            writer.close()
            row = {"part": part, "file": f"{folder}/{name}", "docs": docs_written, "tokens": tokens}
            types = pa.schema([("part", pa.int32()), ("file", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())])
            yield pa.RecordBatch.from_pylist([row], schema=types)

    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.monotonically_increasing_id())
        .sortWithinPartitions("doc_id")
    )
    manifest = write_table(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """All documents of the files in a manifest: ``doc_id, start, n_tokens, token_ids``.

    ``start`` is the number of ids in all documents before, over all files.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, inner = open_store(row["file"])
            with store.open_input_file(inner) as source:
                reader = FrameReader(source)
                lengths = reader.entries["size"].astype(np.int64) // 4
                starts = row["first"] + np.cumsum(lengths) - lengths
                for at in range(0, len(lengths), 256):
                    part = slice(at, at + 256)
                    ids = reader.doc_ids[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids, pa.int64(), mask=ids == NO_ID),
                            pa.array(starts[part]),
                            pa.array(lengths[part]),
                            pa.array([reader.read(i) for i in range(at, min(at + 256, len(lengths)))], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "token_ids"],
                    )

    files = manifest.select("file", "first").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")
