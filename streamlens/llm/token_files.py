"""Token-id files: one zstandard frame per document and a trailing seek table.

Layout of a file, all numbers little-endian:

1. one frame for each document, in ascending document order, holding its ids
   as uint32 (a document beyond ``FRAME_IDS`` ids takes several frames);
2. a skippable frame with the document id (int64) of every frame;
3. a skippable frame with the seek table of the public seekable format: per
   frame its compressed size, its size and the low half of the XXH64 of its
   content, then the number of frames, a flag byte and the closing magic number.

Any zstandard tool can decompress a whole file; :class:`TokenFile` reads the
tables at the end and then only the frames asked for, checking each frame.

Files are written by the tasks that encode the texts. A task that is retried
writes a file under a new name, and only files named by finished tasks enter
the manifest, so lost executors leave no half or double files in it.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.batches import batched, rows
from streamlens.llm.tokens import encoder
from streamlens.session import LineageCutter, new_work_dir

FRAME_IDS = 1 << 24
_SKIPPABLE, _TABLE, _CLOSING = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), uri.removeprefix("file:")


class TokenFileWriter:
    """Writes documents one by one; memory holds one frame and the tables."""

    def __init__(self, stream):
        import zstandard
        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=1)
        self.docs: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        for at in range(0, max(len(ids), 1), FRAME_IDS):
            raw = ids[at:at + FRAME_IDS].astype("<u4").tobytes()
            packed = self.pack.compress(raw)
            self.stream.write(packed)
            self.docs.append(doc_id)
            self.entries.append((len(packed), len(raw), _checksum(raw)))
        self.tokens += len(ids)

    def close(self) -> None:
        names = np.array(self.docs, dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(names)) + names)
        self.stream.write(struct.pack("<II", _TABLE, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.entries), 0x80, _CLOSING))
        self.stream.close()


class TokenFile:
    """Random access to one file of a seekable input stream."""

    def __init__(self, stream):
        import zstandard
        self.stream, self.unpack = stream, zstandard.ZstdDecompressor()
        end = stream.size()
        count, _, closing = struct.unpack("<IBI", self._at(end - 9, 9))
        if closing != _CLOSING:
            raise ValueError("not a token file: the seek table is missing")
        table_at = end - 9 - count * _ENTRY.itemsize
        self.table = np.frombuffer(self._at(table_at, end - 9 - table_at), dtype=_ENTRY)
        names_at = table_at - 8 - count * 8
        self.docs = np.frombuffer(self._at(names_at, count * 8), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])

    def _at(self, position: int, size: int) -> bytes:
        self.stream.seek(position)
        return self.stream.read(size)

    def frame(self, k: int) -> bytes:
        packed, size, check = self.table[k].tolist()
        raw = self.unpack.decompress(self._at(int(self.starts[k]), packed), max_output_size=size)
        if len(raw) != size or _checksum(raw) != check:
            raise ValueError(f"frame {k} is damaged")
        return raw

    def read(self, doc_id: int) -> np.ndarray:
        """The ids of one document; only its frames are decompressed."""
        found = range(*np.searchsorted(self.docs, [doc_id, doc_id + 1]))
        if not found:
            raise KeyError(doc_id)
        return np.frombuffer(b"".join(map(self.frame, found)), dtype="<u4")

    def documents(self):
        """(doc_id, ids before it in this file, ids as bytes), in order. Rows
        that repeat a doc_id follow each other and come out as they went in
        unless they filled whole frames."""
        at, k = 0, 0
        while k < len(self.docs):
            last = k
            while self.table["size"][last] == 4 * FRAME_IDS and last + 1 < len(self.docs) \
                    and self.docs[last + 1] == self.docs[k]:
                last += 1
            raw = b"".join(map(self.frame, range(k, last + 1)))
            yield int(self.docs[k]), at, raw
            at += len(raw) // 4
            k = last + 1


def write_token_files(docs: DataFrame, definition: str, end_id: int = 0,
                      folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids, each document closed by
    ``end_id``, in ascending doc_id order over all files.

    A null text counts as empty and gives only the end id; rows that repeat a
    doc_id are written one after the other; rows without a doc_id cannot be
    addressed and are left out. Returns the manifest: one row per file with
    part, path, documents, tokens and start (ids in all files before it).
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    places, where = open_folder(folder)
    places.create_dir(where, recursive=True)
    schema = pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                        ("tokens", pa.int64())])

    def write(batches):
        code, out, part = encoder(definition), None, TaskContext.get().partitionId()
        store, base = open_folder(folder)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        end = np.array([end_id], dtype="<u4")
        for doc_id, ids in code.rows(batches, "doc_id", "text"):
            out = out or TokenFileWriter(store.open_output_stream(f"{base}/{name}", compression=None))
            out.add(doc_id, np.concatenate([ids, end]))
        if out:
            out.close()
            yield from batched([(part, f"{folder}/{name}", len(out.docs), out.tokens)], schema)

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .where("doc_id IS NOT NULL")
                   .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id"))
    found = LineageCutter(spark, "token-manifest")(
        ordered.mapInArrow(write, "part int, path string, documents long, tokens long"))
    # One row per file: the running total needs no more than the manifest.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Every document of the manifest's files: doc_id, start (ids of all
    documents before it), n_tokens and ids (uint32 bytes)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def read(batches):
        for path, start in rows(batches, "path", "start"):
            store, place = open_folder(path)
            with store.open_input_file(place) as stream:
                yield from batched(((doc, start + at, len(raw) // 4, raw)
                                    for doc, at, raw in TokenFile(stream).documents()), schema, 500)

    files = manifest.select("path", "start")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
