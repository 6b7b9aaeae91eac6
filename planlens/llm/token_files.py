"""Token ids of documents in seekable compressed files.

A file is a run of independent zstandard frames, followed by a seek table in a
skippable frame, so any zstandard tool can read it:

- data frames: token ids as little-endian unsigned 32-bit integers, whole documents only
- one index frame: for each document its id, whether it has one, and where its ids end
- seek table: for each frame its compressed size, size and checksum (the low 32 bits of
  XXH64 of the content), then the number of frames

A reader fetches the end of a file, then the index, then only the frames it needs.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import packed, text_groups
from .tokens import WordEncoder
from .words import blocks

FRAME_TOKENS = 1 << 18
#: Text that goes into one file, in bytes.
FILE_TEXT_BYTES = 64 << 20
_SKIPPABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_INDEX = np.dtype([("id", "<i8"), ("has_id", "u1"), ("end", "<u8")])
_MANIFEST = "part int, file string, documents long, tokens long"


class FrameWriter:
    """Writes one file; ``out`` is any binary stream."""

    def __init__(self, out):
        self.out, self.frames, self.index = out, [], []
        self.waiting, self.held, self.tokens = [], 0, 0

    def add(self, ids: np.ndarray, known: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Appends documents: their ids, which of these are real, all their tokens in a row, and how many each has."""
        ends = np.cumsum(counts)
        entry = np.zeros(len(ids), _INDEX)
        entry["id"], entry["has_id"], entry["end"] = ids, known, ends + self.tokens
        self.index.append(entry)
        self.tokens += int(counts.sum())
        at = 0
        while at < len(ends):
            begin = int(ends[at] - counts[at])
            to = max(int(np.searchsorted(ends, begin + FRAME_TOKENS - self.held, "right")), at + 1)
            self.waiting.append(tokens[begin:ends[to - 1]])
            self.held += int(ends[to - 1]) - begin
            if self.held >= FRAME_TOKENS or to < len(ends):
                self._flush()
            at = to

    def _flush(self) -> None:
        if self.held:
            self._frame(np.concatenate(self.waiting).astype("<u4").tobytes())
        self.waiting, self.held = [], 0

    def _frame(self, content: bytes) -> None:
        data = zstandard.ZstdCompressor(level=3).compress(content)
        self.out.write(data)
        self.frames.append(_ENTRY.pack(len(data), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        self._flush()
        self._frame(np.concatenate([np.zeros(0, _INDEX), *self.index]).tobytes())
        table = b"".join(self.frames) + _FOOTER.pack(len(self.frames), 1 << 7, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads one file; ``source`` is a binary stream that can seek."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2)
        count, _, magic = _FOOTER.unpack(self._bytes(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable file of token ids")
        table = self._bytes(size - _FOOTER.size - count * _ENTRY.size, count * _ENTRY.size)
        self.frames = np.frombuffer(table, "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0])])
        self.firsts = np.concatenate([[0], np.cumsum(self.frames[:-1, 1] // 4)])
        self.index = np.frombuffer(self.frame(count - 1), _INDEX)

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(int(size))

    def frame(self, number: int) -> bytes:
        size, length, checksum = self.frames[number]
        content = zstandard.ZstdDecompressor().decompress(self._bytes(self.starts[number], size), max_output_size=int(length))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content

    def documents(self, ids: Iterable[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each frame that holds wanted documents: their places in the index, all their tokens, and how many each has."""
        ends = self.index["end"].astype(np.int64)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        wanted = np.ones(len(ends), bool) if ids is None else np.isin(self.index["id"], list(ids)) & (self.index["has_id"] == 1)
        frame_of = np.searchsorted(self.firsts[1:], begins, "right")
        for number in np.unique(frame_of[wanted]):
            places = np.flatnonzero(wanted & (frame_of == number))
            tokens = np.frombuffer(self.frame(number), "<u4")
            cuts = [tokens[a:b] for a, b in zip(begins[places] - self.firsts[number], ends[places] - self.firsts[number], strict=True)]
            yield places, np.concatenate(cuts), ends[places] - begins[places]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id") -> None:
    """Encodes every text, closes it with ``end_id`` and writes the ids to new files in ``path``, in order of the id.

    ``path`` is a folder that all executors reach, by a path or an address that pyarrow knows.  A task that
    runs twice writes two files; the list of files in ``path/files`` names the one that counts.  Null texts
    count as empty; documents without an id come first.  Ids must be whole numbers.
    """
    parts = text_groups(docs, group_bytes=FILE_TEXT_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        encoder, name, documents, part = WordEncoder(tokenizer), f"tokens-{uuid.uuid4().hex}.zst", 0, 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            writer = FrameWriter(out)
            for block in blocks(batches):
                tokens, counts = encoder.encode(block.column("text"))
                ids, part = block.column("id"), block.column("part")[0].as_py()
                writer.add(ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False),
                           np.insert(tokens, np.cumsum(counts), end_id), counts + 1)
                documents += block.num_rows
            writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([name]), pa.array([documents]), pa.array([writer.tokens])],
            names=["part", "file", "documents", "tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # The hash spreads rows that share an id, or have none, over several files.
    ordered = texts.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id")
    files = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, _MANIFEST)
    files.where("documents > 0").write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str, ids: list[int] | None = None, id_column: str = "doc_id") -> DataFrame:
    """Documents from files that :func:`write_token_files` made, all or those with the given ids.

    Returns the id, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``, the tokens as
    little-endian unsigned 32-bit integers.  Frames without a wanted document stay compressed.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = spark.read.schema(_MANIFEST).parquet(f"{path}/files").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, base in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist(), strict=True):
                with store.open_input_file(f"{folder}/{name}") as source:
                    reader = FrameReader(source)
                    for places, tokens, counts in reader.documents(ids):
                        index = reader.index[places]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(index["id"], pa.int64(), mask=index["has_id"] == 0),
                             pa.array(index["end"].astype(np.int64) - counts + base), pa.array(counts),
                             packed(tokens, np.concatenate([[0], np.cumsum(counts)]))],
                            names=["id", "start", "n_tokens", "ids"])

    return (files.select("file", "base").repartition(F.col("file"))
            .mapInArrow(run, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column))
