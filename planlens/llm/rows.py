"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.session import run_folder

#: Name of the column that identifies a row inside an operator.
ROW = "_row_key"
#: Text handled by one group of a grouped step; a group's arrays take about ten times as much memory.
GROUP_BYTES = 24 << 20


def with_row_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Adds a key of id and text, so rows with a missing or repeated id stay apart.

    Rows that agree in both get the same key; they also get the same result.
    """
    return docs.withColumn(ROW, F.xxhash64(F.col(id_column), F.col(text_column)))


def text_groups(docs: DataFrame, text_column: str = "text", group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of bounded size the texts fill."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return total // group_bytes + 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, in ``folder`` or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    Later steps start from the files: a lost executor costs no recomputation,
    and joins see the true size of the table.
    """
    spark: SparkSession = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values`` cut at the given entry positions."""
    values = np.ascontiguousarray(values)
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    offsets = pa.py_buffer((np.asarray(cuts, np.int64) * width).astype(np.int64))
    whole = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(values)])
    return whole.cast(pa.binary())


def unpacked(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """All values of a binary column in one array."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = []
    for chunk in chunks:
        if len(chunk):
            chunk = chunk.cast(pa.large_binary())
            _, offsets, data = chunk.buffers()
            offsets = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
            if offsets[-1] > offsets[0]:
                parts.append(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]])
    return np.concatenate(parts).view(dtype) if parts else np.zeros(0, dtype)


#: Columns of :func:`counter_rows`.
COUNTS = "part int, counts binary"
#: Entries of an array of counts that travel in one row.
_ENTRIES = 1 << 16
#: Tasks whose counts are added up first, part by part.
_TASKS = 32


def counter_rows(total: np.ndarray) -> pa.RecordBatch:
    """An array of counts, part by part, for :func:`summed`."""
    cuts = np.append(np.arange(0, len(total), _ENTRIES), len(total))
    return pa.RecordBatch.from_arrays([pa.array(range(len(cuts) - 1), pa.int32()), packed(total.astype(np.int32), cuts)],
                                      names=["part", "counts"])


def _added(kind):
    def run(table: pa.Table) -> pa.Table:
        total = np.int64(0)
        for row in table["counts"]:
            total = total + np.frombuffer(row.as_buffer(), kind)
        return pa.table({"part": table["part"][:1], "counts": packed(total, np.array([0, len(total)]))})

    return run


def summed(tallies: DataFrame, finish: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Adds up equally long arrays of counts, one from each task, and brings the sum to the driver.

    Arrays are added part by part, so no task holds more than one whole array, however many tasks have counted.  ``finish``
    turns the sum, while still in its task, into a smaller array.
    """
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {}
        for batch in batches:
            for part, row in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                parts[part] = np.frombuffer(row.as_buffer(), np.int64)
        if parts:
            total = np.concatenate([parts[k] for k in sorted(parts)])
            total = finish(total) if finish else total
            yield pa.RecordBatch.from_arrays([packed(total, np.array([0, len(total)]))], names=["counts"])

    some = tallies.withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS)).groupBy("part", "tasks").applyInArrow(_added(np.int32), COUNTS)
    parts = some.groupBy("part").applyInArrow(_added(np.int64), COUNTS)
    rows = parts.repartition(1).mapInArrow(whole, "counts binary").collect()
    kind = finish(np.zeros(1, np.int64)).dtype if finish else np.int64
    return np.frombuffer(rows[0][0], kind) if rows else np.zeros(0, kind)
