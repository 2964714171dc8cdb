"""Shared access to document texts: tables, and Arrow batches as flat UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.session import fresh_path

#: Bytes of text that a task looks at together; one longer text is taken alone.
SLICE_BYTES = 2 << 20
#: Document ids up to which a list of them is broadcast (8 bytes each).
BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """``table`` written to shared storage and read again: a lost executor does not repeat what
    led to it, and Spark knows its size and can split a join on its frequent keys."""
    path = fresh_path(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text.

    Yields the rows, their texts' bytes end to end (uint8) and the offsets between them
    (rows + 1). NULL texts are empty; :func:`pyarrow.compute.is_null` tells them apart.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, where, held = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), held[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def split_texts(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The texts of a slice as separate byte strings."""
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty stretches give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def without_documents(spark: SparkSession, docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one column of ``ids``.

    A short list is broadcast, which spares the texts a shuffle. Rows without doc_id stay.
    """
    listed = stored(spark, ids.toDF("doc_id").where("doc_id is not null").distinct(), "dropped")
    if listed.count() <= BROADCAST_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, "doc_id", "left_anti").select(docs.columns)
