"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk ends where the hash of the last 32 bytes
says so. Cuts depend on nearby bytes only, so after an insertion the old cuts, and with them the
old chunks, come back. Of chunks with equal digests the first is kept. A short phrase that many texts
share is no repeated passage, so only runs of repeated chunks above a minimum length are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, split_texts, stored, text_slices

#: The hash covers as many bytes as it has bits, so no cut may come sooner.
HASH_BYTES = 32
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)
#: Bytes of neighbouring repeated chunks that make a repeated passage: what is left of fifty words without
#: the chunks that reach over its edges.
PASSAGE_BYTES = 100


def cut_points(data: np.ndarray, offsets: np.ndarray, mean_gap: int = 32, longest: int = 512) -> list[list[int]]:
    """Chunk ends of each text of a slice. A text's last chunk may be shorter than the others."""
    rolled, span = GEAR[data], 1
    while span < HASH_BYTES:
        rolled[span:] += rolled[:-span] << np.uint32(span) if span < len(rolled) else 0
        span *= 2
    marked = np.flatnonzero(rolled < np.uint32((1 << 32) // mean_gap)) + 1
    out = []
    edges = np.searchsorted(marked, offsets, "right")
    for first, end, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), edges[:-1], edges[1:]):
        last, cuts = first, []
        for cut in [*marked[a:b].tolist(), end]:
            while cut - last > longest:
                last += longest
                cuts.append(last - first)
            if cut - last >= HASH_BYTES or cut == end > last:
                cuts.append(cut - first)
                last = cut
        out.append(cuts)
    return out


def document_chunks(docs: DataFrame, mean_gap: int = 32, longest: int = 512) -> DataFrame:
    """``(doc_id, text_key, start, length, d1, d2)``: the chunks of every text with their digests."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            cuts = cut_points(data, offsets, mean_gap, longest)
            counts = [len(c) for c in cuts]
            starts = np.array([a for own in cuts for a in (0, *own[:-1]) if own], np.int32)
            ends = np.array([b for own in cuts for b in own], np.int32)
            digests = b"".join(hashlib.blake2b(text[a:b], digest_size=16).digest()
                               for text, own in zip(split_texts(data, offsets), cuts)
                               for a, b in zip((0, *own), own))
            digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
            at = pa.array(np.repeat(np.arange(len(cuts)), counts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()).take(at), rows.column("text_key").take(at), pa.array(starts),
                 pa.array(ends - starts), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy())],
                ["doc_id", "text_key", "start", "length", "d1", "d2"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        scan, "doc_id long, text_key long, start int, length int, d1 long, d2 long")


def _runs(starts: Iterable[int], lengths: Iterable[int]) -> list[list[int]]:
    """Start and end of each run of neighbouring chunks."""
    runs: list[list[int]] = []
    for start, length in zip(starts, lengths):
        if runs and runs[-1][1] == start:
            runs[-1][1] += length
        else:
            runs.append([start, start + length])
    return runs


def remove_repeated_chunks(docs: DataFrame, mean_gap: int = 32, longest: int = 512,
                           passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """What is left of every row of ``docs(doc_id, text, ...)`` without passages that came before.

    A passage is a run of neighbouring chunks, of ``passage_bytes`` or more together, each of which
    came before. The first of equal chunks is the one with the smallest doc_id, then text, then place.
    Chunks of less than 32 bytes, which only end a text, are kept. Returns ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), the SHA-256 of the bytes kept and the
    bytes themselves. NULL texts are empty. Rows that repeat both doc_id and text count as one
    document and are returned as often as they occur.
    """
    chunks = document_chunks(docs, mean_gap, longest).where(F.col("length") >= HASH_BYTES)
    place = F.struct("doc_id", "text_key", "start")
    repeated = chunks.groupBy("d1", "d2").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first <> last").select("d1", "d2", "first")
    # Written first, so that the join of a chunk with very many copies is split.
    removed = (chunks.join(stored(docs.sparkSession, repeated, "repeated-chunks"), ["d1", "d2"]).where(place != F.col("first"))
               .groupBy("doc_id", "text_key")
               .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("removed"))
               .toDF("removed_id", "removed_key", "removed"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    joined = keyed.join(removed, keyed.doc_id.eqNullSafe(F.col("removed_id"))
                        & (F.col("text_key") == F.col("removed_key")), "left").select(
        "doc_id", "text", F.transform("removed", lambda s: s.start).alias("starts"),
        F.transform("removed", lambda s: s.length).alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            out = []
            for text, starts, lengths in zip(split_texts(data, offsets), rows.column("starts").to_pylist(),
                                             rows.column("lengths").to_pylist()):
                parts, at, spans = [], 0, 0
                for start, end in _runs(starts or (), lengths or ()):
                    if end - start >= passage_bytes:
                        parts.append(text[at:start])
                        at, spans = end, spans + 1
                kept = b"".join([*parts, text[at:]])
                out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), *(pa.array(c) for c in zip(*out))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated chunks over all documents, and what is left of each document."""
    return remove_repeated_chunks(read_table(spark, folder, "documents")).drop("kept")
