"""Removal of long repeated strings, exact to the byte, with a run-length index.

A string of 200 bytes has an anchor: its 64-byte piece with the smallest hash. Equal strings have
equal anchors, so a string can only be repeated where its anchor is. Anchors narrow the search in
three steps:

1. Neighbouring strings with the same anchor are one row. Anchors found once are done.
2. Where all rows of an anchor agree on all their bytes, every string is repeated.
3. The other rows' bytes are gathered by anchor, and a run-length index over them gives the
   longest match from every byte on. An anchor with very many different surroundings, such as one
   at the edge of a passage that a third of all documents hold, would make one index too large: its
   strings are spread over tasks and counted by their hashes instead.

Intermediate tables are written, so that adaptive execution sees their sizes and splits the joins of
very common anchors, and a lost executor repeats one step at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.run_index import longest_matches
from landlens.llm.texts import read_table, split_texts, stored, text_slices
from landlens.operators.records import join_per_key

#: Bytes of an anchor: the rolling hash covers as many as it has bits.
ANCHOR = 64
BLOCK = 1 << 20
#: Bytes that are indexed together, if one anchor has no more.
INDEX_BYTES = 1 << 20
#: Different surroundings of an anchor that are indexed in one task (about 300 bytes each).
INDEX_ROWS = 8000
#: Documents with repeated anchors up to which their keys are broadcast (16 bytes each).
BROADCAST_KEYS = 500_000
GEAR = np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
#: Powers of the base and of its inverse, modulo 2 ** 64.
POWERS, INVERSES = (np.cumprod(np.append(np.uint64(1), np.full(BLOCK + 4096, b, np.uint64)), dtype=np.uint64)
                    for b in (BASE, pow(BASE, -1, 1 << 64)))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rows of neighbouring strings with one anchor in the texts of a slice.

    Returns the anchor's hash, a hash of all the row's bytes, the text, the first string's
    start in it and the number of strings.
    """
    window = length - ANCHOR + 1
    out = []
    for begin in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        rolled, span = GEAR[part], 1
        while span < ANCHOR:
            rolled[span:] += rolled[:-span] << np.uint64(span)
            span *= 2
        rolled = rolled[ANCHOR - 1:] * MIX
        rolled ^= rolled >> np.uint64(31)
        least = rolled & ~np.uint64((1 << 21) - 1) | np.arange(len(rolled), dtype=np.uint64)
        span = 1
        while span * 2 <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if window > span:
            least = np.minimum(least[:span - window], least[window - span:])
        at = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        # Strings that would cross the end of their text do not count.
        edge = np.zeros(len(at) + 1, np.int64)
        ends = offsets[1:] - begin
        np.add.at(edge, np.clip(np.maximum(ends - length + 1, offsets[:-1] - begin), 0, len(at)), 1)
        np.add.at(edge, np.clip(ends, 0, len(at)), -1)
        valid = np.cumsum(edge[:-1]) == 0
        head = valid & np.concatenate(([True], (at[1:] != at[:-1]) | ~valid[:-1]))
        last = valid & np.append((at[1:] != at[:-1]) | ~valid[1:], True)
        first, count = np.flatnonzero(head), np.flatnonzero(last) - np.flatnonzero(head) + 1
        total = np.concatenate(([np.uint64(0)], np.cumsum(GEAR[part] * POWERS[:len(part)], dtype=np.uint64)))
        whole = (total[first + count + length - 1] - total[first]) * INVERSES[first]
        whole ^= count.astype(np.uint64) * MIX
        text = np.searchsorted(offsets, first + begin, "right") - 1
        out.append((rolled[at[first]], whole, text, first + begin - offsets[text], count))
    if not out:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    found = [np.concatenate(c) for c in zip(*out)]
    return found[0].view(np.int64), found[1].view(np.int64), *found[2:]


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, whole, doc_id, text_key, start, count)`` for the texts of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            anchor, whole, text, start, count = anchors(data, offsets, length)
            at = pa.array(text, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(whole, pa.int64()), rows.column("doc_id").cast(pa.int64()).take(at),
                 rows.column("text_key").take(at), pa.array(start, pa.int64()), pa.array(count, pa.int32())],
                ["anchor", "whole", "doc_id", "text_key", "start", "count"])

    return docs.select("doc_id", "text", "text_key").mapInArrow(
        scan, "anchor long, whole long, doc_id long, text_key long, start long, count int")


def _repeated_anchors(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows whose anchor is repeated; ``mixed`` if the anchor's rows differ in any byte."""
    repeated = rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                          F.max("whole").alias("high")).where("n > 1") \
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    return stored(spark, rows.join(stored(spark, repeated, "repeated-anchors"), "anchor"), "anchors")


def _classified(spark: SparkSession, found: DataFrame, index_rows: int) -> DataFrame:
    """Rows with repeated anchors: ``settled`` if all their strings are, and ``searched`` if
    their strings must be compared with others. Of equal rows one is enough there. Those of an
    anchor with more than ``index_rows`` such rows are ``wide``."""
    mixed = found.where("mixed")
    equal = stored(spark, mixed.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start")).alias("first")), "surroundings")
    wide = stored(spark, equal.groupBy("anchor").count().where(F.col("count") > index_rows)
                   .select("anchor", F.lit(True).alias("wide")), "wide-anchors")
    first = F.struct("doc_id", "text_key", "start").eqNullSafe(F.col("first"))
    own = ["anchor", "doc_id", "text_key", "start", "count"]
    compared = mixed.join(equal.join(wide, "anchor", "left"), ["anchor", "whole"]).select(
        *own, (F.col("n") > 1).alias("settled"), first.alias("searched"), F.coalesce("wide", F.lit(False)).alias("wide"))
    return found.where("not mixed").select(*own, F.lit(True), F.lit(False), F.lit(False)).union(compared).toDF(
        *own, "settled", "searched", "wide")


def _with_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with rows about them; NULL doc_ids match each other."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    return docs.join(found, docs.doc_id.eqNullSafe(F.col("found_id")) & (docs.text_key == F.col("found_key")),
                     how).drop("found_id", "found_key")


def _pieces(found: DataFrame, length: int) -> DataFrame:
    """The bytes of the searched rows of every document whose anchors are not wide."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            texts = split_texts(data, offsets)
            out = [(r["anchor"], doc_id, key, r["start"], texts[i][r["start"]:r["start"] + r["count"] + length - 1])
                   for i, (doc_id, key, own) in enumerate(zip(*(rows.column(c).to_pylist()
                                                                for c in ("doc_id", "text_key", "searched"))))
                   for r in own if not r["wide"]]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])],
                    ["anchor", "doc_id", "text_key", "start", "piece"])

    return found.where(F.size("searched") > 0).select("doc_id", "text_key", "text", "searched").mapInArrow(
        scan, "anchor long, doc_id long, text_key long, start long, piece binary")


def _indexed(pieces: list[tuple], length: int) -> list[tuple]:
    """``(doc_id, text_key, start, end)`` of the runs of strings in some pieces that are repeated."""
    merged: list[list] = []
    for _, doc_id, key, start, piece in sorted(pieces, key=lambda p: (p[1] is None, p[1] or 0, p[2], p[3], len(p[4]))):
        # Pieces of one text that overlap are one place; the index must not match it with itself.
        if merged and merged[-1][:2] == [doc_id, key] and start <= merged[-1][2] + len(merged[-1][3]):
            merged[-1][3] += piece[merged[-1][2] + len(merged[-1][3]) - start:]
        else:
            merged.append([doc_id, key, start, piece])
    longest, offsets = longest_matches([np.frombuffer(m[3], np.uint8) for m in merged])
    hit = np.concatenate(([False], longest >= length, [False]))
    begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
    part = np.searchsorted(offsets, begins, "right") - 1
    return [(*merged[i][:2], merged[i][2] + a - offsets[i], merged[i][2] + b - offsets[i] + length - 1)
            for i, a, b in zip(part, begins, ends)]


def repeated_in_index(pieces: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_key, start, end)`` of repeated bytes among pieces gathered by anchor."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_BYTES and row[0] != held[-1][0]:
                    yield from spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        yield from spans(held)

    def spans(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if found := _indexed(held, length) if held else []:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["doc_id", "text_key", "start", "end"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        scan, "doc_id long, text_key long, start long, end long")


def repeated_by_hash(found: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_key, start, end)`` of repeated strings among the searched rows of wide anchors."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            out = []
            for doc_id, key, own, at in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text_key", "searched")), offsets):
                for r in own:
                    if r["wide"]:
                        n, begin = r["count"], at + r["start"]
                        part = GEAR[data[begin:begin + n + length - 1]]
                        total = np.concatenate(([np.uint64(0)], np.cumsum(part * POWERS[:len(part)], dtype=np.uint64)))
                        string = ((total[length:] - total[:n]) * INVERSES[:n]).view(np.int64)
                        out.append((pa.repeat(pa.scalar(r["anchor"], pa.int64()), n), pa.array(string),
                                    pa.repeat(pa.scalar(doc_id, pa.int64()), n), pa.repeat(pa.scalar(key, pa.int64()), n),
                                    pa.array(np.arange(n) + r["start"])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*out)],
                                                 ["anchor", "string", "doc_id", "text_key", "start"])

    strings = found.where(F.exists("searched", lambda r: r["wide"])).select("doc_id", "text_key", "text", "searched") \
        .mapInArrow(scan, "anchor long, string long, doc_id long, text_key long, start long") \
        .select(F.struct("anchor", "string").alias("string"), "doc_id", "text_key", "start",
                F.xxhash64("text_key", "start").alias("place"))
    repeated = strings.groupBy("string").count().where("count > 1")
    return join_per_key(strings, repeated, "string", "place").select(
        "doc_id", "text_key", "start", (F.col("start") + length).alias("end"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200, index_rows: int = INDEX_ROWS) -> DataFrame:
    """Every row of ``docs(doc_id, text, ...)`` without its repeated strings.

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also starts anywhere else,
    in the same text or another; no string crosses texts, and all are judged on the input.
    Returns ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the SHA-256 of
    the bytes kept. ``index_rows`` bounds one task's index, not the result.
    NULL texts are empty. Rows that repeat both doc_id and text are documents of their own,
    each of which repeats the other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = _repeated_anchors(spark, anchor_rows(keyed, length))
    lists = _classified(spark, rows, index_rows).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.when(F.col("settled"), F.struct("start", (F.col("start") + F.col("count") + (length - 1)).alias("end"))))
        .alias("settled"),
        F.collect_set(F.when(F.col("searched"), F.struct("anchor", "start", "count", "wide"))).alias("searched"))
    texts = keyed.dropDuplicates(["doc_id", "text_key"])
    keys = rows.select("doc_id", "text_key").distinct()
    if keys.count() <= BROADCAST_KEYS:  # spares most texts the shuffle
        texts = _with_documents(texts, F.broadcast(keys), "left_semi")
    found = stored(spark, _with_documents(texts, lists, "inner"), "repeated-texts")
    ranges = repeated_in_index(_pieces(found, length), length).union(repeated_by_hash(found, length)).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "end")).alias("indexed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches):
            out = []
            for text, a, b in zip(split_texts(data, offsets), part.column("settled").to_pylist(),
                                  part.column("indexed").to_pylist()):
                kept, at, spans = [], 0, 0
                for r in sorted([*a, *(b or ())], key=lambda r: r["start"]):
                    if r["start"] > at or not spans:
                        kept.append(text[at:r["start"]])
                        spans += 1
                    at = max(at, r["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), *(pa.array(c) for c in zip(*out))],
                ["doc_id", "text_key", "n_removed", "n_spans", "kept"])

    removed = _with_documents(found.select("doc_id", "text_key", "text", "settled"), ranges, "left").mapInArrow(
        cut, "doc_id long, text_key long, n_removed long, n_spans long, kept string")
    every = keyed.select("doc_id", "text_key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("own"))
    return _with_documents(every, removed, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept", "own").alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Strings of 200 bytes repeated anywhere in the documents, and what is left without them."""
    return remove_repeats(spark, read_table(spark, folder, "documents"))
