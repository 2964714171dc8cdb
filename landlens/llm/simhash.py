"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate search.

A fingerprint is cut into eight segments on a ring. If two fingerprints differ in at most
``d`` bits, some segment starts a chain whose first ``l`` segments differ in at most
``l * d / 8`` bits, for every ``l``. For ``d = 3`` the first two segments are then equal, and
at most one of the three after them differs. Fingerprints are therefore matched on the equal
segments and all but one of the others: 32 bits for ``d = 3``, so that random fingerprints
rarely meet. Only those that do are compared in full. Where very many different fingerprints meet,
as those of one template filled in a thousand ways, they are dealt anew by every fourth of their bits,
one of which must be equal if three bits differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.graph import connected_components
from landlens.llm.texts import read_table, split_texts, stored, text_slices, without_documents

SEGMENTS, SEGMENT_BITS = 8, 8
#: Different fingerprints that may meet on a key before it is divided.
CROWD = 4096


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)``: the 64-bit SimHash of each text over word shingles, repeats included.

    Letters A-Z are lower-cased and words are separated by ASCII white space. Texts with
    fewer words than a shingle are one shingle; NULL and blank texts have fingerprint 0.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = [_fingerprint(t, shingle_words) for t in split_texts(data, offsets)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int64()), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, fp long")


def _chain_keys(fp: str, distance: int) -> list:
    """Match keys of a fingerprint: for each start on the ring, its chain without one segment."""
    budgets = [(n * distance) // SEGMENTS for n in range(1, SEGMENTS + 1)]
    equal, loose = budgets.count(0), budgets.count(1)
    keys = []
    for start in range(SEGMENTS):
        turn = start * SEGMENT_BITS
        ring = F.shiftleft(fp, turn).bitwiseOR(F.shiftrightunsigned(fp, 64 - turn)) if turn else F.col(fp)
        for left_out in range(loose):
            kept = [i for i in range(equal + loose) if i != equal + left_out]
            mask = sum(0xFF << (56 - SEGMENT_BITS * i) for i in kept)
            keys.append(F.xxhash64(F.lit(start * loose + left_out), ring.bitwiseAND(F.lit(_signed(mask)))))
    return keys


def _signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _divided(keyed: DataFrame, distance: int, crowd: int) -> DataFrame:
    """``keyed(fp, key)`` with each key that more than ``crowd`` values share divided: of
    ``distance + 1`` disjoint sets of bits, one is equal in values that are near each other."""
    crowded = stored(keyed.sparkSession, keyed.groupBy("key").count().where(F.col("count") > crowd)
                     .select("key", F.lit(True).alias("crowded")), "crowded-keys")
    apart = [F.xxhash64("key", F.lit(j), F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << i for i in range(j, 64, distance + 1))))))
             for j in range(distance + 1)]
    return keyed.join(crowded, "key", "left").select(
        "fp", F.explode(F.when(F.col("crowded"), F.array(*apart)).otherwise(F.array("key"))).alias("key"))


def _spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the values within ``distance`` bits of each other, one fewer than
    the values of each connected group: every value reached looks only at those not yet reached."""
    rest = values.view(np.uint64)  # bits are counted without a sign
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                reached, rest = rest[near], rest[~near]
                front.extend(reached)
                yield np.full(len(reached), at).view(np.int64), reached.view(np.int64)


def near_links(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``distance`` bits.

    ``prints`` holds distinct values. Values that meet on a key are compared where they
    meet, and only enough links to keep them connected leave the task, never all pairs.
    """
    if not 1 <= distance < SEGMENTS:
        raise ValueError(f"the distance must be from 1 to {SEGMENTS - 1} bits")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            now = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns)]
            cut = len(now[0])
            if cut:  # the last key may go on in the next batch
                cut = int(np.argmax(now[0] == now[0][-1]))
            held = [c[cut:] for c in now]
            yield from links([c[:cut] for c in now])
        yield from links(held)

    def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, fp = columns
        if len(key) < 2:
            return
        edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True])))
        found = [x for i in np.flatnonzero(np.diff(edge) > 1)
                 for x in _spanning_links(fp[edge[i]:edge[i + 1]], distance)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])

    keyed = prints.select("fp", F.explode(F.array(*_chain_keys("fp", distance))).alias("key"))
    return (_divided(keyed, distance, crowd).select("key", "fp").repartition("key").sortWithinPartitions("key")
            .mapInArrow(scan, "a long, b long").distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, a document's own included.
    Repeated rows are returned as often as they occur. Rows without doc_id take part, but
    name no component. Extra columns are ignored; an empty table gives an empty result.
    """
    prints = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(near_links(groups.select("fp"), distance)) \
        .join(groups.withColumnRenamed("fp", "node"), "node")
    least = nodes.groupBy("component").agg(F.min("first_id").alias("least_id"))
    moved = nodes.join(least, "component").select(F.col("node").alias("fp"), "least_id")
    labels = groups.join(moved, "fp", "left").select(
        "fp", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(stored(spark, labels, "labels"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                      distance: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of near duplicates.

    Rows without doc_id cannot be told apart by it and are kept.
    """
    groups = near_duplicates(spark, docs, shingle_words, distance)
    return without_documents(spark, docs, groups.where("doc_id <> component_id").select("doc_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))
