"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF shares of hashed character n-grams. The model is trained online by
follow-the-regularised-leader with L1 and L2 penalties, which leaves most weights at zero, and
its probabilities are calibrated by a temperature on rows held back from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, sums, text_slices

#: Hashed n-grams of one to three characters fall into this many buckets.
BUCKETS, LONGEST = 1 << 15, 3
#: Shares are small; this brings them to the size of common features.
SCALE = 50.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, and 0 for all that are not letters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a slice, the texts' offsets among them, and their letter counts."""
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letters = sums(chars > 0, ends)
    # White space and marks count once between words.
    first = np.zeros(len(chars) + 1, bool)
    first[ends] = True
    kept = (chars > 0) | np.concatenate(([True], chars[:-1] > 0))[:len(chars)] | first[:-1]
    ends = np.concatenate(([0], np.cumsum(kept)))[ends]
    chars = chars[kept].astype(np.uint32)
    place = np.arange(len(chars)) - np.repeat(ends[:-1], np.diff(ends))
    parts, h = [], np.zeros(len(chars), np.uint32)
    for n in range(LONGEST):
        moved = np.where(place >= n, np.roll(chars, n), 0).astype(np.uint32)  # nothing stands before a text
        h = h * np.uint32(0x01000193) + (moved + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        mixed = h ^ (h >> np.uint32(15))
        parts.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(17))
    return np.stack(parts, 1).ravel().astype(np.int32), ends * LONGEST, letters


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each n-gram bucket and language, with the buckets' inverse document frequency."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores = (scores + self.bias) / self.temperature
        grown = np.exp(scores - scores.max(1, keepdims=True))
        return grown / grown.sum(1, keepdims=True)


def document_frequency(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each bucket occurs, and the number of texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS, bool)
        for _, data, offsets in text_slices(batches):
            grams, ends, _ = _grams(data, offsets)
            for a, b in zip(ends[:-1], ends[1:]):
                seen[:] = False
                seen[grams[a:b]] = True
                total[:-1] += seen
            total[-1] += len(ends) - 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS + 1, np.int64)
    counts = docs.select("text").mapInArrow(scan, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counts.collect():
        out[bucket] = n
    return out[:-1], int(out[-1])


def _training_rows(docs: DataFrame, idf: np.ndarray, most: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Features of at most ``most`` different labelled texts, those with the smallest hashes."""
    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = {h: i for i, h in reversed([*enumerate(batch.column(2).to_pylist())]) if h not in seen}
            seen.update(new)
            yield batch.take(pa.array(sorted(new.values()), pa.int64()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(first_copies(batches)):
            grams, ends, _ = _grams(data, offsets)
            at, values = [], []
            for a, b in zip(ends[:-1], ends[1:]):
                found, count = np.unique(grams[a:b], return_counts=True)
                parts = count * idf[found]
                at.append(found.astype(np.int32).tobytes())
                values.append((SCALE * parts / max(parts.sum(), 1e-9)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(at), pa.array(values)],
                                             ["lang", "h", "at", "v"])

    hashed = docs.select("text", "lang", F.xxhash64("text", "lang").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    if last is None:
        return []
    rows = hashed.where(F.col("h") <= last).mapInArrow(scan, "lang string, h long, at binary, v binary")
    return [(r["lang"], np.frombuffer(r["at"], np.int32), np.frombuffer(r["v"], np.float32))
            for r in sorted(rows.dropDuplicates(["h"]).collect(), key=lambda r: r["h"])]


def train_language_model(docs: DataFrame, sample_rows: int = 4000, passes: int = 3, rate: float = 0.5,
                         l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Fit a model to ``docs(text, lang, ...)``; rows without text or language are left out.

    Document frequencies cover all rows. The weights are fitted to at most ``sample_rows`` of
    them, equal ones counted once, of which every fifth only sets the temperature. Without any
    row the model knows no language.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts, total = document_frequency(labelled)
    idf = (np.log((1 + total) / (1 + counts)) + 1).astype(np.float32)
    rows = _training_rows(labelled, idf, sample_rows)
    if not rows:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted({r[0] for r in rows})
    code = {x: i for i, x in enumerate(languages)}
    fitted = [r for i, r in enumerate(rows) if i % 5] or rows
    held = rows[::5]
    z, n = (np.zeros((BUCKETS + 1, len(languages))) for _ in range(2))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0,
                        -(own - np.sign(own) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for lang, at, v in fitted:
            at, v = np.append(at, BUCKETS), np.append(v, 1)[:, None]
            w = weights(at)
            score = (w * v).sum(0)
            p = np.exp(score - score.max())
            p /= p.sum()
            p[code[lang]] -= 1
            g = v * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    full = weights(slice(None))
    model = LanguageModel(languages, idf, full[:-1].astype(np.float32), full[-1])
    scores = np.array([(model.weights[at] * v[:, None]).sum(0) for _, at, v in held])
    truth = [code[r[0]] for r in held]

    def loss(temperature: float) -> float:
        p = LanguageModel(languages, idf, model.weights, model.bias, temperature).probabilities(scores)
        return -np.log(np.maximum(p[np.arange(len(truth)), truth], 1e-12)).mean()

    best = min(np.geomspace(0.1, 10, 41), key=lambda t: (round(loss(t), 9), abs(np.log(t))))
    return LanguageModel(languages, idf, model.weights, model.bias, float(best))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text, ...)``.

    ``score`` is the probability of the predicted language. Texts that are NULL or have no
    letter are ``und`` with score 0, as are all texts if the model knows no language. Only
    the text is looked at; repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = np.concatenate((known.weights * known.idf[:, None], known.idf[:, None]), 1).astype(np.float64)
        names = np.array([*known.languages, UNKNOWN], object)
        for rows, data, offsets in text_slices(batches):
            grams, ends, letters = _grams(data, offsets)
            summed = np.stack([sums_of(table[:, k][grams], ends) for k in range(table.shape[1])], 1)
            p = np.zeros((len(letters), 1))
            if known.languages:
                p = known.probabilities(SCALE * summed[:, :-1] / np.maximum(summed[:, -1:], 1e-9))
            letters = letters * bool(known.languages)
            best = np.where(letters > 0, p.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int64()), pa.array(names[best], pa.string()),
                 pa.array(np.where(letters > 0, p.max(1), 0.0))], ["doc_id", "lang_pred", "score"])

    def sums_of(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, own = np.zeros(len(ends) - 1), np.flatnonzero(np.diff(ends))
        if len(own):  # each text is summed alone, so that its neighbours don't even change the rounding
            out[own] = np.add.reduceat(values, ends[own])
        return out

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_language(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
