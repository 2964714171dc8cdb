"""Quality rules: how far a text's characters and common words are from its language's usual ones.

Each language has a reference: the shares of character classes and of common words over all
documents of that language. A document is compared with the references by Jensen-Shannon
distance (base 2: 0 equal, 1 disjoint). It fails where its characters are far even from the
nearest one, or where its words are nearer to a text without any common word than to every
language. Short texts have too few characters or words for a stable histogram, so each
comparison has a minimum length below which it does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, split_texts, sums, text_slices

#: Frequent function words of the languages covered; every other word counts as "other".
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an "
          "they which one you were all we when there can",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se il sont avec son ce "
          "sa aux ou elle",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus "
          "er hat dass sie nach wird bei",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si "
          "sin sobre",
}
VOCABULARY = {w.encode(): i for i, w in enumerate(
    dict.fromkeys(w for words in COMMON_WORDS.values() for w in words.split()))}
#: Lower-case, upper-case, digit, white space, sentence mark, symbol, control; from 0x80 on letters.
CHAR_CLASSES = 8
#: Shares of a text without any common word, in the order of VOCABULARY and "other".
NO_COMMON_WORDS = np.eye(len(VOCABULARY) + 1)[-1:]
SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    table = np.full(256, 5, np.int8)
    table[:32] = 6
    table[ord("a"):ord("z") + 1] = 0
    table[ord("A"):ord("Z") + 1] = 1
    table[ord("0"):ord("9") + 1] = 2
    table[list(b" \t\n\v\f\r")] = 3
    table[list(b".,;:!?'\"()-")] = 4
    table[0x80:] = 7
    return table


CLASS_OF = _classes()


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; distances are between 0 and 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    #: Farthest a text's characters may be from every reference, and the length from which that counts.
    max_char_distance: float = 0.30
    min_chars: int = 200
    #: Words from which the comparison of common words counts.
    min_common_words: int = 100


def _measures(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """Counts of each text of a slice, and its histograms of character classes and common words."""
    rows = len(offsets) - 1
    texts = split_texts(data, offsets)
    words = [t.split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    starts = (data & 0xC0) != 0x80
    kind = CLASS_OF[data]
    in_text = np.repeat(np.arange(rows), np.diff(offsets))
    chars = np.bincount(in_text[starts] * CHAR_CLASSES + kind[starts],
                        minlength=rows * CHAR_CLASSES).reshape(rows, CHAR_CLASSES)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    codes: dict[bytes, int] = {}
    common = np.zeros((rows, len(VOCABULARY) + 1), np.int64)
    repeated = np.zeros(rows, np.int64)
    twice = np.zeros(rows, np.int64)
    for i, own in enumerate(words):
        ids = np.array([codes.setdefault(w, len(codes)) for w in own], np.int64)
        repeated[i] = _repeated_words(ids, window)
        lines = [x for x in texts[i].split(b"\n") if x and not x.isspace()]
        twice[i] = len(lines) - len(set(lines))
        words[i] = ids
    known = np.full(len(codes) + 1, len(VOCABULARY), np.int64)
    for word, code in codes.items():
        known[code] = VOCABULARY.get(word.strip(b".,;:!?'\"()").lower(), len(VOCABULARY))
    for i, ids in enumerate(words):
        common[i] = np.bincount(known[ids], minlength=common.shape[1])
    return ({"n_words": n_words, "word_chars": chars.sum(1) - chars[:, 3], "n_symbols": sums(symbol[data], offsets),
             "n_dup_lines": twice, "n_repeat_words": repeated}, chars, common)


def _repeated_words(ids: np.ndarray, window: int) -> int:
    """Words inside windows that occur at least twice among the windows of ``ids``."""
    count = len(ids) - window + 1
    if count < 2:
        return 0
    # Renaming pairs of equal stretches doubles the length compared, without hash collisions.
    names, length = ids, 1
    while length < window:
        step = min(length, window - length)
        pairs = names[:len(ids) - length - step + 1] * (len(ids) + int(names.max()) + 1) + names[step:]
        if length + step == window:
            ordered = np.sort(pairs)
            again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if not len(again):
                return 0
            at = np.minimum(np.searchsorted(again, pairs), len(again) - 1)
            hit = np.flatnonzero(again[at] == pairs)
            break
        names = np.unique(pairs, return_inverse=True)[1]
        length += step
    edge = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edge, hit, 1)
    np.add.at(edge, hit + window, -1)
    return int((np.cumsum(edge) > 0).sum())


def _distances(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The least Jensen-Shannon distance of each row of counts to any of the references."""
    own = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    least = np.ones(len(own))
    for reference in references:
        middle = (own + reference) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = np.where(own > 0, own * np.log2(own / middle), 0) \
                + np.where(reference > 0, reference * np.log2(reference / middle), 0)
        least = np.minimum(least, np.sqrt(np.maximum(parts.sum(1) / 2, 0)))
    return least


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of character classes and of common words for each ``lang``, over all its documents.

    Every document counts alike, however long. Documents without a language or a word are
    left out. The result has one small entry for each language.
    """
    size = CHAR_CLASSES + len(VOCABULARY) + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for rows, data, offsets in text_slices(batches):
            starts = (data & 0xC0) != 0x80
            in_text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            chars = np.bincount(in_text[starts] * CHAR_CLASSES + CLASS_OF[data[starts]],
                                minlength=(len(offsets) - 1) * CHAR_CLASSES).reshape(-1, CHAR_CLASSES)
            for lang, text, shares in zip(rows.column(1).to_pylist(), split_texts(data, offsets), chars):
                words = text.lower().split()
                if not words:
                    continue
                ids = [VOCABULARY.get(w.strip(b".,;:!?'\"()"), len(VOCABULARY)) for w in words]
                common = np.bincount(ids, minlength=len(VOCABULARY) + 1)
                at = total.setdefault(lang, np.zeros(size + 1))
                at += np.concatenate((shares / shares.sum(), common / len(ids), [1]))
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total)), pa.array([x.tolist() for x in total.values()])], ["lang", "parts"])

    parts = docs.where("lang is not null").select("text", "lang").mapInArrow(scan, "lang string, parts array<double>")
    summed = parts.select("lang", F.posexplode("parts")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    out: dict[str, np.ndarray] = {}
    for lang, pos, value in summed.collect():
        out.setdefault(lang, np.zeros(size + 1))[pos] = value
    return {k: ((v[:CHAR_CLASSES] / v[-1]).tolist(), (v[CHAR_CLASSES:-1] / v[-1]).tolist())
            for k, v in sorted(out.items())}


class _Judge:
    """Measures and verdicts of the texts of a slice."""

    def __init__(self, references: dict[str, tuple[list[float], list[float]]], rules: QualityRules) -> None:
        self.chars = np.array([c for c, _ in references.values()])
        self.words = np.array([w for lang, (_, w) in references.items() if lang in COMMON_WORDS])
        self.rules = rules

    def __call__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        rules = self.rules
        found, chars, common = _measures(data, offsets, rules.window_words)
        n = found["n_words"]
        failed = (n < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeat_percent * n)
        far = np.zeros((2, len(n)))
        wordless = np.zeros(len(n), bool)
        if len(self.chars):
            far[0] = _distances(chars, self.chars)
        if len(self.words):
            far[1] = _distances(common, self.words)
            wordless = far[1] > _distances(common, NO_COMMON_WORDS)
            if "lang" in rows.schema.names:  # other languages have no common words to miss
                wordless &= [x is None or x in COMMON_WORDS for x in rows.column("lang").to_pylist()]
        odd = ((far[0] > rules.max_char_distance) & (chars.sum(1) >= rules.min_chars)
               | wordless & (n >= rules.min_common_words))
        return found | {"base_failed": failed, "kept": ~failed & ~odd, "char_distance": far[0],
                        "word_distance": far[1]}


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, char_distance double, word_distance double")


def quality_verdicts(docs: DataFrame, references: dict[str, tuple[list[float], list[float]]],
                     rules: QualityRules = QualityRules()) -> DataFrame:
    """One row of measures and a verdict for every row of ``docs(doc_id, text, ...)``.

    Words are separated by ASCII white space. ``word_chars`` are the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in eight-word windows found at least twice.
    ``base_failed`` marks very short and very repetitive texts; ``kept`` also needs histograms
    like those of some language. Common words are not asked of texts whose ``lang``, if there is
    such a column, is none of ``COMMON_WORDS``. NULL and blank texts have no words and fail.
    Repeated rows give repeated results. Without references (no document names a language) only
    the base rules count.
    """
    judge = _Judge(references, rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            found = judge(rows, data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0).cast(pa.int64()), *map(pa.array, found.values())],
                                             ["doc_id", *found])

    own = [c for c in ("doc_id", "text", "lang") if c in docs.columns]
    return docs.select(own).mapInArrow(scan, "doc_id long, " + MEASURES)


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs(text, lang, ...)`` that the rules accept, with all their columns."""
    judge = _Judge(language_references(docs), rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            yield rows.filter(pa.array(judge(rows, data, offsets)["kept"]))

    return docs.mapInArrow(scan, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, against references over all documents."""
    docs = read_table(spark, folder, "documents")
    return quality_verdicts(docs, language_references(docs))
