"""Alignment of the tokens that two tokenizers cut the same texts into.

Each text's tokens are placed by the bytes they cover, and two as-of merges, keyed by document, find
for every token's start the other side's token that covers it. Together these are all pairs of tokens
that share a byte. Where tokens of both sides end at once, a group of matching tokens ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landlens.llm.byte_pairs import PATTERN
from landlens.llm.texts import BROADCAST_IDS, read_table, split_texts, stored, text_slices

#: How byte-level tokenizers split text before they merge bytes.
SPLIT = regex.compile(PATTERN)
#: White space other than spaces and line breaks, in UTF-8.
OTHER_SPACE = rb"(?:[\t\v\f\r]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80)"
#: Neither tokenizer has a token that goes on from other characters to a space or line break, so what
#: lies between such places is encoded alone, and remembered.
WORD = re.compile(rb"[ \n]+(?:[^ \n\t\v\f\r\xc2\xe1-\xe3]+|" + OTHER_SPACE + rb"[ \n]+|[^ \n])*")
#: Bytes of the words whose ids a Python worker remembers (about 40 times as much memory).
KEPT_BYTES = 4 << 20
#: The first side's id stands above this bit in a pair of ids.
SIDE_BITS = 32
PARTS = (b",", b"|", b";")


class _Side:
    """Bytes and texts of one tokenizer's ids."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        #: Each id in decimal with what follows it: another of its group and side, the other side, or a group.
        self.names = np.array([b"%d%b" % (i, p) for i in range(len(tokens)) for p in PARTS], object)


class _Tokenizers:
    """Both tokenizers, with the ids of the words they have met."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        size = self.first.get_vocab_size()
        code = _byte_letters()
        self.letters = {b: c for c, b in code.items()}
        names = [self.first.id_to_token(i) or "" for i in range(size)]
        a = [bytes(map(code.__getitem__, n)) if all(c in code for c in n) else n.encode() for n in names]
        b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.a, self.b = _Side(a), _Side(b)
        self.front = len(self.second.encode("\n"))
        self.known: tuple[dict[bytes, bytes], dict[bytes, bytes]] = {}, {}
        self.strange: set[bytes] = set()
        self.size = 0

    def _learn(self, words: list[bytes]) -> None:
        """Find both sides' ids of each word; the word is strange if they don't spell it."""
        texts = [w.decode("utf-8", "replace") for w in words]
        # The second one puts a space in front of all, which a line break keeps apart from the word.
        second = self.second.encode(["\n" + t for t in texts], num_threads=1)
        model, (known_a, known_b) = self.first.model, self.known
        for word, text, b in zip(words, texts, second):
            parts = [word] if text[0] == " " and text[1:].isalpha() else [x.encode() for x in SPLIT.findall(text)]
            a = [t.id for part in parts for t in model.tokenize(part.decode("latin-1").translate(self.letters))]
            b = b[self.front:]
            known_a[word], known_b[word] = array("i", a).tobytes(), array("i", b).tobytes()
            if b"".join([self.a.tokens[i] for i in a]) != word or b"".join([self.b.tokens[i] for i in b]) != word:
                self.strange.add(word)

    def encode(self, texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and each text by both tokenizers; none if it is empty or not spelled alike."""
        split = [WORD.findall(b" " + t) if t else [] for t in texts]
        known_a, known_b = self.known
        new = {w for words in split for w in words if w not in known_a}
        self.size += sum(map(len, new))
        if self.size > KEPT_BYTES:
            new = {w for words in split for w in words}
            self.size = sum(map(len, new))
            for memory in (known_a, known_b, self.strange):
                memory.clear()
        self._learn(sorted(new))
        return [(b"", b"") if self.strange and not self.strange.isdisjoint(words) else
                (b"".join(map(known_a.__getitem__, words)), b"".join(map(known_b.__getitem__, words))) for words in split]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level tokenizers write for each byte: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(other)}}


@cache
def _tokenizers(byte_level: str, pieces: str) -> _Tokenizers:
    return _Tokenizers(byte_level, pieces)


def _tokens(coded: list[bytes], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token: its document, its first byte among those of all documents, and its id."""
    ids = np.frombuffer(b"".join(coded), np.int32)
    doc = np.repeat(np.arange(len(coded)), [len(c) // 4 for c in coded])
    ends = np.cumsum(lengths[ids])
    return pd.DataFrame({"start": ends - lengths[ids], "doc": doc, "id": ids, "nth": np.arange(len(ids))})


def _aligned(coder: _Tokenizers, texts: list[bytes]) -> tuple:
    coded = coder.encode(texts)
    a, b = _tokens([x for x, _ in coded], coder.a.lengths), _tokens([y for _, y in coded], coder.b.lengths)
    covers = b.rename(columns={"id": "other", "nth": "at"}).assign(other_start=b["start"])
    over_a = pd.merge_asof(a, covers, on="start", by="doc")
    over_b = pd.merge_asof(b, a.rename(columns={"id": "other", "nth": "at"}).assign(other_start=a["start"]), on="start", by="doc")
    # Tokens that start together begin a group; they are found from both sides and count once.
    opens_a, opens_b = ((x["start"] == x["other_start"]).to_numpy() for x in (over_a, over_b))
    group_a, group_b = np.cumsum(opens_a), np.cumsum(opens_b)
    later = over_b[~opens_b]
    pairs = np.concatenate((over_a["id"].to_numpy(np.int64) << SIDE_BITS | over_a["other"].to_numpy(np.int64),
                            later["other"].to_numpy(np.int64) << SIDE_BITS | later["id"].to_numpy(np.int64)))
    docs = np.concatenate((a["doc"].to_numpy(), later["doc"].to_numpy()))
    n = len(texts)
    count = lambda doc: np.bincount(doc, minlength=n)
    return (count(a["doc"]), count(b["doc"]), count(a["doc"][opens_a]), count(docs),
            _written(coder, a, b, group_a, group_b, n), _distinct(docs, pairs, n))


def _written(coder: _Tokenizers, a: pd.DataFrame, b: pd.DataFrame, group_a: np.ndarray, group_b: np.ndarray,
             n: int) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    groups = int(group_a[-1]) if len(group_a) else 0
    before_b = np.concatenate(([0], np.cumsum(np.bincount(group_b, minlength=groups + 1))))
    before_a = np.cumsum(np.bincount(group_a, minlength=groups + 1))
    last_a = np.append(np.diff(group_a) > 0, True)[:len(a)]
    last_b = np.append(np.diff(group_b) > 0, True)[:len(b)]
    names = np.empty(len(a) + len(b), object)
    names[np.arange(len(a)) + before_b[group_a]] = coder.a.names[a["id"].to_numpy() * 3 + last_a]
    names[np.arange(len(b)) + before_a[group_b]] = coder.b.names[b["id"].to_numpy() * 3 + 2 * last_b]
    names, ends = names.tolist(), np.cumsum(np.bincount(a["doc"], minlength=n) + np.bincount(b["doc"], minlength=n)).tolist()
    return [b"".join(names[i:j])[:-1] for i, j in zip((0, *ends), ends)]


def _distinct(docs: np.ndarray, pairs: np.ndarray, n: int) -> pa.ListArray:
    """Each document's different pairs of ids, with how often it links them."""
    values, codes = np.unique(pairs, return_inverse=True)
    found, times = np.unique(docs * max(len(values), 1) + codes, return_counts=True)
    offsets = np.searchsorted(found, np.arange(n + 1) * max(len(values), 1))
    links = pa.StructArray.from_arrays([pa.array(values[found % max(len(values), 1)]), pa.array(times, pa.int64())], ["pair", "times"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens of both tokenizers in every row of ``docs(doc_id, text, ...)``, matched by their bytes.

    ``byte_level`` is the file of a byte-level BPE tokenizer, ``pieces`` that of a SentencePiece
    model; both encode a space and the text. ``groups`` lists the ids in the smallest stretches that
    both cut alike, as ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts the pairs of tokens that share a
    byte, and ``links`` has the different pairs of ids among them. Texts that are NULL or empty, or
    that the ids don't spell byte by byte, have no tokens. Repeated rows repeat.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizers(byte_level, pieces)
        for rows, data, offsets in text_slices(batches):
            *counts, groups, links = _aligned(coder, split_texts(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int64()), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(groups, pa.binary()).cast(pa.string()), links],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
              "links array<struct<pair: long, times: long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, docs, best)``: in how many texts each pair of ids is linked, and whether none of the
    first id's other pairs is in more."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", SIDE_BITS)))
    return counts.select("pair", "docs", (F.col("docs") == most).alias("best"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its pairs of tokens are in all of them."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                         os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(spark, found.withColumn("groups_sha256", digest).drop("groups")
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(spark, pair_counts(aligned), "pair-counts")
    if counts.count() <= BROADCAST_IDS:
        counts = F.broadcast(counts)
    sums = aligned.select("row", F.inline("links")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")
