"""Byte-level BPE encoding and decoding as a reduction over a tree of text pieces.

A text is halved until its pieces are short, and each piece is encoded alone. Two neighbours are
joined by encoding a window around their border again. The window grows until nothing outside it
can change, so a joined encoding is that of the whole text, and a text without any space costs
little more than prose. Decoding joins the bytes of the halves.

A token sequence is the encoding of its bytes if every two neighbours within a word are: no merge
across them comes before those that made them. That is what a window's ends are checked for.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, split_texts, text_slices

#: How the ranks' tokenizer splits text into words, which are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))))
#: Bytes, or ids, of the pieces at the tree's leaves.
LEAF = 4096
ID = np.dtype("<u4")
#: What is known of a place in a text: words always part there, or one word always goes on there.
PARTS, GOES_ON = "parts", "goes on"


def _place(data: bytes, first: int, end: int, at: int) -> str | None:
    """What ``data[first:end]`` has at ``at``, whatever stands farther away; None if that is open."""
    if at in (first, end):
        return PARTS
    if data[at] & 0xC0 == 0x80:
        return None
    before = data[max(first, at - 15):at].decode("utf-8", "ignore")[-3:]
    after = data[at:min(end, at + 8)].decode("utf-8", "ignore")[:2]
    a, b = before[-1:], after[:1]
    if b in SPACES:
        if not a.isspace():
            return PARTS
        return GOES_ON if a in SPACES and len(after) == 2 and after[1] in SPACES else None
    if b.isalpha():  # letters just behind an apostrophe may be a word of their own
        return GOES_ON if len(before) == 3 and before.isalpha() else None
    if b.isdigit() and b.isascii():
        return GOES_ON if a.isdigit() and a.isascii() else None
    marks = not (a.isalnum() or a.isspace() or b.isalnum() or b.isspace() or b == "'")
    return GOES_ON if marks else None


class BytePairCoder:
    """Encodes and decodes texts by the ranks in a file of base64 tokens."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def _whole(self, data: bytes) -> np.ndarray:
        return np.array(self.plain.encode_ordinary(data.decode("utf-8", "replace")), ID)

    def encode(self, data: bytes, leaf: int = LEAF) -> np.ndarray:
        """Ids of a text in UTF-8. ``leaf`` changes the work, not the result."""
        return self._encode(data, 0, len(data), max(leaf, 8))

    def _encode(self, data: bytes, first: int, end: int, leaf: int) -> np.ndarray:
        if end - first <= leaf:
            return self._whole(data[first:end])
        middle = (first + end) // 2
        while data[middle] & 0xC0 == 0x80:
            middle -= 1
        return self._joined(data, first, middle, end, self._encode(data, first, middle, leaf),
                            self._encode(data, middle, end, leaf))

    def _joined(self, data: bytes, first: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of ``data[first:end]`` from those of its parts on both sides of ``middle``."""
        i, start, more_left = len(left), middle, 1
        j, stop, more_right = 0, middle, 1
        while True:
            wanted = i - more_left
            while more_left and i and (i > wanted or not _place(data, first, end, start)):
                i -= 1
                start -= len(self.tokens[left[i]])
            wanted = j + more_right
            while more_right and j < len(right) and (j < wanted or not _place(data, first, end, stop)):
                stop += len(self.tokens[right[j]])
                j += 1
            window = self._whole(data[start:stop])
            # The side that may still change grows, twice as far each time.
            more_left = 0 if self._apart(data, first, end, start, left[i - 1:i], window[:1]) else 2 * (more_left or 1)
            more_right = 0 if self._apart(data, first, end, stop, window[-1:], right[j:j + 1]) else 2 * (more_right or 1)
            if not more_left and not more_right:
                return np.concatenate((left[:i], window, right[j:]))

    def _apart(self, data: bytes, first: int, end: int, at: int, before: np.ndarray, after: np.ndarray) -> bool:
        """Whether the ids on both sides of a place stay as they are."""
        if _place(data, first, end, at) == PARTS:
            return True
        pair = [int(before[0]), int(after[0])]
        return self.plain._encode_single_piece(self.tokens[pair[0]] + self.tokens[pair[1]]) == pair

    def decode(self, ids: np.ndarray, leaf: int = LEAF) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= leaf:
            return b"".join([self.tokens[i] for i in ids.tolist()])
        return self.decode(ids[:len(ids) // 2], leaf) + self.decode(ids[len(ids) // 2:], leaf)


@cache
def _coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text, ...)``: ids as unsigned 32-bit integers,
    little-endian.

    NULL texts are empty and have no ids. Texts that spell a special token are ordinary text, and
    invalid UTF-8 is read as U+FFFD. Repeated rows repeat. Executors read the file ``ranks``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for rows, data, offsets in text_slices(batches):
            ids = [coder.encode(t).tobytes() for t in split_texts(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column(0).cast(pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, ids binary")


def decode_ids(coded: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: every row of :func:`encode_texts` with the bytes of its text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for rows, data, offsets in text_slices(batches, "ids"):
            texts = [coder.decode(np.frombuffer(ids, ID)) for ids in split_texts(data, offsets)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return coded.select("doc_id", "ids").mapInArrow(scan, "doc_id long, ids binary, decoded binary")


def byte_pair_ranks() -> str:
    """The byte-level BPE ranks among the files that TOKENIZER_DIR holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    ranks = byte_pair_ranks()
    coded = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
