"""Tokenizer operators against the tokenizers themselves, on invented texts of awkward pieces."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landlens.llm import byte_pairs, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["a", "b", " ", "  ", "\n", "'s", "'re", "'", "é", "中", "12", "²", "!", "...", "the", "ing", "\t", "\r", "\xa0",
         "　", "́", "x" * 9, "😀", "I'll", "<s>", "<|endoftext|>", "▁", "\0", "ﬁ", " hello", " world"]


def odd_texts(n: int, seed: int, longest: int = 60) -> list[str]:
    own = random.Random(seed)
    found = []
    for _ in range(n):
        parts = own.sample(PARTS, own.randrange(1, 8))
        found.append("".join(own.choices(parts, k=own.randrange(longest))))
    return found


def test_joined_halves_encode_like_whole_texts():
    coder = byte_pairs.BytePairCoder(byte_pairs.byte_pair_ranks())
    for i, text in enumerate(odd_texts(5000, 1)):
        ids = coder.encode(text.encode(), leaf=(8, 16, 40)[i % 3])
        assert ids.tolist() == coder.plain.encode_ordinary(text), text
        assert coder.decode(ids, leaf=3) == text.encode()


@pytest.mark.parametrize("part", ["a", "ab", "中", "=-", " ", "7", "'", "qwrtz", "a "])
def test_long_texts_without_breaks(part):
    coder = byte_pairs.BytePairCoder(byte_pairs.byte_pair_ranks())
    text = part * 30_001
    assert coder.encode(text.encode()).tolist() == coder.plain.encode_ordinary(text)


def test_encoding_is_a_round_trip(spark):
    texts = [None, "", *odd_texts(200, 2), "river stone " * 90_000, "same", "same"]
    rows = [(i if i else None, t, b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    ranks = byte_pairs.byte_pair_ranks()
    coder = byte_pairs.BytePairCoder(ranks)
    found = {r["doc_id"]: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        assert bytes(found[doc_id]["decoded"]) == (text or "").encode()
        assert np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == coder.plain.encode_ordinary(text or "")
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0


class Sides:
    """Both tokenizers, with the bytes of each id worked out anew."""

    def __init__(self) -> None:
        self.a, self.b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
        self.a.encode_special_tokens = True
        self.plain = byte_pairs.BytePairCoder(byte_pairs.byte_pair_ranks()).plain  # the same ids

    def tokens(self, text: str) -> tuple[list[int], list[bytes], list[int], list[bytes]]:
        a, b = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text)
        covered = [self.plain.decode_single_token_bytes(i) for i in a.ids]
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, self.b.id_to_piece(i)) for i in b)]
        return a.ids, covered, b, pieces


def brute_alignment(sides: Sides, text: str | None) -> tuple:
    """(n_a, n_b, n_groups, n_links, groups, all linked pairs) by comparing every two tokens."""
    if not text:
        return 0, 0, 0, 0, "", []
    a, bytes_a, b, bytes_b = sides.tokens(text)
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return 0, 0, 0, 0, "", []
    ends_a, ends_b = (np.cumsum([len(x) for x in t]).tolist() for t in (bytes_a, bytes_b))
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((a, ends_a), (b, ends_b))))
        start = end
    links = [(i, j) for i, p, q in zip(a, [0, *ends_a], ends_a) for j, r, s in zip(b, [0, *ends_b], ends_b) if p < s and r < q]
    return len(a), len(b), len(groups), len(links), ";".join(groups), links


def test_alignment_by_brute_force(spark):
    sides = Sides()
    texts = [None, "", " ", "plain words here", "plain words here", *odd_texts(300, 3, 25)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    expected = [brute_alignment(sides, t) for t in texts]
    aligned = token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES)
    found = sorted(aligned.collect(), key=lambda r: r["doc_id"])
    assert [tuple(r)[1:6] for r in found] == [e[:5] for e in expected]
    for r, e in zip(found, expected):
        pairs = [i << token_alignment.SIDE_BITS | j for i, j in e[5]]
        assert {p["pair"]: p["times"] for p in r["links"]} == {p: pairs.count(p) for p in pairs}
    docs_with = {}
    for *_, links in expected:
        for pair in set(links):
            docs_with[pair] = docs_with.get(pair, 0) + 1
    most = {}
    for (i, _), n in docs_with.items():
        most[i] = max(n, most.get(i, 0))
    counts = {(r["pair"] >> 32, r["pair"] & 0xFFFFFFFF): (r["docs"], r["best"])
              for r in token_alignment.pair_counts(aligned).collect()}
    assert counts == {pair: (n, n == most[pair[0]]) for pair, n in docs_with.items()}
    assert token_alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


@pytest.mark.parametrize("broadcast_rows", [token_alignment.BROADCAST_IDS, 0])
def test_pair_statistics_of_documents(spark, tmp_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(token_alignment, "BROADCAST_IDS", broadcast_rows)
    sides, texts = Sides(), [None, "river stone", "river maps", "rivers", "", "a▁b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    expected = [brute_alignment(sides, t) for t in texts]
    docs_with = lambda pair: sum(pair in e[5] for e in expected)
    for r in token_alignment.document_alignment(spark, tmp_dir).collect():
        *counts, groups, links = expected[r["doc_id"]]
        best = sum(docs_with(p) == max(docs_with(q) for e in expected for q in e[5] if q[0] == p[0]) for p in links)
        assert tuple(r)[1:] == (*counts, best, sum(map(docs_with, links)),
                                hashlib.sha256(groups.encode()).hexdigest() if links else "")
