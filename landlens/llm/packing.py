"""Packing of tokenised documents into training sequences of related texts.

Documents longer than a window fill windows of their own. What is left of them, and all shorter
documents, are dealt into shards by content: texts that share rare terms tend to meet, however many
shards there are. In each shard a BM25 inverted index finds the unused texts most like a seed text,
and these fill the rest of its window in order of their score. The last text is cut where the window
ends, and its remainder is the next seed. What is left at a shard's end goes into sequences whose
lengths are powers of two, so no padding is needed at all.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from landlens.llm.texts import read_table, split_texts, stored, text_slices
from landlens.session import fresh_path

WINDOW, END_ID = 2048, 1
END = np.array([END_ID], np.uint32).tobytes()
#: Texts of a shard, on average: its index stays small and a search in it cheap.
SHARD_TEXTS = 1000
#: Terms that stand for a text when it is dealt; each one divides the shards that those before left too large.
KEYS = 3
#: Bytes of text whose words are looked up together.
SLICE_BYTES = 8 << 20
#: Distinct words whose ids a Python worker remembers (about 200 bytes each).
WORDS_KEPT = 700_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, frequency binary"
PIECE_SCHEMA = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
                         + [("ids", pa.binary()), ("frequency", pa.binary())])
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _marks() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case forms of all bytes, and which are ASCII letters, end letters of two bytes, and end words."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter, second, mark = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
    letter[97:123] = True
    second[0x80:0xC0] = True
    second[[0x97, 0xB7]] = False  # the signs for times and divided by
    mark[list(b".,!?:;#$%&*")] = True
    return lower, letter, second, mark


LOWER, LETTER, SECOND, MARK = _marks()
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: First byte of the letters from U+00C0 to U+00FF.
LATIN = 0xC3
#: Lower-case words that no normalisation changes and no tokenizer of this kind splits.
WHOLE = re.compile("[a-zß-öø-ÿ]+")


def _byte_characters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes, where they aren't those of Latin-1."""
    hidden = [*range(33), *range(127, 161), 173]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


class _WordIds(dict):
    """Ids of texts by way of their words, for tokenizers that ignore case and white space and
    keep letters apart from marks. Maps each word met to the bytes of its ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer
        self.by_bytes = split is not None and [t for t, _ in split.pre_tokenize_str("é")] == ["Ã©"]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word.isalpha() and word.islower()):  # words of lower-case letters need no normalising or splitting
            lower = text.lower()
            if not (self.by_bytes and WHOLE.fullmatch(lower)):
                self[word] = found = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                return found
            text = lower.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self.model.tokenize(text)]
        self[word] = found = array("I", ids).tobytes()
        return found

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text and an end mark. Every different word of them is looked up once."""
        lower = data if b"<|" in data.tobytes() else LOWER[data]  # special tokens are matched as they are written
        apart = np.zeros(len(data) + 1, bool)
        if lower is not data:
            marks = np.flatnonzero(MARK[lower[1:]]) + 1
            before = lower[marks - 1]
            apart[marks] = LETTER[before] | SECOND[before] & (lower[np.maximum(marks - 2, 0)] == LATIN)
        apart[offsets] = True
        held = ~SPACE[lower]
        first = held & (apart[:-1] | np.concatenate(([True], ~held[:-1])))
        begins, kept = np.flatnonzero(first), lower[held]
        edges = np.append(np.flatnonzero(first[held]), len(kept))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(kept)])
        words = words.dictionary_encode()
        if len(self) > WORDS_KEPT:
            self.clear()
        found = [*map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), END]
        size = np.fromiter(map(len, found), np.int64, len(found)) // len(END)
        start = np.cumsum(size) - size
        ends = np.searchsorted(begins, offsets[1:])
        order = np.insert(words.indices.to_numpy(), ends, len(found) - 1)
        last = np.cumsum(size[order])
        ids = np.frombuffer(b"".join(found), np.uint32)[
            np.repeat(start[order] - last + size[order], size[order]) + np.arange(last[-1])]
        return np.split(ids, last[ends + np.arange(len(ends))][:-1])


@cache
def _coder(path: str) -> _WordIds:
    """One memory of words for all tasks of a Python worker."""
    return _WordIds(path)


def _different(ids: np.ndarray) -> np.ndarray:
    """The ids of a text in order, each one once."""
    ids = np.sort(ids)
    return ids[np.concatenate(([True], ids[1:] != ids[:-1]))]


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenised_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Windows that documents fill alone (without their ids), the rest of each document (with
    them), and one row for each task that counts in how many documents each id occurs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tokenizer)
        size = coder.tokenizer.get_vocab_size()
        narrow = np.uint16 if size <= 1 << 16 else np.uint32
        frequency = np.zeros(size, np.int64)
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            out = []
            for doc_id, ids in zip(rows.column(0).to_pylist(), coder(data, offsets)):
                frequency[_different(ids.astype(narrow))] += 1
                full = len(ids) // window * window
                out += [(doc_id, a, window, _crc(ids[a:a + window]), len(ids), None, None)
                        for a in range(0, full, window)]
                if full < len(ids):
                    out.append((doc_id, full, len(ids) - full, 0, len(ids), ids[full:].astype(narrow).tobytes(), None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECE_SCHEMA.types)],
                                             schema=PIECE_SCHEMA)
        yield pa.RecordBatch.from_pylist([{"frequency": frequency.tobytes()}], PIECE_SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(scan, PIECES)


def _document_frequency(pieces: DataFrame) -> dict[int, int]:
    """Documents with each id, over all tasks; as many entries as the vocabulary at most."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                counts = np.frombuffer(counts, np.int64)
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["id", "n"])

    counts = pieces.where("frequency is not null").select("frequency").mapInArrow(scan, "id long, n long")
    return dict(counts.groupBy("id").agg(F.sum("n")).collect())


def _term_ranks(idf: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """``KEYS`` random orders of all terms. Rare terms tend to come first; those that no two
    documents share come last. The first term of a text in such an order is a MinHash: two texts
    have the same one with the probability of their weighted overlap."""
    drawn = np.random.default_rng(0).exponential(size=(len(idf), KEYS)).T / np.maximum(idf, 1e-9) ** 2
    drawn[:, ~shared] = np.inf
    ranks = np.empty(drawn.shape, np.int32)
    np.put_along_axis(ranks, drawn.argsort(1, kind="stable"), np.arange(len(idf), dtype=np.int32)[None], 1)
    return ranks


def _ids_of(data: np.ndarray, count: int) -> np.ndarray:
    """Token ids from their bytes, two or four for each."""
    return np.frombuffer(data.tobytes(), np.uint16 if len(data) == 2 * count else np.uint32)


def _text_keys(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The keys of each row by which it is dealt: its first term in each order, then its ``tie``."""
    keys = np.zeros((KEYS + 1, rows.num_rows), np.int64)
    keys[-1] = rows.column(rows.schema.get_field_index("tie")).to_numpy()
    held = np.flatnonzero(np.diff(offsets))
    if len(held):
        length = rows.column(rows.schema.get_field_index("length")).to_numpy()
        ids = _ids_of(data, length[held].sum())
        starts = offsets[held] * len(ids) // len(data)
        for key, rank in zip(keys, ranks):
            key[held] = np.minimum.reduceat(rank[ids], starts)
    return keys


def _shards(keys: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Follow the levels of :func:`_shard_levels` from the first key down."""
    shard = keys[0]
    for key, (first, parts) in zip(keys[1:], levels):
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        shard = first[shard] + mixed.astype(np.int64) % parts[shard]
    return shard


def _division(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shard and the number of shards for each group of texts: small neighbours share
    one, and groups of over twice ``size`` texts have several."""
    first, parts = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64)
    shard = held = 0
    for i, n in enumerate(counts.tolist()):
        if held and held + n > size:
            shard, held = shard + 1, 0
        first[i] = shard
        if n > 2 * size:
            parts[i] = round(n / size)
            shard += parts[i]
        else:
            held += n
    return first, parts


def _shard_levels(keys: DataFrame, terms: int, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """How texts are dealt, from their keys: by the first one, and where that leaves more than
    twice ``size`` texts together, by the next. The last key divides what has equal terms."""
    levels: list[tuple[np.ndarray, np.ndarray]] = []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(_shards(np.stack([c.to_numpy() for c in batch.columns]), levels), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["shard", "n"])

    while len(levels) < KEYS:
        counts = np.zeros(int((levels[-1][0] + levels[-1][1]).max()) if levels else terms, np.int64)
        for shard, n in keys.mapInArrow(scan, "shard long, n long").groupBy("shard").agg(F.sum("n")).collect():
            counts[shard] = n
        levels.append(_division(counts, size))
        if levels[-1][1].max() == 1:
            break
    return levels


class _Index:
    """BM25 over the texts of a shard; used texts leave it."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, k1: float = 1.2, b: float = 0.75) -> None:
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        held, count = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + doc, return_counts=True)
        term, self.doc = held // len(texts), held % len(texts)
        length = np.array([len(t) for t in texts])
        damping = k1 * (1 - b + b * length / length.mean())
        self.weight = idf[term] * count * (k1 + 1) / (count + damping[self.doc])
        self.terms, self.size = np.unique(term, return_counts=True)
        self.free = np.ones(len(texts), bool)
        self.indexed = len(texts)

    def _drop_used(self) -> None:
        """Take used texts out of the index; the scores of the others stay."""
        held = self.free[self.doc]
        term = np.repeat(np.arange(len(self.terms)), self.size)
        self.size = np.bincount(term[held], minlength=len(self.terms))
        self.doc, self.weight = self.doc[held], self.weight[held]
        self.indexed = np.count_nonzero(self.free)

    def ranked(self, query: np.ndarray) -> np.ndarray:
        """Unused texts, the most similar first and equal ones in their order."""
        if np.count_nonzero(self.free) < 0.8 * self.indexed:
            self._drop_used()
        asked = np.zeros(len(self.terms))
        asked[np.searchsorted(self.terms, _different(query))] = 1
        score = np.bincount(self.doc, self.weight * np.repeat(asked, self.size), len(self.free))
        free = np.flatnonzero(self.free)
        return free[np.argsort(-score[free], kind="stable")]


def _sequences(texts: list[np.ndarray], idf: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Fill windows with (text, first id, end); the last ones are short."""
    index = _Index(texts, idf)
    rest: tuple[int, int] | None = None
    for seed in range(len(texts)):
        while rest or index.free[seed]:
            text, start = rest or (seed, 0)
            rest = None
            index.free[text] = False
            held, room = [(text, start, len(texts[text]))], window - len(texts[text]) + start
            for near in index.ranked(texts[text]) if room else ():
                taken = min(room, len(texts[near]))
                index.free[near] = False
                held.append((int(near), 0, taken))
                room -= taken
                if not room:
                    rest = (int(near), taken) if taken < len(texts[near]) else None
                    break
            yield held


def _powers(held: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a short sequence into sequences whose lengths are powers of two."""
    left = sum(b - a for _, a, b in held)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        own = []
        while room:
            text, a, b = held.pop(0)
            taken = min(room, b - a)
            own.append((text, a, a + taken))
            room -= taken
            if a + taken < b:
                held.insert(0, (text, a + taken, b))
        yield own


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   shard_texts: int = SHARD_TEXTS) -> DataFrame:
    """Pack every row of ``docs(doc_id, text, ...)`` into sequences of at most ``window`` ids.

    A document is its text's ids and an end mark; a NULL text is the end mark alone. Each row
    of the result is a piece of a document: ``length`` ids from ``start`` on lie at ``offset``
    of sequence ``sequence_id``. Repeated rows are packed as often as they occur. ``tokenizer``
    is a file that every executor can read, of a tokenizer that ignores
    case and white space and keeps letters apart from marks.
    """
    path = fresh_path(spark, "pieces")
    tokenised_pieces(docs, tokenizer, window).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    counts = _document_frequency(written)
    pieces = written.where("frequency is null").drop("frequency")
    total = pieces.where("start = 0").count()
    idf = np.zeros(max(counts, default=0) + 1)
    for term, n in counts.items():
        idf[term] = np.log(1 + (total - n + 0.5) / (n + 0.5))
    shared = spark.sparkContext.broadcast(idf)
    ranks = _term_ranks(idf, np.isin(np.arange(len(idf)), [term for term, n in counts.items() if n > 1]))
    pieces = pieces.withColumn("tie", F.xxhash64("doc_id", "start", "doc_tokens"))

    def find_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "ids"):
            yield pa.RecordBatch.from_arrays([*map(pa.array, _text_keys(rows, data, offsets, ranks))], key_names)

    key_names = [f"key{i}" for i in range(KEYS + 1)]
    keys = pieces.where("ids is not null").select("ids", "length", "tie").mapInArrow(
        find_keys, ", ".join(f"{k} long" for k in key_names))
    levels = _shard_levels(stored(spark, keys, "keys"), len(idf), shard_texts)
    shards = int((levels[-1][0] + levels[-1][1]).max())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "ids"):
            found = _text_keys(rows, data, offsets, ranks)
            # Full windows need no company and are spread evenly.
            shard = np.where(np.diff(offsets) > 0, _shards(found, levels), found[-1] % shards)
            yield rows.set_column(rows.schema.get_field_index("tie"), "shard", pa.array(shard))

    def pack(table: pa.Table) -> pa.Table:
        order = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "doc_tokens", "ids_crc32", "ids")])
        base = order.column("shard")[0].as_py() << 32
        rows = order.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]).to_pylist()
        out = [(r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"], base + i, 0)
               for i, r in enumerate(r for r in rows if r["ids"] is None)]
        sequence = base + len(out)
        rows = [r for r in rows if r["ids"] is not None]
        ids = [np.frombuffer(r["ids"], np.uint16 if len(r["ids"]) == 2 * r["length"] else np.uint32) for r in rows]
        for held in _sequences(ids, shared.value, window) if rows else ():
            for own in [held] if sum(b - a for _, a, b in held) == window else _powers(held):
                offset = 0
                for text, a, b in own:
                    r = rows[text]
                    out.append((r["doc_id"], r["start"] + a, b - a, _crc(ids[text][a:b]), r["doc_tokens"],
                                sequence, offset))
                    offset += b - a
                sequence += 1
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)],
                        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    dealt = pieces.mapInArrow(deal, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                    "ids binary, shard long")
    return dealt.groupBy("shard").applyInArrow(pack, PACKED)


def word_tokenizer() -> str:
    """The word-level BPE tokenizer among the files that TOKENIZER_DIR holds."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 2,048 ids."""
    return pack_documents(spark, read_table(spark, folder, "documents"), word_tokenizer())
