"""Personal data in texts: fixed patterns, and a skip-chain random field over number-like words.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers written in
full. The field labels every word with a digit or an ``@``. Neighbouring words share a potential,
and so do distant words with the same or similar content, so that a number found once in full is
also found wherever the document repeats it in part. Labels are inferred by loopy message passing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landlens.llm.spans import Span, digest, in_characters, overlapping, written
from landlens.llm.texts import read_table, split_texts, sums, text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive and bounded on the left: each run of digits is read once.
IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = bytes(c for c in range(256) if not 48 <= c <= 57)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
EDGES = b"\"'<>[]{},;:!?.#*$%&|=/"
FEATURES = 1 << 14
CHAIN, SKIP = 0, 1


def _luhn(digits: bytes) -> bool:
    own = [c - 48 for c in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def find_patterns(text: bytes) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind; matches that fail their check are dropped."""
    found: list[Span] = []
    done, sign = 0, text.find(b"@")
    while sign >= 0:
        local = text[done:sign]
        start = done + len(local.rstrip(LOCAL_PART))
        done = sign + 1
        if start < sign and (m := DOMAIN.match(text, sign + 1)):
            found.append(("email", start, m.end()))
            done = m.end()
        sign = text.find(b"@", done)
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or b"0") <= 255 for p in (own.lstrip(b"0") for own in m[0].split(b"."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := m[0].translate(None, NOT_DIGIT)) <= 19 and _luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(m[0].translate(None, NOT_DIGIT)) <= 15:
            found.append(("phone", *m.span()))
    return found


@dataclass
class _Field:
    """Words of some texts as the nodes of a field, with their links."""

    spans: list[tuple[int, int, int]]  # text, first byte, end byte
    features: list[list[int]]
    labels: list[int]  # index in KINDS + 1; 0: no pattern covers the word
    links: list[tuple[int, int, int]]  # node, node, CHAIN or SKIP
    word_number: list[int]


def _similar(word: bytes) -> list[bytes]:
    """What a word shares with others that mean the same number or address."""
    digits = word.translate(None, NOT_DIGIT)
    plain = re.sub(rb"[^0-9a-z]", b"", word.partition(b"@")[0].lower())
    return [k for k in (digits[-7:] if len(digits) >= 7 else b"", plain if len(plain) >= 5 else b"") if k]


def _field(texts: list[bytes], found: list[list[Span]], marked: np.ndarray) -> _Field:
    field = _Field([], [], [], [], [])
    for i in np.flatnonzero(marked):
        text, spans = texts[i], sorted(found[i], key=lambda s: s[1])
        seen: dict[bytes, list[int]] = {}
        before, near, number = b"", 0, 0
        for number, m in enumerate(WORD.finditer(text)):
            word = m[0]
            if word.isalpha() or not re.search(rb"[0-9@]", word):
                before = word
                continue
            core = word.strip(EDGES) or word
            start = m.start() + word.index(core)
            while near < len(spans) and spans[near][2] <= start:
                near += 1
            label = next((KINDS.index(k) + 1 for k, a, b in spans[near:near + 4] if a < start + len(core) and start < b), 0)
            shape = re.sub(rb"[a-z]+", b"a", re.sub(rb"[A-Z]+", b"A", re.sub(rb"[0-9]", b"9", core[:40])))
            after = text[m.end():m.end() + 24].split(None, 1)[:1]
            node = len(field.spans)
            field.spans.append((int(i), start, start + len(core)))
            field.features.append([zlib.crc32(x) % FEATURES for x in (
                b"shape " + shape, b"short " + re.sub(rb"9+", b"9", shape), b"size %d" % min(len(core), 40),
                b"check %d" % (len(core) >= 14 and core.isdigit() and _luhn(core)),
                b"before " + before.strip(EDGES).lower(), b"after " + (after[0] if after else b"")[:1], b"any")])
            field.labels.append(label)
            field.word_number.append(number)
            if node and field.spans[node - 1][0] == i and field.word_number[node - 1] == number - 1:
                field.links.append((node - 1, node, CHAIN))
            for key in _similar(core):
                seen.setdefault(key, []).append(node)
            before = word
        for nodes in seen.values():
            field.links += [(a, b, SKIP) for a, b in zip(nodes, nodes[1:])]
            # What a pattern covers is certain, so every other occurrence hears from it directly.
            sure = next((n for n in nodes if field.labels[n]), None)
            if sure is not None:
                field.links += [(min(n, sure), max(n, sure), SKIP) for n in nodes if n != sure]
    return field


@dataclass(frozen=True)
class PersonalDataModel:
    """Weights of word features by label, and potentials of neighbouring and of similar words."""

    unary: np.ndarray  # FEATURES x labels
    pair: np.ndarray  # link type x label x label


def _marginals(field: _Field, model: PersonalDataModel, settled: float = 1e-3, rounds: int = 500) -> np.ndarray:
    """Label probabilities by loopy belief propagation; words in known spans keep their label.

    Each text's messages are passed until none changes by more than ``settled``. ``rounds`` only
    ends the exchange where messages swing for ever, which loops allow.
    """
    scores = model.unary[np.array(field.features)].sum(1)
    labels = np.array(field.labels)
    known = np.flatnonzero(labels)
    scores[known] = -30.0
    scores[known, labels[known]] = 0.0
    if field.links:
        a, b, kind = np.array(field.links).T
        source, target = np.concatenate((a, b)), np.concatenate((b, a))
        pair = np.concatenate((model.pair[kind], model.pair[kind].transpose(0, 2, 1)))
        back = np.concatenate((np.arange(len(a)) + len(a), np.arange(len(a))))
        text = np.array([i for i, *_ in field.spans])[source]
        sent = np.zeros((len(source), scores.shape[1]))
        belief = scores.copy()
        live = np.arange(len(source))
        for _ in range(rounds):
            inner = (belief[source[live]] - sent[back[live]])[:, :, None] + pair[live]
            top = inner.max(1)
            new = top + np.log(np.exp(inner - top[:, None]).sum(1))
            change = 0.5 * (new - new.max(1, keepdims=True) - sent[live])
            sent[live] += change
            np.add.at(belief, target[live], change)
            moving = np.zeros(text.max() + 1, bool)
            moving[text[live[np.abs(change).max(1) > settled]]] = True
            live = live[moving[text[live]]]
            if not len(live):
                break
        scores = belief
    grown = np.exp(scores - scores.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def _scanned(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], list[list[Span]], np.ndarray]:
    """Texts, their pattern matches, and which texts have a digit or an ``@`` at all."""
    marked = sums(((data >= 48) & (data <= 57)) | (data == 64), offsets) > 0
    texts = split_texts(data, offsets)
    return texts, [find_patterns(t) if m else [] for t, m in zip(texts, marked)], marked


def train_personal_data_model(docs: DataFrame, sample_texts: int = 5000, steps: int = 150,
                              sample_words: int = 200) -> PersonalDataModel:
    """Learn the field from the words that patterns cover, by pseudo-likelihood.

    At most ``sample_texts`` texts with such words are used, the first by a hash of the text,
    each with its first ``sample_words`` number-like words. Words that no pattern covers but that resemble a covered one are
    left out: whether they are personal data is what the field has to tell. Without any example
    the model finds nothing.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches):
            texts, found, marked = _scanned(data, offsets)
            for i in np.flatnonzero(marked):
                field = _field([texts[i]], [found[i]], np.array([True]))
                if any(field.labels):
                    links = [x for x in field.links if x[1] < sample_words]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([zlib.crc32(texts[i])], pa.int64()),
                        pa.array([np.array(field.features[:sample_words], np.int32).tobytes()]),
                        pa.array([np.array(field.labels[:sample_words], np.int32).tobytes()]),
                        pa.array([np.array(links, np.int32).tobytes()])], ["h", "features", "labels", "links"])

    rows = docs.select("text").where("text is not null").mapInArrow(
        scan, "h long, features binary, labels binary, links binary") \
        .orderBy("h", "features", "labels").limit(sample_texts).collect()
    sizes = len(KINDS) + 1
    unary, pair = np.zeros((FEATURES, sizes)), np.zeros((2, sizes, sizes))
    pair[SKIP] += 2 * np.eye(sizes)
    if not rows:
        unary[:, 0] = 1.0
        return PersonalDataModel(unary, pair)
    features, labels, links, at = [], [], [], 0
    for r in rows:
        own = np.frombuffer(r["labels"], np.int32)
        features.append(np.frombuffer(r["features"], np.int32).reshape(len(own), -1))
        links.append(np.frombuffer(r["links"], np.int32).reshape(-1, 3) + [at, at, 0])
        labels.append(own)
        at += len(own)
    x, y, (a, b, kind) = np.concatenate(features), np.concatenate(labels), np.concatenate(links).T
    a, b, kind = (v.astype(np.int64) for v in (a, b, kind))
    unsure = np.zeros(len(y), bool)
    similar = kind == SKIP
    unsure[a[similar][(y[a] == 0)[similar] & (y[b] > 0)[similar]]] = True
    unsure[b[similar][(y[b] == 0)[similar] & (y[a] > 0)[similar]]] = True
    prior, moment = pair.copy(), [np.zeros_like(unary), np.zeros_like(pair)]
    rows_at = np.repeat(np.arange(len(y)), x.shape[1])
    for _ in range(steps):
        score = unary[x].sum(1)
        np.add.at(score, b, pair[kind, y[a]])
        np.add.at(score, a, pair[kind, :, y[b]])
        p = np.exp(score - score.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        p[unsure] = 0
        g_unary = np.stack([np.bincount(x.ravel(), p[rows_at, k], FEATURES) for k in range(sizes)], 1) + 0.1 * unary
        g_pair = 0.1 * (pair - prior)
        np.add.at(g_pair, (kind, y[a]), p[b])
        np.add.at(g_pair.transpose(0, 2, 1), (kind, y[b]), p[a])
        for value, g, m in ((unary, g_unary, moment[0]), (pair, g_pair, moment[1])):
            m += g * g
            value -= 0.3 * g / (np.sqrt(m) + 1e-8)
    return PersonalDataModel(unary, pair)


def _same_text(text: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of each run of equal numbers."""
    edges = [0, *(np.flatnonzero(np.diff(text)) + 1).tolist(), len(text)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def _added(field: _Field, model: PersonalDataModel, found: list[list[Span]], least: float) -> dict[int, list[Span]]:
    """Spans of labelled words outside the pattern matches; adjacent words of a kind are one span."""
    out: dict[int, list[Span]] = {}
    if not field.spans:
        return out
    p = _marginals(field, model)
    last = (-1, -1, -1)
    nodes = np.flatnonzero((p[:, 1:].max(1) >= least) & (np.array(field.labels) == 0))
    text, starts, ends = np.array(field.spans)[nodes].reshape(-1, 3).T
    covered = [overlapping(starts[a:b], ends[a:b], found[text[a]]) for a, b in _same_text(text)]
    for node in nodes[~np.concatenate([np.zeros(0, bool), *covered])]:
        i, start, end = field.spans[node]
        kind = int(p[node, 1:].argmax())
        if last == (i, kind, field.word_number[node] - 1):
            start = out[i].pop()[1]
        out.setdefault(i, []).append((KINDS[kind], start, end))
        last = (i, kind, field.word_number[node])
    return out


def find_personal_data(docs: DataFrame, model: PersonalDataModel, least_probability: float = 0.9) -> DataFrame:
    """Personal data of every row of ``docs(doc_id, text, ...)``.

    ``n_<kind>`` count the pattern matches and ``base_sha256`` is the SHA-256 of their list.
    ``spans`` lists them together with those that the model adds, as ``kind:start:end`` in
    characters. ``redacted`` is the text with each span replaced by its kind in angle brackets.
    NULL texts have no spans and stay NULL. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            texts, found, marked = _scanned(data, offsets)
            added = _added(_field(texts, found, marked), shared.value, found, least_probability)
            base, every, clean = [], [], []
            for i, (text, own) in enumerate(zip(texts, found)):
                more = own + added.get(i, [])
                base.append(digest(written(in_characters(text, own), KINDS)))
                every.append(written(in_characters(text, more), KINDS))
                clean.append(_redacted(text, more) if more else text)
            counts = [pa.array([sum(s[0] == k for s in own) for own in found], pa.int64()) for k in KINDS]
            clean = pa.array(clean, pa.binary(), mask=rows.column(1).is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int64()), *counts, pa.array(base), pa.array(every), clean.cast(pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", base_sha256 string, spans string, redacted string")


def _redacted(text: bytes, spans: list[Span]) -> bytes:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], b"<" + kind.upper().encode() + b">"]
        at = max(at, end)
    return b"".join([*parts, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, other columns unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(train_personal_data_model(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            at = rows.schema.get_field_index("text")
            texts, found, marked = _scanned(data, offsets)
            added = _added(_field(texts, found, marked), model.value, found, 0.9)
            clean = pa.array([_redacted(t, f + added.get(i, [])) for i, (t, f) in enumerate(zip(texts, found))],
                             pa.binary(), mask=rows.column(at).is_null().to_numpy(zero_copy_only=False))
            yield rows.set_column(at, "text", clean.cast(pa.string()))

    return docs.mapInArrow(scan, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a field learned from the documents themselves."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, train_personal_data_model(docs)).drop("redacted")
