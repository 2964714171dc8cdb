"""Secrets in texts: fixed patterns, and a character convolutional network over other candidates.

The patterns find assignments to secret-looking names, access keys and long hexadecimal strings.
Every other run of key characters that isn't an ordinary word is judged by the network, from its
characters and those around it. The network learns from all findings of the patterns and all other
candidates: tasks train it on a share of them each, and after each pass their networks are averaged.
Its scores are calibrated, and its threshold set for a given recall, on examples held back from training.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.spans import Span, digest, in_characters, overlapping, written
from landlens.llm.texts import read_table, split_texts, stored, text_slices

KINDS = ("assign", "access", "hex")
#: Kind of the spans that only the network finds.
LEARNED = "learned"
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Characters before a candidate, of it (its start, and its end if it is longer), and after it.
BEFORE, HEAD, TAIL, AFTER = 24, 32, 16, 24
LENGTH = BEFORE + HEAD + TAIL + AFTER
#: Candidates have at least as many characters as the values of assignments; longer words than the
#: second number aren't ordinary.
SHORTEST, LONG_WORD = 6, 15
#: Examples that a task trains on at a time, and how many of each kind it gets at least (if there are as many).
SHARE, LEAST = 32_768, 500
#: Other candidates and secrets in a training step.
OTHERS, SECRETS = 48, 8
#: One in five examples is held back from training.
HELD = "(h >> 16) % 5 = 0"


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


DIGITS, LETTERS = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX, KEY = _table(DIGITS + b"abcdef"), _table(DIGITS + LETTERS + b"+/_=-")
LOWER = _table(b"abcdefghijklmnopqrstuvwxyz")


def _runs(kind: np.ndarray, data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of a character class of at least ``least`` bytes: text, start and end in it."""
    inside = np.concatenate(([False], kind[data], [False]))
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[1:-1][last]
    a, b = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    kept = b - a >= least
    a, b = a[kept], b[kept]
    text = np.searchsorted(offsets, a, "right") - 1
    return text, a - offsets[text], b - offsets[text]


def find_patterns(data: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> list[list[Span]]:
    """Leftmost, non-overlapping matches of each kind in each text; short matches are dropped."""
    found: list[list[Span]] = [[] for _ in texts]
    lowered = data.tobytes().lower()
    named = any(n in lowered for n in NAMES)
    keyed = b"akia" in lowered
    for own, text in zip(found, texts) if named or keyed else ():
        if named and any(n in (low := text.lower()) for n in NAMES):
            own += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        if keyed:
            own += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for i, a, b in zip(*(x.tolist() for x in _runs(HEX, data, offsets, 24))):
        found[i].append(("hex", a, b))
    return found


def _coded() -> np.ndarray:
    """Codes below 80 for the characters: printable ASCII by pairs of rare marks, the rest as one."""
    table = np.full(256, 79, np.uint8)
    for i, c in enumerate(DIGITS + LETTERS + b" \n\"'=:+/_.-,;"):
        table[c] = i + 1
    return table


CODE = _coded()


def _window(text: bytes, start: int, end: int) -> bytes:
    """The characters the network sees of a candidate, each part padded with zeros."""
    head = text[start:min(end, start + HEAD)]
    tail = text[max(start + HEAD, end - TAIL):end]
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, b"\0") + head.ljust(HEAD, b"\0")
            + tail.ljust(TAIL, b"\0") + text[end:end + AFTER].ljust(AFTER, b"\0"))


def _codes(windows: bytes) -> np.ndarray:
    """Codes of windows; the characters around a candidate have others than its own."""
    codes = CODE[np.frombuffer(windows, np.uint8).reshape(-1, LENGTH)]
    codes[:, :BEFORE] += 80
    codes[:, -AFTER:] += 80
    return codes


@dataclass
class SecretNetwork:
    """Embedding, one convolution, maximum over positions and a logistic output."""

    parts: list[np.ndarray] = field(default_factory=list)
    #: Sums of squared gradients, by which training steps get shorter.
    moments: list[np.ndarray] = field(default_factory=list)
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    WIDTH, SIZE, FILTERS = 5, 8, 24

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embed, filters, bias, out = self.parts
        x = embed[codes]
        spread = np.lib.stride_tricks.sliding_window_view(x, self.WIDTH, 1).transpose(0, 1, 3, 2)
        spread = spread.reshape(len(codes), LENGTH - self.WIDTH + 1, -1)
        heat = spread @ filters + bias
        top = heat.argmax(1)
        pooled = np.maximum(np.take_along_axis(heat, top[:, None], 1)[:, 0], 0)
        return spread, top, pooled, pooled @ out[:-1] + out[-1]

    def scores(self, windows: list[bytes]) -> np.ndarray:
        """Scores of candidates, from -30 to 30."""
        out = [np.zeros(0)]
        for i in range(0, len(windows), 512):
            out.append(np.clip(self._forward(_codes(b"".join(windows[i:i + 512])))[3], -30, 30))
        return np.concatenate(out)

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        """Calibrated probabilities that the candidates are secrets."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.scores(windows) + self.shift, -30, 30)))

    def begin(self) -> SecretNetwork:
        """Random weights."""
        rng = np.random.default_rng(7)
        rows = self.WIDTH * self.SIZE
        parts = [rng.normal(0, 0.3, (160, self.SIZE)), rng.normal(0, rows ** -0.5, (rows, self.FILTERS)),
                 np.zeros(self.FILTERS), np.append(rng.normal(0, 0.2, self.FILTERS), 0.0)]
        self.parts = [p.astype(np.float32) for p in parts]
        self.moments = [np.zeros_like(p) for p in self.parts]
        return self

    def train(self, windows: bytes, secret: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over all given examples; those of the rarer kind are repeated.

        Each secret is also shown among the surroundings of a counterexample, and that one among
        the secret's, so that their own characters count as well.
        """
        codes = _codes(windows)
        others, secrets = rng.permutation(np.flatnonzero(~secret)), rng.permutation(np.flatnonzero(secret))
        steps = max(-(-len(others) // OTHERS), -(-len(secrets) // SECRETS))
        truth = np.arange(OTHERS + 2 * SECRETS) >= OTHERS
        for a, b in zip(np.resize(others, (steps, OTHERS)), np.resize(secrets, (steps, SECRETS))):
            seen = codes[np.concatenate((a, b, b))]
            for around in (slice(BEFORE), slice(-AFTER, None)):
                seen[:SECRETS, around], seen[-SECRETS:, around] = codes[b, around], codes[a[:SECRETS], around]
            for p, g, m in zip(self.parts, self._gradients(seen, truth), self.moments):
                m += g * g
                p -= 0.1 * g / (np.sqrt(m) + 1e-6)

    def average(self, trained: list[SecretNetwork]) -> None:
        """Go on from the mean of networks that were trained on different examples."""
        self.parts = [np.mean(p, 0) for p in zip(*(n.parts for n in trained))]
        self.moments = [np.mean(m, 0) for m in zip(*(n.moments for n in trained))]

    def calibrate(self, score: np.ndarray, truth: np.ndarray, count: np.ndarray, recall: float) -> None:
        """Fit probabilities, as if both kinds were equally frequent, and set the threshold, from how
        often each score occurs among examples held back."""
        n = np.array([count[~truth].sum(), count[truth].sum()])
        weight = count / np.maximum(n, 1)[truth.astype(int)] / 2
        target = np.where(truth, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
        self.scale, self.shift = 1.0, 0.0
        for _ in range(500):
            error = weight * (1 / (1 + np.exp(-np.clip(self.scale * score + self.shift, -30, 30))) - target)
            self.scale = max(0.01, self.scale - 0.05 * (error * score).sum())
            self.shift -= 0.05 * error.sum()
        if n[1]:
            order = np.argsort(score[truth])
            missed = np.searchsorted(np.cumsum(count[truth][order]), int((1 - recall) * n[1]), "right")
            least = score[truth][order][missed]
            self.threshold = float(1 / (1 + np.exp(-np.clip(self.scale * least + self.shift, -30, 30))))

    def _gradients(self, codes: np.ndarray, secret: np.ndarray) -> list[np.ndarray]:
        embed, filters, _, out = self.parts
        spread, top, pooled, score = self._forward(codes)
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        # Counterexamples that look very much like secrets count little: they may be some that no pattern matches.
        error = np.where(secret, p - 1, p * (1 - p)) / np.float32(len(codes))
        g_out = np.append(pooled.T @ error, error.sum())
        g_pool = error[:, None] * out[:-1] * (pooled > 0)
        row = np.arange(len(codes))[:, None]
        seen = spread[row, top]  # text x filter x (width * size)
        g_filters = np.einsum("nfk,nf->kf", seen, g_pool)
        g_seen = (g_pool[:, :, None] * filters.T).reshape(len(codes), -1, self.WIDTH, self.SIZE)
        g_embed = np.zeros_like(embed)
        where = codes[row[:, :, None], top[:, :, None] + np.arange(self.WIDTH)]
        np.add.at(g_embed, where, g_seen)
        return [g_embed, g_filters, g_pool.sum(0), g_out]


def _value(text: bytes, span: Span) -> tuple[int, int]:
    """Where the secret itself stands in a pattern's match."""
    kind, start, end = span
    match = ASSIGN.match(text, start) if kind == "assign" else None
    return match.span(1) if match else (start, end)


def _candidates(data: np.ndarray, offsets: np.ndarray, found: list[list[Span]]) -> list[tuple[int, int, int]]:
    """Runs of key characters outside the patterns' matches, as text, start and end, that aren't
    ordinary words (lower-case letters behind a first one of any case)."""
    text, a, b = _runs(KEY, data, offsets, SHORTEST)
    if not len(text):
        return []
    first, last = a + offsets[text], b + offsets[text]
    lower = np.concatenate(([0], np.cumsum(LOWER[data])))
    plain = (lower[last] - lower[first + 1] == b - a - 1) & (b - a <= LONG_WORD)
    plain &= LOWER[data[first] | 32]
    text, a, b = text[~plain], a[~plain], b[~plain]
    edges = np.searchsorted(text, np.arange(len(found) + 1))
    free = np.ones(len(text), bool)
    for i in np.flatnonzero([bool(own) for own in found]):
        free[edges[i]:edges[i + 1]] = ~overlapping(a[edges[i]:edges[i + 1]], b[edges[i]:edges[i + 1]], found[i])
    return list(zip(text[free].tolist(), a[free].tolist(), b[free].tolist()))


def _examples(docs: DataFrame) -> DataFrame:
    """What the network sees of each pattern match (``secret`` 1) and each other candidate (0), and
    its hash ``h``; equal ones once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches):
            texts = split_texts(data, offsets)
            found = find_patterns(data, offsets, texts)
            seen = [(_window(t, *_value(t, span)), 1) for t, own in zip(texts, found) for span in own]
            seen += [(_window(texts[i], a, b), 0) for i, a, b in _candidates(data, offsets, found)]
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([zlib.crc32(w) for w, _ in seen], pa.int64()), pa.array([w for w, _ in seen]),
                     pa.array([s for _, s in seen], pa.int32())], ["h", "seen", "secret"])

    return docs.select("text").mapInArrow(scan, "h long, seen binary, secret int").distinct()


def _shares(examples: DataFrame, count: dict[int, int], size: int) -> DataFrame:
    """Examples in rows of about ``size``, chosen by hash; the rarer kind is repeated where a row would
    get too few."""
    shares = -(-sum(count.values()) // size)
    copies = [min(shares, -(-LEAST * shares // count[kind])) for kind in (0, 1)]

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("h", "seen", "secret")])
        return pa.table({"share": table["share"][:1], "seen": [b"".join(table["seen"].to_pylist())],
                         "secret": [table["secret"].to_numpy().astype(np.uint8).tobytes()]})

    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("secret") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = examples.withColumn("copy", copy).selectExpr(f"(h + copy) % {shares} share", "h", "seen", "secret")
    return dealt.repartition(shares, "share").groupBy("share").applyInArrow(
        gather, "share long, seen binary, secret binary")


def train_secret_network(docs: DataFrame, recall: float = 0.95, passes: int = 6, share: int = SHARE) -> SecretNetwork:
    """Learn from all findings of the patterns, and from all other candidates as counterexamples.

    Ordinary words are none, as the network never judges them. The result doesn't depend on
    the order of rows. With fewer than ten different examples of a kind the network finds nothing.
    """
    spark = docs.sparkSession
    examples = stored(spark, _examples(docs), "examples")
    count = dict(examples.where(f"not {HELD}").groupBy("secret").count().collect())
    network = SecretNetwork()
    if min(count.get(0, 0), count.get(1, 0)) < 10:
        return network
    shares = stored(spark, _shares(examples.where(f"not {HELD}"), count, share), "shares")
    network.begin()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = pickle.loads(start)
                rng = np.random.default_rng([number, row["share"]])
                own.train(row["seen"], np.frombuffer(row["secret"], bool), rng)
                yield pa.RecordBatch.from_pylist([{"share": row["share"], "network": pickle.dumps(own)}])

    for number in range(passes):
        start = pickle.dumps(network)
        trained = shares.mapInArrow(train, "share long, network binary").collect()
        network.average([pickle.loads(n) for _, n in sorted(trained)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.floor(100 * network.scores(batch.column(0).to_pylist())).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(1)], ["score", "secret"])

    held = examples.where(HELD).select("seen", "secret").mapInArrow(score, "score long, secret int")
    held = sorted(held.groupBy("score", "secret").count().collect())
    values, secret, n = np.array(held, np.int64).reshape(-1, 3).T
    network.calibrate(values / 100, secret == 1, n, recall)
    return network


def find_secrets(docs: DataFrame, network: SecretNetwork) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text, ...)``.

    ``n_<kind>`` count the pattern matches and ``base_sha256`` is the SHA-256 of their list.
    ``spans`` lists them together with the candidates that the network accepts (kind
    ``learned``), as ``kind:start:end`` in characters. ``least_score`` is the network's lowest
    probability for a pattern match of the text (NULL without any): a low one is worth a look.
    NULL texts have none. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = shared.value
        for rows, data, offsets in text_slices(batches):
            texts = split_texts(data, offsets)
            found = find_patterns(data, offsets, texts)
            every, least = [list(own) for own in found], [None] * len(texts)
            if judge.parts:
                other = _candidates(data, offsets, found)
                p = judge.probabilities([_window(texts[i], a, b) for i, a, b in other])
                for (i, a, b), own in zip(other, p):
                    if own >= judge.threshold:
                        every[i].append((LEARNED, a, b))
                known = [(i, span) for i, own in enumerate(found) for span in own]
                p = judge.probabilities([_window(texts[i], *_value(texts[i], span)) for i, span in known])
                for (i, _), own in zip(known, p.tolist()):
                    least[i] = own if least[i] is None else min(own, least[i])
            base = [digest(written(in_characters(t, own), KINDS)) for t, own in zip(texts, found)]
            listed = [written(in_characters(t, own), (*KINDS, LEARNED)) for t, own in zip(texts, every)]
            counts = [pa.array([sum(s[0] == k for s in own) for own in found], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).cast(pa.int64()), *counts, pa.array(base), pa.array(listed), pa.array(least, pa.float64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "least_score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", base_sha256 string, spans string, least_score double")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a network trained on the documents' own findings."""
    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, train_secret_network(docs))
