"""Spans of a text: offsets in characters, and their text form."""

from __future__ import annotations

import hashlib

import numpy as np

#: (kind, first byte, end byte)
Span = tuple[str, int, int]


def in_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans counted in code points instead of UTF-8 bytes."""
    if not spans or text.isascii():
        return spans
    before = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [(kind, int(before[a]), int(before[b])) for kind, a, b in spans]


def written(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``kinds``."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], order[s[0]], s[2])))


def digest(listed: str) -> str:
    return hashlib.sha256(listed.encode()).hexdigest()


def overlapping(starts: np.ndarray, ends: np.ndarray, spans: list[Span]) -> np.ndarray:
    """Which of the stretches from ``starts`` to ``ends`` share a byte with any span.

    Both are sorted once, so texts with very many of either take little longer than others.
    """
    if not spans or not len(starts):
        return np.zeros(len(starts), bool)
    begins, stops = np.array(sorted((a, b) for _, a, b in spans)).T
    before = np.searchsorted(begins, ends, "left")
    return np.append(0, np.maximum.accumulate(stops))[before] > starts
