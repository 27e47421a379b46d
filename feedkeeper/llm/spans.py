"""Spans of text found by several detectors: their order, digest and written form."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    """A finding: what it is, and its code points (end exclusive)."""

    kind: str
    start: int
    end: int


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: list[Span]) -> str:
    """SHA-256 of the written spans, in lower-case hex."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


class Cover:
    """The characters of a text that spans take up."""

    def __init__(self, length: int, spans: Iterable[Span] = ()) -> None:
        self._taken = bytearray(length)
        for s in spans:
            self.add(s)

    def add(self, span: Span) -> None:
        self._taken[span.start : span.end] = b"\1" * (span.end - span.start)

    def free(self, start: int, end: int) -> bool:
        return self._taken.find(1, start, end) < 0


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those ``spans``, first come first kept, that overlap none in ``taken`` and none kept before."""
    kept: list[Span] = []
    cover = Cover(max((s.end for s in (*spans, *taken)), default=0), taken)
    for s in spans:
        if cover.free(s.start, s.end):
            kept.append(s)
            cover.add(s)
    return kept


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            parts += [text[at : s.start], f"[{s.kind}]"]
        at = max(at, s.end)
    return "".join(parts) + text[at:]
