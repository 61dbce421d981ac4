"""Spans found in texts: ``(kind, start, end)`` in code points, end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

Span = tuple[str, int, int]


def joined(spans: Iterable[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then in the order of ``kinds``."""
    order = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], order[x[0]], x[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
