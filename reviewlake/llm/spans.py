"""Cut long texts so that no step holds more than a few million words at once."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 22


def pieces(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut at spaces only."""
    start = 0
    while start < len(data):
        cut = data.find(b" ", start + size)
        end = len(data) if cut < 0 else cut
        yield data[start:end] if start or end < len(data) else data
        start = end
