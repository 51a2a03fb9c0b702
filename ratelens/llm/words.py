"""Splitting texts, as UTF-8 bytes, into words without holding all words of a long one."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes after which a text is cut at the next blank.
SLICE = 1 << 22


def word_lists(text: bytes, size: int = SLICE) -> Iterator[list[bytes]]:
    """The words of ``text`` between blanks, in lists of about ``size`` bytes."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
