"""Plain words of whole texts, for operators that compare or count words.

A word is a run of letters A-Z (lower-cased), digits and characters outside
ASCII; everything else separates words. Texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a text that are split into words at a time.
BLOCK = 1 << 20
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in blocks, so that a very long text is never split at once."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + BLOCK)
        end = gap.end() if gap else len(text)
        yield text[start:end].translate(_PLAIN).split()
        start = end


def word_runs(text: bytes, longest: int) -> Iterator[list[bytes]]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space. Every ``longest``-th list holds single words."""
    before: list[bytes] = []
    for words in word_blocks(text):
        yield words
        for n in range(2, longest + 1):
            given = before[1 - n:] + words
            yield [b" ".join(given[i:i + n]) for i in range(len(given) - n + 1)]
        before = (before + words)[max(0, len(before) + len(words) - longest + 1):]
