"""Counts of one text on which the quality rules are based."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5


class TextCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    n = len(words)
    if n <= WINDOW:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    bits = max(1, int(n - 1).bit_length())
    codes = ids[: n - WINDOW + 1].copy()
    width = bits
    for k in range(1, WINDOW):
        if width + bits > 62:  # renumber so that the packed window still fits exactly
            codes = np.unique(codes, return_inverse=True)[1]
            width = bits
        codes = (codes << bits) | ids[k : n - WINDOW + 1 + k]
        width += bits
    ranked = np.sort(codes)
    if (ranked[1:] != ranked[:-1]).all():
        return 0
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def count_text(text: str | None) -> TextCounts:
    """Counts of a whole text; a null text counts as an empty one."""
    if not text:
        return TextCounts(0, 0, 0, 0, 0, 0)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - sum(raw.count(c) for c in SEPARATORS),
        n_symbols=len(raw) - len(raw.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_window_words(words),
        n_lines=len(lines),
    )
