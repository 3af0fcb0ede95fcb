"""Places where a text can be cut without changing its byte-level BPE ids.

The split pattern of these tokenizers starts a new match at a space that a
non-space character follows, whatever stands before it.
"""

from __future__ import annotations

import re

BOUNDARY = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|$)")


def leading_piece_and_rest(text: str) -> tuple[str, list[str]]:
    """``text`` cut at every safe space; the cut spaces are left out."""
    first, *rest = BOUNDARY.split(text) if SPACE_RUN.search(text) else text.split(" ")
    return first, rest


def safe_parts(text: str, size: int) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut only at safe spaces."""
    parts, start = [], 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]
