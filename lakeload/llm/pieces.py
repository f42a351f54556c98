"""Splitting text into the pieces that a byte-level BPE encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

#: The split pattern published with the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern for Latin text, where the faster standard module can state
# the letters and digits as ranges; UNUSUAL finds text that needs the full one.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_LATIN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[\x1c-\x1f²³¹¼½¾ɐ-‏ -  -\U0010ffff]")
_FULL = regex.compile(PATTERN)


def split(text: str) -> list[str]:
    return _FULL.findall(text) if _UNUSUAL.search(text) else _LATIN.findall(text)


class Known(dict):
    """Results by piece, computed when first asked for; emptied when full, so
    that its memory stays bounded whatever the vocabulary of the corpus."""

    def __init__(self, compute: Callable[[str], object], most: int = 500_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, piece: str):
        if len(self) >= self.most:
            self.clear()
        found = self[piece] = self.compute(piece)
        return found
