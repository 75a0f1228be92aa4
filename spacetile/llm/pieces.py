"""Splitting text into the pieces that byte-level BPE vocabularies encode one by one."""

from __future__ import annotations

import re

import regex

#: The split pattern of byte-level BPE vocabularies of the GPT-2 kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Python's own engine is faster, and splits alike while a text has only Latin letters, decimal digits
# and common punctuation: there its \w is \p{L}, \p{N} and the underscore, and its \s is white space.
_plain = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+""").findall
_full = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
_rare = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe]|[^\x00-ɏ‐-‧€]").search


def split_pieces(text: str) -> list[str]:
    """The matches of ``PATTERN`` in order; joined, they are the text."""
    return _full(text) if _rare(text) else _plain(text)
