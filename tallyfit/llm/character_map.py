"""Longest-match text normalization using a SentencePiece model's precompiled character map.

The ``tokenizers`` library applies the map one grapheme at a time, so it drops the combining marks
of some sequences that no single rule fully matches.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np


def _rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield (key, replacement) pairs from a UTF-8 double-array trie and its string table."""
    trie_bytes = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).tolist()
    replacements = charsmap[4 + trie_bytes :]
    children = defaultdict(list)
    for node, unit in enumerate(units):
        if unit < 2**31 and unit & 0xFF:
            children[node ^ unit & 0xFF].append(node)
    stack = [(0, b"")]
    while stack:
        node, key = stack.pop()
        base = node ^ units[node] >> 10 << (8 if units[node] & 0x200 else 0)
        if units[node] & 0x100:
            start = units[base] % 2**31
            yield key.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, key + bytes([units[child] & 0xFF]))
            for child in children.get(base, ())
        ]


class CharacterMap:
    """Normalization rules parsed from a precompiled character map."""

    def __init__(self, charsmap: bytes) -> None:
        self._rules = dict(_rules(charsmap))
        self._longest = max(map(len, self._rules), default=1)
        self._singles = {
            ord(key): text for key, text in self._rules.items() if len(key) == 1
        }
        continuation_chars = "".join({char for key in self._rules for char in key[1:]})
        self._sequences = re.compile(
            f"(?s)(.?[{re.escape(continuation_chars)}]+)"
            if continuation_chars
            else "(?!)"
        )

    def _replacements(self, sequence: str) -> Iterator[str]:
        pos = 0
        while pos < len(sequence):
            candidates = (
                sequence[pos : pos + size] for size in range(self._longest, 0, -1)
            )
            key = next((key for key in candidates if key in self._rules), sequence[pos])
            yield self._rules.get(key, key)
            pos += len(key)

    def apply(self, text: str) -> str:
        """Normalize ``text``, using longest-match search only where multi-character rules may apply."""
        parts = self._sequences.split(text)
        parts[::2] = [part.translate(self._singles) for part in parts[::2]]
        parts[1::2] = ["".join(self._replacements(part)) for part in parts[1::2]]
        return "".join(parts)
