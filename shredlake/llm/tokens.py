"""Token ids of whole texts for a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level BPE splits a text before merging: contractions, words, numbers, signs, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SEGMENT = 100_000
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary of a tokenizer's JSON file, loaded once per process.

    Its ids equal the file's own tokenizer's, which reads the string of a special token as that token.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in word): k for word, k in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _segments(text: str):
    """Cut a long text before single spaces between words, where no token spans the cut."""
    at = 0
    while len(text) - at > _SEGMENT:
        cut = _CUT.search(text, at + _SEGMENT)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; none for a null or empty text."""
    if not text:
        return np.empty(0, dtype=np.uint32)
    parts = [encoding.encode_to_numpy(part, allowed_special="all") for part in _segments(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
