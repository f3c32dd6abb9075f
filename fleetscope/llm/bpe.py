"""Byte-level BPE tokenizers read from their public JSON files."""

from __future__ import annotations

import json
import sys
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

from fleetscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# The split of text before merging that this family of vocabularies was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such a vocabulary: printable
    Latin-1 characters stand for themselves, the other bytes follow from code 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a JSON file; ids equal the file's own, special tokens included."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    ranks = {
        bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Token ids of whole texts. The fast tokenizer cannot split hundreds of thousands of
    spaces or line feeds in a row; the slower one, which can, then takes the text."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.fast = load_encoding(path)

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.thorough.encode(text, add_special_tokens=False).ids
