"""Token ids of whole texts by the byte-level BPE vocabularies of the tokenizers library."""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .bpe import PATTERN


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in such a vocabulary: visible ones for themselves, then U+0100 and on."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    others = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteEncoder:
    """Encodes texts as the tokenizers library does, by the tiktoken library, which takes a fifth of the time.

    ``vocabulary`` is a tokenizers file as text. With ``plain_specials``, the strings of special tokens
    inside a text are ordinary text.
    """

    def __init__(self, vocabulary: str, plain_specials: bool = False) -> None:
        model, characters = json.loads(vocabulary), byte_characters()
        self.vocabulary, self.plain = vocabulary, plain_specials
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.ranks = {bytes(map(characters.__getitem__, token)): number for token, number in model["model"]["vocab"].items()
                      if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.encode_special_tokens = self.plain
        return tokenizer

    @property
    def size(self) -> int:
        return max(*self.ranks.values(), *self.special.values()) + 1

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special=set() if self.plain else "all", disallowed_special=())
        except ValueError:  # a million white-space characters in a row exceed its stack
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
