"""Token ids of texts by BPE vocabularies that drop white space, with every distinct word encoded once."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from .byte_encoder import byte_characters
from .ragged import pick, starts_of

MOST_WORDS = 1 << 19  # distinct words a task remembers

# How the vocabulary's lower-cased texts are split before merging, and the same for words of Latin letters and ASCII
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORD = re.compile(r"[\x01-\x7fÀ-ÖØ-öø-įĲ-ž]*")
LATIN_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^\t-\r a-z0-9ß-öø-ž]+")
WORD_END = "</w>"


class LatinWords:
    """Encodes words of Latin letters and ASCII by the tiktoken library, several times as fast as the vocabulary's own.

    A zero byte stands for the end of a piece in the texts and in the tokens. Pairs with it have the
    lowest ids, so it joins the letter before it first, as the vocabulary wants it.
    """

    def __init__(self, model: dict) -> None:
        characters = byte_characters()
        ranks = {bytes(map(characters.__getitem__, token.removesuffix(WORD_END))) + b"\0" * token.endswith(WORD_END): number
                 for token, number in model["model"]["vocab"].items()}
        self.space = ranks[b" "]  # no token of a word, so it can stand between words
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\s\x00]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    def takes(self, word: str) -> bool:
        """Special tokens such as <|endoftext|> are left to the vocabulary's library."""
        return LATIN_WORD.fullmatch(word) is not None and "<|" not in word

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        marked = LATIN_PIECE.sub("\\g<0>\0", " ".join(words).lower()) + " "
        ids = self.encoding.encode_to_numpy(marked, disallowed_special=()).astype(np.int64)
        spaces = np.flatnonzero(ids == self.space)
        return np.delete(ids, spaces), np.diff(spaces, prepend=-1) - 1


class WordEncoder:
    """Encodes texts word by word; ``vocabulary`` is a tokenizers file as text.

    New words are encoded together in one text; the tokens' offsets tell them apart again.
    """

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary, model = vocabulary, json.loads(vocabulary)
        steps = (model["pre_tokenizer"] or {}).get("pretokenizers", ())
        self.latin = LatinWords(model) if any(step.get("pattern") == {"Regex": PATTERN} for step in steps) else None
        self.forget()

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def forget(self) -> None:
        self.code: dict[str, int] = {}
        self.ids, self.starts = np.array([], np.int64), np.array([0], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.library.encode(" ".join(words), add_special_tokens=False)
        word_starts = starts_of(np.array([len(word) + 1 for word in words], np.int64))
        token_starts = np.array([start for start, _ in found.offsets], np.int64)
        return np.array(found.ids, np.int64), np.diff(np.searchsorted(token_starts, word_starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        if len(self.code) > MOST_WORDS:
            self.forget()
        cut = pc.ascii_split_whitespace(texts)
        found = cut.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in words if word not in self.code]
        plain = list(filter(self.latin.takes, new)) if self.latin else []
        others = list(set(new).difference(plain))
        for known, encode in ((plain, self.latin and self.latin.encode), (others, self.encode_words)):
            if known:
                self.code.update(zip(known, range(len(self.code), len(self.code) + len(known))))
                ids, counts = encode(known)
                self.ids = np.concatenate([self.ids, ids])
                self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        codes = np.fromiter(map(self.code.__getitem__, words), np.int64, len(words))[found.indices.to_numpy()]
        ids, lengths = pick(self.ids, self.starts, codes)
        return ids, np.diff(starts_of(lengths)[starts_of(cut.value_lengths().to_numpy())])
