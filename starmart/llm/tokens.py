"""Token ids of whole texts, computed inside tasks with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Name of the rank file inside the tokenizer folder, its split pattern and its one special token.
RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

#: The id written after each document.
END_ID = 1

#: Ids are unsigned 32-bit little-endian integers wherever they are stored as bytes.
ID_TYPE = np.dtype("<u4")

#: How many words a process remembers; a full memory is emptied, which costs time but changes nothing.
WORDS_KEPT = 400_000

#: Texts where a lone space doesn't always start a word: neighbouring white space or a special token.
IRREGULAR = re.compile(r"\s\s|<\|endoftext\|>|[\x1c-\x1f]")


class Encoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    Byte-level BPE never merges across the words its pattern finds, and a
    space between two visible characters always starts a word. Splitting there
    gives the ids of the whole text at the price of one lookup per known word.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        """The ids of a text or word without special tokens."""
        return array("I", self._bpe.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` followed by ``END_ID``; a missing or empty text has that id alone."""
        end = END_ID.to_bytes(4, "little")
        if not text:
            return np.frombuffer(end, dtype=ID_TYPE)
        if IRREGULAR.search(text):
            return np.array([*self._bpe.encode(text, allowed_special="all"), END_ID], dtype=ID_TYPE)
        first, *rest = text.split(" ")
        words, found = self._words, [self._encode(first)]
        for word in rest:
            ids = words.get(word)
            if ids is None:
                ids = self._encode(" " + word)
                if len(words) >= WORDS_KEPT:
                    words.clear()
                if len(word) <= 64:
                    words[word] = ids
            found.append(ids)
        found.append(end)
        return np.frombuffer(b"".join(found), dtype=ID_TYPE)


@lru_cache(maxsize=1)
def encoder(folder: str | None) -> Encoder:
    """One encoder per process; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"])


def encode_all(texts: Iterable[str | None], folder: str | None = None) -> Iterator[np.ndarray]:
    """The ids of each text, in order."""
    encode = encoder(folder).encode
    return map(encode, texts)
