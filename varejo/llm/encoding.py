"""Fast exact byte-level BPE encoding inside Spark tasks.

The split pattern never joins characters across a single space that follows a
visible character, so the text between such spaces encodes on its own.  A
bounded cache per Python worker keeps the ids of frequent pieces; the rest goes
through the tokenizer library.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: Splits text before merging; published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_PIECES = 200_000
SPACE_BEFORE_SPACE = re.compile(r" \s")
LONG_SPACE = re.compile(r"\s{1000}")


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_ranks(folder: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def long_word_tokenizer(folder: str) -> Tokenizer:
    """The library whose time and memory stay in proportion to the length even of
    a single endless word or run of white space."""
    tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def long_word_ids(folder: str, text: str) -> bytes:
    return array("I", long_word_tokenizer(folder).encode(text, add_special_tokens=False).ids).tobytes()


class Encoder(dict):
    """Encodes texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder
        self.library = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(folder),
                                         special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.library.encode_ordinary(" " + piece)).tobytes()
        if len(self) < CACHED_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text):
            return long_word_ids(self.folder, text)
        if SPACE_BEFORE_SPACE.search(text):
            return array("I", self.library.encode_ordinary(text)).tobytes()
        first, *rest = text.split(" ")
        return array("I", self.library.encode_ordinary(first)).tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """One encoder for each Python worker, kept between tasks."""
    return Encoder(folder)
