"""BPE with word ends, encoded by dynamic programming over prefixes.

The merges of a word leave exactly one token at the end of each of its
prefixes.  For every prefix, an automaton over the vocabulary lists the tokens
that end there; the right one is the only one that stays next to the last token
of the prefix before it.  Back-pointers from the end of the word then give its
ids.  The time is in proportion to the length of the word, however long it is.

Two neighbouring tokens stay apart unless some merge joins a piece at the end
of the first with a piece at the start of the second while both still exist:
before either is merged further into its own token.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from varejo.llm.encoding import tokenizer_folder
from varejo.llm.hashing import text_slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: Splits normalised text into words; published with the vocabulary.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WHITE_SPACE = regex.compile(r"\s+")
CONTROLS = re.compile("[\x1c-\x1f]")
WORD_END = "</w>"
CACHED_WORDS = 200_000
CACHED_PAIRS = 1_000_000
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself
    if it is visible in Latin-1, else the next code point from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordPieces:
    """Encoder and decoder for one vocabulary file.

    A token is a string over 512 symbols: the letters of all bytes, and the same
    letters at the end of a word, shifted up by ``END``.
    """

    END = 0x10000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.names = {i: name for name, i in (self.ids | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.merges, self.parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[left, right] = rank
            self.parts.setdefault(left + right.removesuffix(WORD_END) + WORD_END * right.endswith(WORD_END),
                                  (left, right, rank))
        self.ends = ahocorasick.Automaton()
        for name in self.ids:
            key = self.symbols(name)
            if len(key) == 1 or name in self.parts:
                self.ends.add_word(key, (len(key), name))
        self.ends.make_automaton()
        self.words: dict[str, list[int]] = {}
        self.runs: dict[str, tuple[int, str, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def symbols(self, name: str) -> str:
        if name.endswith(WORD_END) and len(name) > len(WORD_END):
            name = name.removesuffix(WORD_END)
            return name[:-1] + chr(ord(name[-1]) + self.END)
        return name

    def edge(self, name: str, side: int) -> Iterator[tuple[str, int]]:
        """The pieces at the left (0) or right (1) edge of a token, and the rank
        of the merge that ends each of them."""
        until = NEVER
        while True:
            yield name, until
            if name not in self.parts:
                return
            *halves, until = self.parts[name]
            name = halves[side]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are side by side."""
        found = self.pairs.get((left, right))
        if found is None:
            starts = list(self.edge(right, 0))
            # At equal rank the merge further left comes first.
            found = not any(rank < until and rank <= limit for piece, until in self.edge(left, 1)
                            for start, limit in starts if (rank := self.merges.get((piece, start))) is not None)
            if len(self.pairs) < CACHED_PAIRS:
                self.pairs[left, right] = found
        return found

    def word(self, word: str) -> list[int]:
        """Ids of one word."""
        text = "".join([self.letters[b] for b in word.encode()])
        text = text[:-1] + chr(ord(text[-1]) + self.END)
        last: list[str | None] = [None] * len(text)
        for end, (length, name) in self.ends.iter(text):
            before = end - length
            if last[end] is None and (before < 0 or (last[before] and self.stay_apart(last[before], name))):
                last[end] = name
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(self.ids[last[end]])
            end -= len(self.symbols(last[end]))
        return ids[::-1]

    def written(self, run: str) -> tuple[int, str, str]:
        """Number of ids of a run between spaces, the ids in decimal and what they
        decode to; kept for frequent runs."""
        found = self.runs.get(run)
        if found is None:
            ids = []
            for word in WORD_PATTERN.findall(run):
                own = self.words.get(word)
                if own is None:
                    own = self.word(word)
                    if len(self.words) < CACHED_WORDS:
                        self.words[word] = own
                ids += own
            found = len(ids), "".join([f" {i}" for i in ids]), "".join([f" {self.names[i]}" for i in ids])
            if len(self.runs) < CACHED_WORDS:
                self.runs[run] = found
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of ids of a text, the ids in decimal and what they decode to,
        both joined by spaces."""
        found = []
        for part in self.split_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append((1, f" {self.special[part]}", f" {part}"))
                continue
            plain = unicodedata.normalize("NFC", part)
            # Letter by letter: no letter's lower case depends on its neighbours.
            plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
            # str.split() also splits at four control characters that are no white space.
            runs = WHITE_SPACE.split(plain) if CONTROLS.search(plain) else plain.split()
            found += map(self.written, runs)
        counts, ids, names = zip(*found) if found else ((), (), ())
        return sum(counts), "".join(ids)[1:], "".join(names)[1:]


@lru_cache(maxsize=1)
def word_pieces(path: str) -> WordPieces:
    """One encoder for each Python worker, kept between tasks."""
    return WordPieces(path)


def encode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every text, row by row.

    ``ids`` are decimal and joined by spaces; ``decoded`` joins their strings in
    the vocabulary by spaces, word ends included.  Strings of special tokens in a
    text become those tokens.  Null and empty texts have no tokens; repeated and
    null doc_ids keep their rows; other columns are not read.  ``folder`` holds
    the vocabulary, by default the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_folder(folder), VOCABULARY_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(path)
        for batch, texts in text_slices(batches):
            found = zip(*map(pieces.encode, texts.to_pylist()))
            columns = [pa.array(c, kind) for c, kind in zip(found, (pa.int64(), pa.string(), pa.string()))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids", "decoded"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_tokens long, ids string, decoded string")
