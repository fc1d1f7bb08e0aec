"""Byte-level BPE encoding and decoding as recursive queries.

Each Spark task holds an in-process DuckDB with the merge table.  New words
enter it as token-position rows; a recursive query joins neighbouring tokens
with the merge table and contracts each word's leftmost pair of minimum rank
until no word has a pair left.  Decoding joins ids with their bytes and
aggregates them in order.  Ids of frequent words stay in a bounded cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from varejo.llm.encoding import (SPACE_BEFORE_SPACE, SPLIT_PATTERN, long_word_ids, read_ranks,
                                 tokenizer_folder)
from varejo.llm.hashing import text_slices

CACHED_WORDS = 300_000
QUERY_WORDS = 40_000
LONG_WORD = 1000
IDS = 1 << 32

MERGE_SQL = f"""
WITH RECURSIVE state(word, pos, next_pos, token, step) AS (
  SELECT word, pos, pos + 1, token, 0 FROM letters
  UNION ALL
  (WITH best AS (
     SELECT a.word, min(rank * {IDS} + a.pos) AS low, arg_min(b.pos, rank * {IDS} + a.pos) AS gone,
            arg_min(b.next_pos, rank * {IDS} + a.pos) AS after
     FROM state a JOIN state b ON a.word = b.word AND a.next_pos = b.pos
     JOIN merges ON pair = a.token * {IDS} + b.token
     GROUP BY a.word)
   SELECT word, pos, CASE WHEN pos = low % {IDS} THEN after ELSE next_pos END,
          CASE WHEN pos = low % {IDS} THEN low // {IDS} ELSE token END, step + 1
   FROM state JOIN best USING (word) WHERE pos <> gone))
SELECT word, list(token ORDER BY pos) AS ids
FROM state SEMI JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '') AS text
FROM (SELECT doc, piece FROM tokens JOIN vocabulary USING (id) ORDER BY doc, pos)
GROUP BY doc
"""


class BytePairs:
    """Encoder and decoder of one Python worker."""

    def __init__(self, folder: str):
        self.folder, self.ranks = folder, read_ranks(folder)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        ranks = self.ranks
        pairs = np.array([(ranks[t[:i]] * IDS + ranks[t[i:]], r) for t, r in ranks.items()
                          for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], np.int64)
        merges = pa.table({"pair": pairs[:, 0], "rank": pairs[:, 1]})
        vocabulary = pa.table({"id": pa.array(list(ranks.values()), pa.int32()),
                               "piece": [t.decode("latin-1") for t in ranks]})
        self.db.register("m", merges)
        self.db.register("v", vocabulary)
        self.db.execute("CREATE TABLE merges AS FROM m ORDER BY pair; CREATE TABLE vocabulary AS FROM v ORDER BY id")

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of words that are no tokens themselves."""
        data = [w.encode() for w in words]
        lengths = np.array([len(w) for w in data])
        letters = pa.table({
            "word": np.repeat(np.arange(len(data)), lengths),
            "pos": np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths),
            "token": self.letters[np.frombuffer(b"".join(data), np.uint8)]})
        self.db.register("letters", letters)
        ids = self.db.sql(MERGE_SQL).to_arrow_table()["ids"].combine_chunks()
        flat, ends = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy() * 4
        return [flat[i:j] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def learn(self, words: set[str]) -> None:
        """Encodes words that are not in the cache."""
        new = []
        for word in words.difference(self.words):
            token = self.ranks.get(word.encode())
            if token is not None:
                self.words[word] = token.to_bytes(4, "little")
            elif len(word) > LONG_WORD:
                self.words[word] = long_word_ids(self.folder, word)
            else:
                new.append(word)
        for at in range(0, len(new), QUERY_WORDS):
            part = new[at:at + QUERY_WORDS]
            self.words.update(zip(part, self.merge(part)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of every text."""
        plans, heads, tails = [], set(), set()
        for text in texts:
            if SPACE_BEFORE_SPACE.search(text):
                head, rest = self.split(text), []
            else:
                first, *rest = text.split(" ")
                head = self.split(first)
                tails.update(rest)
            heads.update(head)
            plans.append((head, rest))
        new = {chunk: self.split(" " + chunk) for chunk in tails.difference(self.chunks)}
        self.learn(heads.union(*new.values()) if new else heads)
        word, chunk = self.words.__getitem__, self.chunks.__getitem__
        self.chunks.update((c, b"".join(map(word, parts))) for c, parts in new.items())
        out = [b"".join(map(word, head)) + b"".join(map(chunk, rest)) for head, rest in plans]
        for cache in (self.words, self.chunks):
            for key in list(cache)[CACHED_WORDS:]:
                del cache[key]
        return out

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes of every sequence of ids."""
        lengths = np.array([len(i) // 4 for i in ids])
        total = int(lengths.sum())
        tokens = pa.table({"doc": np.repeat(np.arange(len(ids)), lengths), "pos": np.arange(total),
                           "id": np.frombuffer(b"".join(ids), "<u4").astype(np.int32)})
        self.db.register("tokens", tokens)
        found = self.db.sql(DECODE_SQL).to_arrow_table().to_pydict()
        texts = dict(zip(found["doc"], found["text"]))
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


@lru_cache(maxsize=1)
def byte_pairs(folder: str) -> BytePairs:
    return BytePairs(folder)


def encode(docs: DataFrame, folder: str | None = None, decoded: bool = False) -> DataFrame:
    """(doc_id, ids): the ids of every text, as little-endian unsigned 32-bit
    integers; null texts count as empty.  With ``decoded`` the bytes that the
    ids decode to follow as a third column.

    Words longer than 1,000 characters go through the tokenizer library, as the
    work of the recursive query grows with the square of a word's length.
    """
    folder = tokenizer_folder(folder)
    names = ["doc_id", "ids", "decoded"][:2 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            codec = byte_pairs(folder)
            ids = codec.encode(texts.to_pylist())
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(codec.decode(ids), pa.binary()))
            yield pa.record_batch(columns, names)

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, decoded): the bytes of every row's ``ids``."""
    folder = tokenizer_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = byte_pairs(folder).decode([i or b"" for i in rows.column("ids").to_pylist()])
                yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "decoded"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, decoded binary")
