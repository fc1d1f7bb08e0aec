"""Collocations: phrases whose words occur together more often than apart.

Phrases of up to five words are counted in a trie over word ids, as HAT-tries
do: a container holds, unordered, everything below a short prefix and bursts
into one container for each next word only when that can pay off.

1. No phrase is more frequent than the pairs of neighbouring words in it.  Pairs
   are counted first, by short hashes; a bitmap of fixed size keeps those that may
   be frequent, and all others end a phrase.
2. A task reads a chunk of text, numbers its words and hashes every path of up to
   five words, so equal ones merge.  A full chunk spills: each subtree, the paths
   with the same first three words by hash, leaves as a run sorted by first word.
   Two-word phrases have subtrees of their own, so a very frequent pair is one
   entry a chunk, whatever follows it.
3. The runs of a subtree meet in one partition.  A container bursts once it holds
   as many occurrences as a phrase needs; no phrase below a smaller one can be
   frequent.  Counts are exact and no container is cut off.

Words and phrases are told apart by 64-bit hashes of the language and the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.components import saved
from varejo.llm.hashing import GRAM_BASE, U64, mix, split_words, text_slices

LONGEST = 5
CHUNK_WORDS = 1_500_000
FILTER_BITS = 25
RANKED_SHARES = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Punctuation that ends a piece, as line breaks do; no phrase goes across.
ENDS = ".,;:!?"
PLAIN = bytes.maketrans((UPPER + ENDS).encode(), (LOWER + "\n" * len(ENDS)).encode())
NO_LANG = "und"
#: Products of counts pass 64 bits; decimals keep all 38 digits.
SCORE = """cast(1000 * cast(a as decimal(18,0)) * cast(n as decimal(16,0)) as decimal(38,0))
           div cast(cast(l as decimal(18,0)) * cast(r as decimal(18,0)) as decimal(38,0))"""


def marked_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with its language, and the number of its piece."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).tobytes()),
                                             pa.py_buffer(bytes(data).translate(PLAIN)))
    words = split_words(plain)
    seeds = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in langs.unique().to_pylist()}
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashes = mix(words.hashes + np.array([seeds[lang] for lang in langs.to_pylist()], U64)[text])
    breaks = np.cumsum((words.data >= 10) & (words.data <= 13))
    return hashes, breaks[words.starts] + text if len(text) else text


def deeper(prefix: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of prefixes with one more word."""
    return mix(prefix * U64(GRAM_BASE) + words)


def packed(columns: np.ndarray) -> bytes:
    """Rows of unsigned 32-bit numbers, compressed byte by byte."""
    planes = columns.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 4, -1)
    return planes.transpose(0, 2, 1).copy().view(np.uint32)[:, :, 0]


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return deeper(deeper(np.zeros(max(len(hashes) - 1, 0), U64), hashes[:-1]), hashes[1:])


def frequent_pairs(docs: DataFrame, least: int, targets: int) -> np.ndarray:
    """One bit for each value of ``FILTER_BITS`` bits of a pair's hash: whether a pair
    with ``least`` occurrences has it.  4 MB, however many pairs there are; with
    very many frequent ones it only lets more of the others through."""

    def pack(codes: list[np.ndarray]) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(codes), return_counts=True)
        cuts = np.searchsorted(codes, np.arange(targets + 1, dtype=U64) << U64(32))
        runs = [packed(np.stack([np.diff(codes[i:j], prepend=codes[i] >> U64(32) << U64(32)), counts[i:j]]).astype(np.uint32))
                if j > i else None for i, j in zip(cuts[:-1], cuts[1:])]
        some = [t for t, run in enumerate(runs) if run]
        return pa.record_batch([pa.array(some, pa.int32()), pa.array([runs[t] for t in some], pa.binary())], ["target", "run"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = [], 0
        for batch, texts in text_slices(batches):
            hashes, piece = marked_words(texts, batch.column("lang"))
            pairs = pair_hashes(hashes)[piece[1:] == piece[:-1]]
            codes.append(((pairs >> U64(32)) * U64(targets) >> U64(32)) << U64(32) | pairs & U64(0xFFFFFFFF))
            total += len(pairs)
            if total > CHUNK_WORDS:
                yield pack(codes)
                codes, total = [], 0
        if total:
            yield pack(codes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [unpacked(run, 2) for batch in batches for run in batch.column("run").to_pylist()]
        if runs:
            keys, place = np.unique(np.concatenate([np.cumsum(r[0], dtype=np.int64) for r in runs]), return_inverse=True)
            total = np.bincount(place, np.concatenate([r[1] for r in runs]))
            yield pa.record_batch([pa.array(np.unique(keys[total >= least] >> (32 - FILTER_BITS)))], ["bit"])

    counted = docs.select("lang", "text").mapInArrow(count, "target int, run binary")
    bits = counted.repartitionById(targets, F.col("target")).mapInArrow(add, "bit long")
    found = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap.view(U64)


def frequent_runs(hashes: np.ndarray, piece: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in pairs that may be frequent, and how many of them follow each
    other in such pairs from there on, at most ``LONGEST``."""
    bit = (pair_hashes(hashes) & U64(0xFFFFFFFF)) >> U64(32 - FILTER_BITS)
    joined = (frequent[(bit >> U64(6)).astype(np.int64)] >> (bit & U64(63))) & U64(1) == 1
    joined &= piece[1:] == piece[:-1]
    last = np.flatnonzero(np.append(~joined, True)) if len(hashes) else piece
    left = np.repeat(last + 1, np.diff(last, prepend=-1)) - np.arange(len(hashes))
    kept = np.append(joined, False) | np.append(False, joined) if len(hashes) else piece == 0
    return hashes[kept], np.minimum(left, LONGEST).astype(np.uint8)[kept]


def spilled(hashes: np.ndarray, left: np.ndarray, targets: int) -> pa.RecordBatch:
    """All subtrees of a chunk as sorted runs: the hashes of a run's words, then
    its paths of word numbers with their counts, compressed by columns."""
    words, ids = np.unique(hashes, return_inverse=True)
    words = np.concatenate((np.zeros(1, U64), words))
    paths = np.zeros((LONGEST + 1, len(ids)), np.uint32)
    key, keys = np.zeros(len(ids), U64), {}
    for depth in range(LONGEST):
        n = max(len(ids) - depth, 0)
        paths[depth, :n] = np.where(left[:n] > depth, ids[depth:] + 1, 0)
        key = deeper(key, words[paths[depth]])
        if depth + 1 in (2, 3, LONGEST):
            keys[depth + 1] = key
    runs, dealt = [], []
    for rows, depth, prefix in ((left >= 2, 2, 2), (left >= 3, LONGEST, 3)):
        rows = np.flatnonzero(rows)
        _, first, counts = np.unique(keys[depth][rows], return_index=True, return_counts=True)
        run = paths[:, rows[first]]
        run[depth:] = 0
        run[-1] = counts
        runs.append(run)
        dealt.append((keys[prefix][rows[first]] >> U64(32)) * U64(targets) >> U64(32))
    run, dealt = np.concatenate(runs, axis=1), np.concatenate(dealt).astype(np.int64)
    order = np.argsort(dealt * len(words) + run[0], kind="stable")
    run, cuts = run[:, order], np.searchsorted(dealt[order], np.arange(targets + 1))
    rows, used, number = [], np.zeros(len(words), bool), np.zeros(len(words), np.uint32)
    for t in np.flatnonzero(np.diff(cuts)).tolist():
        own = run[:, cuts[t]:cuts[t + 1]].copy()
        used[own[:-1]] = True
        used[0] = True
        some = np.flatnonzero(used)
        number[some] = np.arange(len(some))
        own[:-1] = number[own[:-1]]
        used[some] = False
        rows.append((t, words[some[1:]].tobytes(), packed(own)))
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                           ["target", "words", "run"])


def burst(paths: np.ndarray, words: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases with at least ``least`` occurrences: word hashes, a row a phrase,
    and their counts."""
    pair = paths[2] == 0
    for held, depth, deepest in ((np.flatnonzero(pair), 2, 2), (np.flatnonzero(~pair), 3, LONGEST)):
        prefix = np.zeros(len(held), U64)
        for d in range(depth):
            prefix = deeper(prefix, words[paths[d, held]])
        while len(held):
            _, first, container = np.unique(prefix, return_index=True, return_inverse=True)
            total = np.bincount(container, paths[-1, held]).astype(np.int64)
            full = total >= least
            yield words[paths[:depth, held[first[full]]]].T, total[full]
            if depth == deepest:
                break
            open_ = full[container] & (paths[depth, held] != 0)
            held = held[open_]
            prefix = deeper(prefix[open_], words[paths[depth, held]])
            depth += 1


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(hashes, a): phrases of two to five words with ``least`` occurrences or
    more in one language, as word hashes.  ``docs`` has lang and text, no nulls."""
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least, targets))

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, total = [], 0
        for batch, texts in text_slices(batches):
            chunk.append(frequent_runs(*marked_words(texts, batch.column("lang")), frequent.value))
            total += len(chunk[-1][0])
            if total > CHUNK_WORDS:
                yield spilled(*map(np.concatenate, zip(*chunk)), targets)
                chunk, total = [], 0
        if total:
            yield spilled(*map(np.concatenate, zip(*chunk)), targets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs, before = [np.zeros(1, U64)], [], 0
        for batch in batches:
            for own, run in zip(batch.column("words").to_pylist(), batch.column("run").to_pylist()):
                paths = unpacked(run, LONGEST + 1)
                paths[:-1][paths[:-1] > 0] += before
                runs.append(paths)
                words.append(np.frombuffer(own, U64))
                before += len(words[-1])
        if runs:
            for phrases, counts in burst(np.concatenate(runs, axis=1), np.concatenate(words), least):
                yield pa.record_batch([pa.array(phrases.view(np.int64).tolist(), pa.list_(pa.int64())), pa.array(counts)],
                                      ["hashes", "a"])

    runs = docs.select("lang", "text").mapInArrow(spill, "target int, words binary, run binary")
    return runs.repartitionById(targets, F.col("target")).mapInArrow(merge, "hashes array<long>, a long")


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, f) of every word of ``docs`` (lang, text)."""
    words = F.explode(F.split(F.translate("text", UPPER, LOWER), r"[ \t.,;:!?\n\x0B\f\r]+"))
    return docs.select("lang", words.alias("word")).where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("f"))


def with_hashes(words: DataFrame) -> DataFrame:
    """``words`` (lang, word, f) with the ``hash`` that stands for each in phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "word"):
            hashes = marked_words(texts, batch.column("lang"))[0].view(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(hashes)], [*batch.schema.names, "hash"])

    return words.mapInArrow(run, "lang string, word string, f long, hash long")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language: lang, rank, phrase, a, l, r, n,
    score.

    Texts are lower-cased in A-Z and end at punctuation and line breaks; words
    stand between spaces and tabs.  A phrase of two to five words needs ``least``
    occurrences (a).  Cut into two parts with l and r occurrences among all n
    words of its language, it scores floor(1000 * a * n / (l * r)); the cut with
    the lowest score counts, the first of equal ones.  Phrases that only occur
    within one longer phrase are left out.  Order: score and a descending, phrase.

    A null lang reads as "und"; null and empty texts hold no words; repeated rows
    count again; an empty table gives no rows.  Other columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = saved(word_counts(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    known = saved(with_hashes(words.where(F.col("f") >= least)), "known-words")
    found = saved(frequent_phrases(docs, least), "phrases")
    spelled = (found.select("hashes", "a", F.posexplode("hashes").alias("at", "hash")).join(known, "hash")
               .groupBy("hashes", "a").agg(F.first("lang").alias("lang"),
                                           F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words")))
    phrases = saved(spelled.select("lang", "words", "a"), "spelled")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    counts = phrases.select("lang", part(1, size).alias("part"), "a").unionByName(
        known.select("lang", F.col("word").alias("part"), F.col("f").alias("a")))
    left = counts.withColumnsRenamed({"part": "left", "a": "l"})
    right = counts.withColumnsRenamed({"part": "right", "a": "r"})
    k = F.col("k")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", part(1, size).alias("phrase"), "a", "k", part(1, k).alias("left"), part(k + 1, size - k).alias("right"))
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                   "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    within = (phrases.where(size > 2).select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    kept = (scored.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # Each share of a language gives its best first, so no task ranks all phrases
    # of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))).orderBy(*order)
    first = kept.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
