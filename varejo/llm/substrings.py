"""Removal of long word passages that an earlier document has too.

Rabin-Karp hashes of every window of fixed length are compared over the whole
corpus.  Equal windows have the same smallest inner 8-word hash, their anchor.
A first pass finds the anchors that several documents have; only windows with
such an anchor can repeat, and only they are shuffled, dealt by anchor so that
neighbouring windows stay together.  Repeated windows merge into maximal
intervals, which are cut from the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.components import saved
from varejo.llm.hashing import U64, split_words, text_slices, window_hashes

ANCHOR_WORDS = 8


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: its smallest hash of ``ANCHOR_WORDS`` words."""
    inner = min(ANCHOR_WORDS, window)
    low, width, want = window_hashes(hashes, inner), 1, window - inner + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        width += step
    return low


def runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run; ``breaks`` marks where one begins."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows also occur in a smaller document of these rows."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    first, length = runs(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else (order, order)
    out = np.zeros(len(h), bool)
    out[order] = d > np.repeat(d[first], length)
    return out


def intervals(docs: np.ndarray, rows: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Columns doc, row, start, end of the words that consecutive windows cover."""
    order = np.lexsort((starts, rows, docs))
    docs, rows, starts = docs[order], rows[order], starts[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + window)
    first, length = runs(new)
    return np.stack([docs[first], rows[first], starts[first], starts[first + length - 1] + window], 1)


def shared_anchors(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, anchors): for each text its anchors that occur in another
    document too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = split_words(texts)
            found = [np.unique(window_anchors(words.hashes[i:j], window))
                     for i, j in zip(words.bounds[:-1], words.bounds[1:])]
            row = pa.array(np.repeat(np.arange(len(found)), [len(a) for a in found]))
            yield pa.record_batch([batch.column("doc_id").take(row), batch.column("row").take(row),
                                   pa.array(np.concatenate(found).astype(np.int64))], ["doc_id", "row", "anchor"])

    anchors = saved(rows.mapInArrow(run, "doc_id long, row long, anchor long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return (anchors.join(shared.where("low < high").select("anchor"), "anchor")
            .groupBy("doc_id", "row").agg(F.collect_set("anchor").alias("anchors")))


def repeated_intervals(rows: DataFrame, window: int) -> DataFrame:
    """(doc_id, row, start, end): word intervals covered by windows that also
    start in a document with a smaller doc_id.

    A task settles windows among its own documents first and passes on only
    those of the smallest one, so a passage that very many documents share
    reaches its target as one row from each task.
    """
    targets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            words = split_words(texts)
            docs, keys = (batch.column(c).to_numpy() for c in ("doc_id", "row"))
            parts = []
            for n, (i, j, anchors) in enumerate(zip(words.bounds[:-1], words.bounds[1:],
                                                    batch.column("anchors").to_pylist())):
                own = window_anchors(words.hashes[i:j], window)
                at = np.flatnonzero(np.isin(own, np.array(anchors, np.int64).astype(U64)))
                parts.append((np.full(len(at), n), at, own[at], window_hashes(words.hashes[i:j], window)[at]))
            doc, start, anchor, hashes = (np.concatenate(c) for c in zip(*parts))
            gone = repeated(hashes, docs[doc])
            settled = np.array_split(intervals(docs[doc[gone]], keys[doc[gone]], start[gone], window), targets)
            doc, start, anchor, hashes = (c[~gone] for c in (doc, start, anchor, hashes))
            target = (anchor % U64(targets)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            cuts = np.searchsorted(target[order], np.arange(targets + 1))
            out = []
            for t in range(targets):
                o = order[cuts[t]:cuts[t + 1]]
                if len(o) or len(settled[t]):
                    first, length = runs(np.concatenate(([True], (np.diff(start[o]) != 1) | (np.diff(doc[o]) != 0)))
                                         if len(o) else np.zeros(0, bool))
                    head = o[first]
                    table = np.stack([docs[doc[head]], keys[doc[head]], start[head], length], 1)
                    out.append((t, hashes[o].tobytes(), table.tobytes(), settled[t].tobytes()))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["target", "hashes", "runs", "settled"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tables, done = [], [], []
        for batch in batches:
            for h, table, settled in zip(*(batch.column(c).to_pylist() for c in ("hashes", "runs", "settled"))):
                hashes.append(np.frombuffer(h, U64))
                tables.append(np.frombuffer(table, np.int64).reshape(-1, 4))
                done.append(np.frombuffer(settled, np.int64).reshape(-1, 4))
        if hashes:
            table = np.concatenate(tables)
            docs, keys, start, length = table.T
            run = np.repeat(np.arange(len(table)), length)
            start = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length)
            gone = repeated(np.concatenate(hashes), docs[run])
            run, start = run[gone], start[gone]
            found = np.concatenate([*done, intervals(docs[run], keys[run], start, window)])
            yield pa.record_batch([pa.array(c) for c in found.T], ["doc_id", "row", "start", "end"])

    marked = rows.join(shared_anchors(rows, window), ["doc_id", "row"])
    packed = marked.select("doc_id", "row", "text", "anchors").mapInArrow(
        send, "target long, hashes binary, runs binary, settled binary")
    return packed.repartitionById(targets, F.col("target").cast("int")).mapInArrow(
        settle, "doc_id long, row long, start long, end long")


def without_words(text: bytes, parts: list) -> bytes:
    """``text`` without the words from ``start`` up to ``end`` of each part, and
    without the white space after them."""
    places = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", text)] + [len(text)]
    kept, at = [], 0
    for part in sorted(parts, key=lambda p: p["start"]):
        kept.append(text[at:places[part["start"]]])
        at = max(at, places[part["end"]])
    return b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, window: int = 50, layout: bool = False) -> DataFrame:
    """``docs`` with three more columns: n_words, n_removed and kept_text, the
    words that stay, joined by one space, or with ``layout`` by the white space
    that the text has there, so that lines and paragraphs stay.

    A word goes when a window of ``window`` words that covers it also starts in
    a document with a smaller doc_id; windows are judged on the texts as given.
    Words are case-sensitive and end at white space.  Null texts have no words.
    Rows of equal doc_id don't count as earlier ones for each other; rows
    without doc_id keep all words and don't count for others.  Columns of
    ``docs`` with the new names are replaced.
    """
    new = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*new)
    key = F.xxhash64("text")
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), key.alias("row"), "text")
    cuts = saved(repeated_intervals(rows, window), "intervals").groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("cut_doc"), F.col("row").alias("cut_row"), "cuts")
    joined = docs.join(cuts, (F.col("doc_id") == F.col("cut_doc")) & (key == F.col("cut_row")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            out = []
            for text, parts in zip(texts.to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                text = text.encode()
                words = kept = text.split()
                if parts:
                    text = without_words(text, parts)
                    kept = text.split()
                out.append((len(words), len(words) - len(kept), (text if layout else b" ".join(kept)).decode()))
            columns = zip(*out)
            yield pa.record_batch([*batch.columns[:-1], *(pa.array(c) for c in columns)], names)

    names = [*docs.columns, *new]
    schema = docs.schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.drop("cut_doc", "cut_row").mapInArrow(cut, schema)
