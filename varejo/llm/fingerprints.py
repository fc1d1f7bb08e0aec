"""Document fingerprints from prefix polynomial hashes.

The prefix array H of a text holds the hash of each of its beginnings modulo
2^64.  The difference of two entries, shifted by a power of the base, is the
hash of the span between them, so any two spans compare in one step and the
longest common extension of two positions is found by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.hashing import GRAM_BASE, U64, inverse, mix, powers, text_slices

SPAN = 12
SLOTS = 64
EMPTY = "----"


class Prefixes:
    """Prefix array over the code points of one text."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64)
        self.length = len(points)
        self.sums = np.zeros(self.length + 1, U64)
        values = (points + U64(1)) * U64(0x9E3779B97F4A7C15)
        np.cumsum((values ^ (values >> U64(29))) * powers(GRAM_BASE, self.length), dtype=U64, out=self.sums[1:])

    def span(self, start: int, length: int) -> int:
        """Hash of a span; equal spans have equal hashes wherever they stand."""
        shift = int(powers(inverse(GRAM_BASE), start + 1)[start])
        return (int(self.sums[start + length]) - int(self.sums[start])) * shift % (1 << 64)

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length."""
        n = max(0, self.length - length + 1)
        return (self.sums[length:length + n] - self.sums[:n]) * powers(inverse(GRAM_BASE), n)

    def common_extension(self, start: int, other: Prefixes, at: int) -> int:
        """Code points that agree from ``start`` here and ``at`` there on."""
        low, high = 0, min(self.length - start, other.length - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(at, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(prefixes: Prefixes) -> str:
    """Hash of the whole text, then 64 slots of four hex digits: in each the
    smallest hash of the 12-character spans that fall into it.  Texts under 12
    characters are one span; unused slots read "----"."""
    whole = prefixes.spans(prefixes.length)[:1] if prefixes.length else prefixes.sums[:1]
    spans = np.sort(mix(prefixes.spans(SPAN) if prefixes.length >= SPAN else whole[:prefixes.length]))
    first = np.searchsorted(spans >> U64(58), np.arange(SLOTS + 1, dtype=U64))
    used = first[:-1] < first[1:]
    lowest = np.zeros(SLOTS, U64)
    lowest[used] = spans[first[:-1][used]]
    digits = (mix(lowest) & U64(0xFFFF)).astype(">u2").tobytes().hex()
    slots = [digits[4 * i:4 * i + 4] if u else EMPTY for i, u in enumerate(used.tolist())]
    return f"{int(whole[0]):016x}" + "".join(slots)


def likeness(one: str, two: str) -> float:
    """Share of used slots that agree: an estimate of the Jaccard similarity of
    the texts' spans, 1 for equal fingerprints."""
    if one == two:
        return 1.0
    pairs = [(one[i:i + 4], two[i:i + 4]) for i in range(16, len(one), 4)]
    used = [(a, b) for a, b in pairs if a != EMPTY or b != EMPTY]
    return sum(a == b for a, b in used) / len(used) if used else 0.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, fingerprint) of every text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = [(p.length, fingerprint(p)) for p in map(Prefixes, texts.to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([f for _, f in found], pa.string())], ["doc_id", "n_chars", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_chars long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (place, shown, doc_id, text) dealt over ranges of descending doc_id,
    each range followed by the first row of the next one (``shown`` false), and
    the last by the first row of all.  Null ids come last."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges))) if ranges > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.percentile_approx(order, shares, 100 * ranges), F.max(order)).first()
    about, top = np.unique(np.array(found[0] or [], np.int64)), found[1]

    def largest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch.column("key").to_numpy())
            if len(keys):
                last = np.flatnonzero(np.diff(np.searchsorted(about, keys), append=len(about) + 1))
                yield pa.record_batch([pa.array(np.searchsorted(about, keys[last])), pa.array(keys[last])],
                                      ["place", "key"])

    # Quantiles are computed in doubles, so a large one is no stored id: each
    # range ends at the largest id stored within it.
    ends = docs.select(order.alias("key")).mapInArrow(largest, "place long, key long").groupBy("place").agg(F.max("key"))
    bounds = np.array(sorted(r[1] for r in ends.collect()), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            own = np.searchsorted(bounds, keys)
            edge = np.flatnonzero(np.isin(keys, bounds))
            first = np.flatnonzero(keys == top)
            rows = np.concatenate([np.arange(len(keys)), edge, first])
            place = np.concatenate([own, own[edge] + 1, np.zeros(len(first), np.int64)])
            shown = np.arange(len(rows)) < len(keys)
            wrap = np.arange(len(rows)) >= len(keys) + len(edge)
            yield pa.record_batch([pa.array(place.astype(np.int32)), pa.array(shown), pa.array(wrap),
                                   *batch.take(pa.array(rows)).columns], ["place", "shown", "wrap", "key", "doc_id", "text"])

    key = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(order.alias("key"), "doc_id", "text").mapInArrow(
        deal, f"place int, shown boolean, wrap boolean, key long, doc_id {key}, text string")
    return (dealt.repartitionById(len(bounds) + 1, F.col("place"))
            .sortWithinPartitions(F.desc("shown"), "wrap", F.desc("key"), F.desc("text"))
            .select("shown", "doc_id", "text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, to measure how well
    they tell changed texts from other ones.

    The edited text has its last third (rounded down) replaced by as many of
    the first code points of the next text in descending order of doc_id; after
    the last comes the first.  Rows of equal doc_id follow in descending order
    of text; null ids come last, null texts are empty.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited and to the next text),
    and common_prefix: code points up to the first edit, by binary search.
    """
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "common_prefix"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch, texts in text_slices(batches):
            out = []
            for shown, doc, text in zip(batch.column("shown").to_pylist(), batch.column("doc_id").to_pylist(),
                                        texts.to_pylist()):
                own = Prefixes(text)
                mark = fingerprint(own)
                if last:
                    out.append(compare(*last, text, mark))
                last = (doc, text, own, mark) if shown else None
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names)

    def compare(doc, text, own, mark, following, following_mark):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        other = Prefixes(edited)
        edited_mark = fingerprint(other)
        return (doc, own.length, edited, mark, edited_mark, likeness(mark, edited_mark),
                likeness(mark, following_mark), own.common_extension(0, other, 0))

    key = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(
        run, f"doc_id {key}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, common_prefix long")
