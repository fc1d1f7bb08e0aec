"""Mixture-controlled packing of tokenised documents into fixed windows.

Each source is a queue of tokens.  In every round a queue earns its target
share of a window and hands over what it has earned in whole tokens; the
fraction stays as its deficit for the next round.  What a queue has handed
over after any number of rounds is therefore a closed formula, so each task
places its own documents and deficits carry over between windows and tasks
without any task waiting for another.  When a queue runs dry the others share
its part.  Rounds follow each other without gaps, so only the last window of
the corpus can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.components import saved
from varejo.llm.encoding import encoder, tokenizer_folder
from varejo.llm.hashing import text_slices

END_OF_DOCUMENT = 0
SHARES = 1 << 16


@dataclass
class Rounds:
    """What each queue has handed over after every round: within a phase
    (rounds between two queues running dry) it grows by a fixed share."""

    window: int
    first: np.ndarray
    served: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def plan(cls, totals: list[int], shares: list[float], window: int) -> Rounds:
        weights = [max(1, round(SHARES * s / sum(shares))) if t else 0 for t, s in zip(totals, shares)]
        at, served = 0, [0] * len(totals)
        first, served_at, weights_at = [], [], []
        while any(weights):
            first.append(at)
            served_at.append(served)
            weights_at.append(weights)
            every = sum(weights)
            rounds = min(-(-(t - s) * every // (window * w)) for t, s, w in zip(totals, served, weights) if w)
            served = [min(t, s + rounds * window * w // every) for t, s, w in zip(totals, served, weights)]
            at += rounds
            weights = [w if s < t else 0 for t, s, w in zip(totals, served, weights)]
        first.append(at)
        served_at.append(served)
        weights_at.append([0] * len(totals))
        return cls(window, np.array(first), np.array(served_at, np.int64).reshape(len(first), -1),
                   np.array(weights_at, np.int64).reshape(len(first), -1), np.array(totals, np.int64))

    def handed(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has handed over after ``rounds`` rounds."""
        phase = np.searchsorted(self.first, rounds, "right") - 1
        every = np.maximum(1, self.weights.sum(1))[phase]
        more = (rounds - self.first[phase]) * self.window * self.weights[phase, queue] // every
        return np.minimum(self.totals[queue], self.served[phase, queue] + more)

    def round_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The round in which a queue hands over its n-th token."""
        low, high = np.zeros(len(token), np.int64), np.full(len(token), self.first[-1], np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            later = self.handed(queue, middle + 1) <= token
            low, high = np.where(later, middle + 1, low), np.where(later, high, middle)
        return low

    def place(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cuts runs of queue tokens at rounds and windows.

        Returns for each piece the run it belongs to, its start in the run, its
        length and its position in the packed stream.
        """
        low, high = self.round_of(queue, start), self.round_of(queue, start + length - 1)
        run = np.repeat(np.arange(len(queue)), high - low + 1)
        rounds = np.arange(len(run)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[run]
        own = queue[run]
        begins, ends = self.handed(own, rounds), self.handed(own, rounds + 1)
        place = np.zeros(len(run), np.int64)
        for q in range(len(self.totals)):
            place += np.where(q < own, self.handed(q, rounds + 1), self.handed(q, rounds))
        begin, end = np.maximum(begins, start[run]), np.minimum(ends, (start + length)[run])
        place += begin - begins
        keep = end > begin
        run, begin, end, place = run[keep], begin[keep], end[keep], place[keep]
        windows = (place + end - begin - 1) // self.window - place // self.window + 1
        piece = np.repeat(np.arange(len(run)), windows)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = np.maximum(place[piece], (place[piece] // self.window + nth) * self.window)
        last = np.minimum((place + end - begin)[piece], (place[piece] // self.window + nth + 1) * self.window)
        return run[piece], (begin - start[run])[piece] + first - place[piece], last - first, first


@dataclass
class Mixture:
    """Rounds over any number of queues.  More than ``width`` are dealt to as
    many groups; the rounds of a group fill what it hands over in one round of
    the whole, so every queue keeps its share of each window."""

    rounds: Rounds
    groups: list[Mixture]
    group: np.ndarray
    inside: np.ndarray

    @classmethod
    def plan(cls, totals: list[int], shares: list[float], window: int, width: int) -> Mixture:
        group, inside = np.zeros((2, len(totals)), np.int64)
        if len(totals) <= width:
            return cls(Rounds.plan(totals, shares, window), [], group, inside)
        # Queues that run dry at about the same time share a group, and leave their part to the others together.
        order = sorted(range(len(totals)), key=lambda q: totals[q] / max(shares[q], 1e-9))
        members = [m.tolist() for m in np.array_split(order, width)]
        for n, queues in enumerate(members):
            group[queues], inside[queues] = n, np.arange(len(queues))
        parts = [sum(shares[q] for q in queues) for queues in members]
        groups = [cls.plan([totals[q] for q in queues], [shares[q] for q in queues],
                           max(1, round(window * part / sum(parts))), width) for queues, part in zip(members, parts)]
        return cls(Rounds.plan([sum(totals[q] for q in queues) for queues in members], parts, window), groups, group, inside)

    def place(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``Rounds.place``."""
        if not self.groups or not len(queue):
            return self.rounds.place(queue, start, length)
        found = []
        for n in np.unique(self.group[queue]).tolist():
            own = np.flatnonzero(self.group[queue] == n)
            run, begin, size, place = self.groups[n].place(self.inside[queue[own]], start[own], length[own])
            found.append((own[run], begin, size, place, np.full(len(run), n)))
        run, begin, size, place, group = map(np.concatenate, zip(*found))
        new = np.ones(len(run), bool)
        new[1:] = (run[1:] != run[:-1]) | (begin[1:] != (begin + size)[:-1]) | (place[1:] != (place + size)[:-1])
        first = np.flatnonzero(new)
        piece, more, length, at = self.rounds.place(group[first], place[first], np.add.reduceat(size, first))
        return run[first][piece], begin[first][piece] + more, length, at


def tokenise(docs: DataFrame, source: str, folder: str) -> DataFrame:
    """Ids of every document with the end-of-document id, and where they start
    among the tokens of the same source in the same task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), {}
        for batch, texts in text_slices(batches):
            encode, ids, starts = encoder(folder).encode, [], []
            sources = batch.column("source").to_pylist()
            for name, text in zip(sources, texts.to_pylist()):
                found = np.frombuffer(encode(text), np.uint32)
                if len(found) and found.max() > 0xFFFF:
                    raise ValueError("the vocabulary has ids above 65535")
                ids.append(np.append(found, END_OF_DOCUMENT).astype(np.uint16).tobytes())
                starts.append(before.get(name, 0))
                before[name] = starts[-1] + len(found) + 1
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int64()),
                                   pa.array(starts, pa.int64()), pa.array([len(i) // 2 for i in ids], pa.int64()),
                                   pa.array(ids, pa.binary())],
                                  ["doc_id", "source", "part", "first", "doc_tokens", "ids"])

    return docs.select("doc_id", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, part long, first long, "
             "doc_tokens long, ids binary")


def pack(docs: DataFrame, window: int = 1024, shares: dict[str, float] | None = None, source: str = "source",
         max_queues: int = 32, folder: str | None = None) -> DataFrame:
    """Packs all documents into windows of ``window`` tokens.

    ``shares`` gives target proportions by source; by default every window
    mirrors the whole corpus.  Every source has its own queue; those that
    ``shares`` does not name keep their share of the corpus.  More than
    ``max_queues`` sources are mixed in groups.  The driver holds the list of
    sources.  Null sources and the empty source are one source; null texts are
    empty documents, which still have their end-of-document id.

    Returns one row for each piece of a document: doc_id, start (its document's
    tokens before it), length, doc_tokens, ids (little-endian unsigned 32-bit),
    sequence_id and offset in that sequence.
    """
    tokens = saved(tokenise(docs, source, tokenizer_folder(folder)), "tokens")
    parts = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    sizes = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names = sorted(sizes)
    number = {name: n for n, name in enumerate(names)}
    named = {n: shares[n] for n in names if n in shares} if shares else {}
    scale = sum(named.values()) / sum(sizes[n] for n in named) if named else 1
    mixture = Mixture.plan([sizes[n] for n in names], [named.get(n, scale * sizes[n]) for n in names], window, max_queues)

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                queues = np.array([number[name] for name in rows.column("source").to_pylist()], np.int64)
                starts, lengths = (rows.column(c).to_numpy() for c in ("start", "doc_tokens"))
                doc, start, length, place = mixture.place(queues, starts, lengths)
                ids = [np.frombuffer(i, np.uint16).astype("<u4").tobytes() for i in rows.column("ids").to_pylist()]
                pieces = [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(lengths[doc]), pa.array(pieces, pa.binary()), pa.array(place // window),
                     pa.array(place % window)],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    placed = tokens.join(bases, ["source", "part"]).select(
        "doc_id", "source", (F.col("base") + F.col("first")).alias("start"), "doc_tokens", "ids")
    return placed.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                  "doc_tokens long, ids binary, sequence_id long, offset long")


def sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """(sequence_id, length, ids): whole training sequences, the last padded
    with zero ids to ``window`` tokens."""
    joined = F.expr("aggregate(array_sort(collect_list(struct(offset, ids))), cast('' as binary), (a, x) -> a || x.ids)")
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids")).select(
        "sequence_id", "length", F.rpad("ids", 4 * window, F.lit(b"\0")).alias("ids"))
