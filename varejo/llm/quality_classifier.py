"""Text quality from compression with two dictionaries.

One zstandard dictionary is built from good labelled text, one from bad.  A
text that the good dictionary compresses better reads like good text.  The
difference of the two compressed sizes, relative to the larger one, and how
far the text compresses at all become a probability by logistic calibration
on labelled rows that built neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm.hashing import text_slices

CHUNK_BYTES = 2000
DICTIONARY_BYTES = 110_000
LEVEL = 3


def chunks(text: str) -> list[bytes]:
    """The whole text in pieces that a dictionary still helps with."""
    data = text.encode()
    return [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


@dataclass
class QualityModel:
    """Two dictionaries and the calibration of their sizes."""

    good: bytes = b""
    bad: bytes = b""
    repetitive: float = 0.0
    centre: list[float] = field(default_factory=lambda: [0.0, 0.0])
    scale: list[float] = field(default_factory=lambda: [1.0, 1.0])
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    @property
    def fitted(self) -> bool:
        """Whether the model knows good and bad texts."""
        return bool(self.good and self.bad)

    def features(self, texts: list[str]) -> np.ndarray:
        """Normalised size difference, and how much further than usual for good
        text the text compresses."""
        rows = np.zeros((len(texts), 2))
        if not self.fitted:
            return rows
        good, bad = compressor(self.good).compress, compressor(self.bad).compress
        for row, text in zip(rows, texts):
            parts = chunks(text)
            if parts:
                small, large = sum(len(good(p)) for p in parts), sum(len(bad(p)) for p in parts)
                row[0] = (large - small) / max(large, small)
                row[1] = min(0.0, small / sum(map(len, parts)) - self.repetitive)
        return rows

    def score(self, texts: list[str]) -> np.ndarray:
        scaled = (self.features(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:2] + self.weights[2], -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression with a slight ridge, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x.T * (p * (1 - p) + 1e-9)) @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.01 * w)
    return w.tolist()


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, text_chunks: int = 8) -> QualityModel:
    """Fits the model on ``labels`` (doc_id, quality 0 or 1).

    Uses at most ``sample_rows`` labelled rows of each class, chosen by a hash
    of doc_id, and of each at most ``text_chunks`` evenly spread pieces of 2,000
    bytes for the dictionaries.  Labels without a text or with another quality
    are ignored.  The only text of a class is halved, for its dictionary and for
    the calibration.  If a class is missing, the model is not ``fitted`` and
    every text scores the share of good labels (0.5 without any).
    """
    rows = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null").distinct()
    order = F.xxhash64("doc_id")
    picked = [rows.where(F.col("quality") == q).orderBy(order, "doc_id").limit(sample_rows) for q in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    found = (docs.select("doc_id", "text").where("text <> ''").join(sample, "doc_id")
             .select("doc_id", "quality", "text").toPandas().sort_values(["doc_id", "text"]))
    order = np.random.default_rng(0).permutation(len(found))
    texts, quality = found["text"].to_numpy()[order], found["quality"].to_numpy()[order]
    if len(set(quality)) < 2:
        share = quality.mean() if len(quality) else 0.5
        odds = np.log(np.clip(share, 1e-6, 1 - 1e-6) / np.clip(1 - share, 1e-6, 1))
        return QualityModel(weights=[0.0, 0.0, float(odds)])
    for q in (0, 1):
        own = np.flatnonzero(quality == q)
        if len(own) == 1:
            text = texts[own[0]]
            half = (len(text) + 1) // 2
            texts[own[0]] = text[:half]
            texts, quality = np.append(texts, text[half:] or text), np.append(quality, q)
    build = np.zeros(len(texts), bool)
    for q in (0, 1):
        build[np.flatnonzero(quality == q)[::2]] = True
    dictionaries = []
    for q in (1, 0):
        parts = []
        for text in texts[build & (quality == q)]:
            every = chunks(text)
            parts += every[::max(1, -(-len(every) // text_chunks))]
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, parts)) // 4))
        try:
            dictionaries.append(zstandard.train_dictionary(size, parts).as_bytes())
        except zstandard.ZstdError:
            dictionaries.append(b"".join(parts)[:DICTIONARY_BYTES])
    model = QualityModel(*dictionaries)
    texts, quality = texts[~build], quality[~build]
    good = compressor(model.good).compress
    ratios = [sum(map(len, map(good, chunks(t)))) / len(t.encode()) for t in texts[quality == 1] if t]
    model.repetitive = float(np.quantile(ratios, 0.02)) if ratios else 0.0
    x = model.features(texts.tolist())
    model.centre, model.scale = x.mean(0).tolist(), (x.std(0) + 1e-6).tolist()
    model.weights = calibrate((x - model.centre) / model.scale, quality)
    return model


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of every whole text in a
    new last column; null texts score like empty ones."""
    kept = [c for c in docs.columns if c != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.record_batch([*batch.columns, pa.array(model.score(texts.to_pylist()))], [*kept, column])

    schema = docs.select(*kept).schema.add(column, "double")
    return docs.select(*kept).mapInArrow(run, schema)
