"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are the distinct hashed words, word pairs and one-gap skip-grams of the
whole text. Per-coordinate learning rates let rare, telling words gain weight
quickly, and the L1 term keeps all other weights at exactly zero, so the model
that is broadcast for scoring holds at most ``2 ** BITS`` weights and usually a
few thousand.

Defined results: a null or empty text has no features and scores by the bias
alone; repeated rows are scored alike; with no usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.text_arrays import Chunk, chunks, mix, sorted_distinct, span_hashes, words

BITS = 20
#: At most so many labelled texts are used for training, chosen by a hash of their id.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_SKIP = np.uint64(0x165667B19E3779F9)


class Model(NamedTuple):
    """``weights[i]`` belongs to feature ``index[i]``; indexes ascend."""

    index: np.ndarray
    weights: np.ndarray
    bias: float


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature index of every word, pair and skip-gram."""
    found = words(chunk)
    h = span_hashes(found.lowered, found.starts, found.ends)
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(found.first))
    pair = text[1:] == text[:-1]
    skip = text[2:] == text[:-2]
    hashes = np.concatenate([h, mix(h[:-1] * _SECOND + h[1:])[pair], mix(h[:-2] * _SKIP + h[2:])[skip]])
    texts = np.concatenate([text, text[1:][pair], text[2:][skip]])
    return texts, (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct(texts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = sorted_distinct((texts << BITS) | index)
    return both >> BITS, both & ((1 << BITS) - 1)


class Ftrl:
    """FTRL-proximal over binary features, one example at a time."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, i: np.ndarray) -> np.ndarray:
        z = self.z[i]
        l1 = np.where(i == 1 << BITS, 0.0, self.l1)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[i])) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: float) -> None:
        i = np.append(features, 1 << BITS)
        w = self.weights(i)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[i]
        self.z[i] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[i] = n + g * g

    def model(self) -> Model:
        w = self.weights(np.arange((1 << BITS) + 1))
        index = np.flatnonzero(w[:-1])
        return Model(index, w[index], float(w[-1]))


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS, passes: int = 2,
) -> Model:
    """Train on at most ``training_rows`` labelled texts.

    Rows without an id or label are not used. The sample is small by its bound,
    so it is broadcast to the scan, and one task learns from the extracted features.
    """
    order = F.xxhash64(F.col(id_col))
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), order.alias("place"))
        .orderBy("place", "id", "label").limit(training_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n = len(chunk.offsets) - 1
                of, index = _distinct(*_features(chunk))
                cut = np.searchsorted(of, np.arange(n + 1))
                part = batch.slice(chunk.first_row, n)
                features = [index[a:b].astype(np.int32).tobytes() for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("id"), part.column("label"), pa.array(features, pa.binary())],
                    ["place", "id", "label", "features"],
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(f, np.int32), y)
            for batch in batches for f, y in zip(batch.column("features").to_pylist(), batch.column("label").to_pylist())
        ]
        ftrl = Ftrl()
        for _ in range(passes):
            for features, label in examples:
                ftrl.learn(features, label)
        m = ftrl.model()
        yield pa.RecordBatch.from_pydict({"i": np.append(m.index, -1), "w": np.append(m.weights, m.bias)})

    id_type = texts.schema["id"].dataType.simpleString()
    rows = (
        texts.select("place", "id", "label", "text")
        .mapInArrow(extract, f"place long, id {id_type}, label double, features binary")
        .repartition(1).sortWithinPartitions("place", "id", "label", "features")
        .mapInArrow(learn, "i long, w double").toPandas()
    )
    index, weights = rows["i"].to_numpy(np.int64), rows["w"].to_numpy(np.float64)
    if len(index) == 0:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Model(index[:-1], weights[:-1], float(weights[-1]))


def _scorer(model: Model):
    table = np.zeros(1 << BITS, np.float32)
    table[model.index] = model.weights

    def score(column: pa.Array) -> np.ndarray:
        out = np.full(len(column), model.bias)
        for chunk in chunks(column):
            texts, index = _features(chunk)
            used = table[index] != 0
            texts, index = _distinct(texts[used], index[used])
            out[chunk.first_row : chunk.first_row + len(chunk.offsets) - 1] += np.bincount(
                texts, table[index], len(chunk.offsets) - 1
            )
        return 1 / (1 + np.exp(-np.clip(out, -35, 35)))

    return score


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) plus ``toxicity``, from 0 to 1."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = _scorer(held.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rate(batch.column("text")))], ["row", "toxicity"])

    row_type = given.schema["row"].dataType.simpleString()
    return given.mapInArrow(run, f"row {row_type}, toxicity double")


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with its own columns, without the texts that score ``threshold`` or more."""
    return score(docs, model, text_col).where(F.col("toxicity") < threshold).select("row.*")
