"""Text quality from a small convolutional network over bytes, in numpy.

A text is cut into chunks that overlap by one byte less than a filter is wide, so that every window
of the whole text lies within a chunk. Learned filters run over each chunk and keep their largest
answer; a layer of units combines the answers of a chunk, each unit keeps its largest value over all
chunks, and these values give one probability. A chunk sees a few lines, which is
enough to tell prose from shouting, symbols, tables and words repeated over and over.

Defined results: a null or empty text is one chunk of zeros and scores like any other; repeated rows
score alike; with no usable labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.text_arrays import Chunk, chunks

#: Bytes in a chunk and in a filter's window; a chunk holds a whole number of windows.
CHUNK = 128
WIDTH = 8
STEP = CHUNK - WIDTH + 1
FILTERS = 32
UNITS = 16
#: At most so many labelled texts, and so many chunks of each, evenly spaced, are used for training.
TRAINING_ROWS = 4_000
TRAINING_CHUNKS = 24
BATCH = 64
THRESHOLD = 0.3
#: So many chunks are in memory as numbers at once, however long a text is.
_ROWS_AT_ONCE = 1024


def _byte_codes() -> np.ndarray:
    """A few numbers for each byte: its kind, and signs that tell bytes of one kind apart. Byte 0 has none."""
    b = np.arange(256)
    upper, lower, digit = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57)
    white = (b == 32) | (b >= 9) & (b <= 13)
    letter = lower | (b >= 128)
    signs = np.random.Generator(np.random.PCG64(3)).choice([-0.5, 0.5], (256, 4))
    codes = np.column_stack([upper, letter, white, ~(upper | letter | white | digit), signs]).astype(np.float32)
    codes[0] = 0
    return codes


CODES = _byte_codes()
_INPUT = WIDTH * CODES.shape[1]


class Model(NamedTuple):
    """Filters and their offsets, units over the filters and their offsets, and the weights of the units."""

    filters: np.ndarray
    filter_bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _blank() -> Model:
    r = np.random.Generator(np.random.PCG64(5))
    f32 = lambda x: np.asarray(x, np.float32)
    return Model(
        f32(r.normal(0, _INPUT ** -0.5, (_INPUT, FILTERS))), f32(np.zeros(FILTERS)),
        f32(r.normal(0, FILTERS ** -0.5, (FILTERS, UNITS))), f32(np.zeros(UNITS)), f32(np.zeros(UNITS)), f32(np.zeros(1)),
    )


def _places(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every chunk, the end of its text, and the number of the first chunk of each text."""
    lengths = np.diff(chunk.offsets)
    count = np.maximum(1, -(-(lengths - WIDTH + 1) // STEP))
    first = np.append(0, np.cumsum(count))
    starts = np.repeat(chunk.offsets[:-1] - first[:-1] * STEP, count) + np.arange(first[-1]) * STEP
    return starts, np.repeat(chunk.offsets[1:], count), first


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``CHUNK`` bytes for each start, with zeros after the end of its text."""
    at = starts[:, None] + np.arange(CHUNK)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0) if len(data) else np.zeros(at.shape, np.uint8)


def _pooled(model: Model, rows: np.ndarray) -> np.ndarray:
    """The largest answer of each filter in each chunk."""
    flat = CODES[rows.ravel()].reshape(-1)
    best = None
    for shift in range(WIDTH):
        # Windows that start at this shift lie end to end, so one product answers them without a copy.
        usable = flat[shift * CODES.shape[1] :]
        windows = usable[: len(usable) // _INPUT * _INPUT].reshape(-1, _INPUT) @ model.filters
        if shift:  # the last window of a chunk would run into the next chunk
            windows = np.concatenate([windows, windows[:1]])
        windows = windows.reshape(len(rows), -1, FILTERS)[:, : CHUNK // WIDTH - (shift > 0)].max(axis=1)
        best = windows if best is None else np.maximum(best, windows)
    return np.maximum(best + model.filter_bias, 0)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def rate(model: Model, column: pa.Array) -> np.ndarray:
    """The probability of label 1 for every text of ``column``."""
    out = np.zeros(len(column))
    for chunk in chunks(column):
        starts, ends, first = _places(chunk)
        units = np.concatenate([
            np.tanh(_pooled(model, _cut(chunk.data, starts[a : a + _ROWS_AT_ONCE], ends[a : a + _ROWS_AT_ONCE])) @ model.units + model.unit_bias)
            for a in range(0, len(starts), _ROWS_AT_ONCE)
        ])
        best = np.maximum.reduceat(units, first[:-1])
        out[chunk.first_row : chunk.first_row + len(best)] = _probability(best @ model.out + model.bias)
    return out


def _gradients(model: Model, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """How the loss over whole texts changes with each number of the model; only the largest answers count."""
    codes = CODES[rows]
    windows = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1).transpose(0, 1, 3, 2)
    answers = windows.reshape(len(rows), STEP, _INPUT) @ model.filters
    at = answers.argmax(axis=1)
    pooled = np.maximum(np.take_along_axis(answers, at[:, None], 1)[:, 0] + model.filter_bias, 0)
    units = np.tanh(pooled @ model.units + model.unit_bias)
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    best = np.maximum.reduceat(units, first[:-1])
    error = (_probability(best @ model.out + model.bias) - labels).astype(np.float32) / len(labels)
    to_units = np.where(units == best[text], error[text, None] * model.out, 0) * (1 - units * units)
    to_pooled = np.where(pooled > 0, to_units @ model.units.T, 0)
    chosen = windows[np.arange(len(rows))[:, None], at].reshape(len(rows), FILTERS, _INPUT)
    return [
        np.einsum("cf,cfi->if", to_pooled, chosen), to_pooled.sum(0), pooled.T @ to_units, to_units.sum(0),
        best.T @ error, error.sum(keepdims=True),
    ]


def learn(texts: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.01) -> Model:
    """Fit by Adam on batches drawn in a seeded order; ``texts`` holds the chunks of each text as rows."""
    model = _blank()
    if not len(texts):
        return model
    r = np.random.Generator(np.random.PCG64(11))
    mean, square = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < min(BATCH, len(texts)):
            order = np.append(order, r.permutation(len(texts)))
        batch, order = order[:BATCH], order[BATCH:]
        first = np.append(0, np.cumsum([len(texts[i]) for i in batch]))
        grads = _gradients(model, np.concatenate([texts[i] for i in batch]), first, labels[batch])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1))) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for x, g, m, s in zip(model, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            x -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return model


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    training_rows: int = TRAINING_ROWS, training_chunks: int = TRAINING_CHUNKS,
) -> Model:
    """Train on at most ``training_rows`` labelled texts and ``training_chunks`` chunks of each.

    Rows without an id or label are not used. The chosen ids are few by their bound, so they are
    broadcast to the scan; one task learns from the chunks, which are bounded too.
    """
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), F.xxhash64(id_col).alias("place"))
        .orderBy("place", "id", "label").limit(training_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                starts, ends, first = _places(chunk)
                rows = []
                for a, b in zip(first, first[1:]):
                    at = np.unique(np.linspace(a, b - 1, min(b - a, training_chunks)).astype(np.int64))
                    rows.append(_cut(chunk.data, starts[at], ends[at]).tobytes())
                part = batch.slice(chunk.first_row, len(rows))
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), pa.array(rows, pa.binary())], ["place", "label", "rows"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema({"place": pa.int64(), "label": pa.float64(), "rows": pa.binary()}))
        rows = [np.frombuffer(x, np.uint8).reshape(-1, CHUNK) for x in table["rows"].to_pylist()]
        model = learn(rows, table["label"].to_numpy().astype(np.float32))
        yield pa.RecordBatch.from_pydict({"part": range(len(model)), "numbers": [x.tobytes() for x in model]})

    trained = (
        texts.select("place", "label", "text").mapInArrow(extract, "place long, label double, rows binary")
        .repartition(1).sortWithinPartitions("place", "label", "rows").mapInArrow(train, "part long, numbers binary").collect()
    )
    found = {r.part: r.numbers for r in trained}
    return Model(*(np.frombuffer(found[i], np.float32).reshape(x.shape) if i in found else x for i, x in enumerate(_blank())))


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) as ``row``, plus ``quality``, from 0 to 1."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(rate(held.value, batch.column("text")))], ["row", "quality"])

    return given.mapInArrow(run, f"row {given.schema['row'].dataType.simpleString()}, quality double")
