"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; two features interact by the
product of their vectors.  All interactions of a text together are half of
the squared sum less the sum of squares, so scoring is linear in its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import labelled, texts
from salesmart.llm.shared import slices

WORDS = 1 << 14
RANK = 8
SLICE_BYTES = 1 << 20
#: Byte classes whose share of a text is a feature.
CLASSES = [np.isin(np.arange(256), list(c)) for c in (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:!?'\"", b"#$%&*+/<=>@\\^_`{|}~()[]-", range(128, 256))]
STATISTICS = len(CLASSES) + 5
#: Places for hashed values of metadata columns.
METADATA = 1 << 10


@dataclass
class Features:
    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Structure of each text, and its distinct hashed words with offsets."""
    data, offsets = texts.buffer(column)
    size = np.maximum(1, np.diff(offsets))
    shares = []
    for inside in CLASSES:
        total = np.r_[0, np.cumsum(inside[data])]
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    hashes, at = texts.word_hashes(column, texts.SPACED)
    words = np.diff(at)
    text = np.repeat(np.arange(len(words)), words)
    pairs, pair_text = texts.shingles(hashes, at, 2)
    own, own_at = texts.distinct(hashes, text, len(words))
    _, pair_at = texts.distinct(pairs, pair_text, len(words))
    many = np.maximum(1, words)
    shares += [np.diff(own_at) / many, np.diff(pair_at) / many, np.log1p(words) / 10, size / many / 20, np.log1p(np.diff(offsets)) / 12]
    return np.stack(shares, 1), own, own_at


def hashed_metadata(columns: Sequence[Sequence]) -> np.ndarray:
    """One place for each text and metadata column, by column number and value; -1 for a null."""
    place = lambda i, v: -1 if v is None else zlib.crc32(f"{i}={v}".encode()) % METADATA
    return np.array([[place(i, v) for v in column] for i, column in enumerate(columns)], np.int64).T


def features(column: pa.Array, centre: np.ndarray, scale: np.ndarray, metadata: np.ndarray | None = None) -> Features:
    shape, words, at = statistics(column)
    shape = np.clip((shape - centre) / scale, -4, 4) / 2
    n, own = len(shape), np.diff(at)
    fields = 0 if metadata is None else metadata.shape[1]
    offsets = np.r_[0, np.cumsum(own + STATISTICS + fields)]
    index, value = np.empty(offsets[-1], np.int64), np.empty(offsets[-1])
    shaped = (offsets[:-1, None] + np.arange(STATISTICS)).ravel()
    index[shaped], value[shaped] = np.tile(WORDS + np.arange(STATISTICS), n), shape.ravel()
    rest = np.ones(offsets[-1], bool)
    rest[shaped] = False
    if fields:
        named = (offsets[:-1, None] + STATISTICS + np.arange(fields)).ravel()
        index[named], value[named] = WORDS + STATISTICS + np.maximum(metadata, 0).ravel(), (metadata >= 0).ravel()
        rest[named] = False
    index[rest], value[rest] = (words >> np.uint64(20)) % np.uint64(WORDS), np.repeat(1 / np.sqrt(np.maximum(1, own)), own)
    return Features(index, value, offsets)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def logits(self, x: Features) -> np.ndarray:
        at = x.offsets[:-1]
        parts = self.vectors[x.index] * x.value[:, None]
        pairs = np.add.reduceat(parts, at) ** 2 - np.add.reduceat(parts**2, at)
        return self.bias + np.add.reduceat(self.weights[x.index] * x.value, at) + pairs.sum(1) / 2

    def score(self, column: pa.Array, metadata: np.ndarray | None = None) -> np.ndarray:
        if not len(column):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.logits(features(column, self.centre, self.scale, metadata)), -30, 30)))


def fit(
    sample: list[str], labels: np.ndarray, cut: float = 0.5, epochs: int = 12, batch: int = 128, rate: float = 0.05, metadata: Sequence[Sequence] = ()
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on classes of equal weight; a score of `cut` separates the classes best.

    `metadata` holds, for each metadata column, its values for all texts.
    """
    rng = np.random.default_rng(1)
    labels = np.asarray(labels, float)
    columns = [pa.array(sample[i : i + batch], pa.string()) for i in range(0, len(sample), batch)]
    shape = np.concatenate([statistics(c)[0] for c in columns]) if columns else np.zeros((1, STATISTICS))
    known = hashed_metadata(metadata) if metadata else None
    size = WORDS + STATISTICS + (METADATA if metadata else 0)
    model = FactorisationMachine(0.0, np.zeros(size), rng.normal(0, 0.05, (size, RANK)), shape.mean(0), shape.std(0) + 1e-3)
    if not 0 < labels.sum() < len(labels):
        model.bias = 5.0 if len(labels) and labels.all() else -5.0
        return model
    ready = [features(c, model.centre, model.scale, None if known is None else known[i * batch : (i + 1) * batch]) for i, c in enumerate(columns)]
    share = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_w, past_v, past_b = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(epochs):
        for i in rng.permutation(len(ready)):
            x, own = ready[i], slice(i * batch, i * batch + batch)
            error = (1 / (1 + np.exp(-np.clip(model.logits(x), -30, 30))) - labels[own]) * share[own] / batch
            each = np.repeat(error, np.diff(x.offsets)) * x.value
            parts = model.vectors[x.index] * x.value[:, None]
            sums = np.repeat(np.add.reduceat(parts, x.offsets[:-1]), np.diff(x.offsets), axis=0)
            seen, back = np.unique(x.index, return_inverse=True)
            step = np.bincount(back, each) + 1e-5 * model.weights[seen]
            past_w[seen] += step**2
            model.weights[seen] -= rate * step / np.sqrt(past_w[seen])
            pull = each[:, None] * (sums - parts)
            for f in range(RANK):
                step = np.bincount(back, pull[:, f]) + 1e-5 * model.vectors[seen, f]
                past_v[seen, f] += step**2
                model.vectors[seen, f] -= rate * step / np.sqrt(past_v[seen, f])
            past_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(past_b)
    logits = np.concatenate([model.logits(x) for x in ready])
    model.bias += np.log(cut / (1 - cut)) - labelled.best_cut(logits, labels)
    return model


def _score(model: FactorisationMachine, fields: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, text = batch.num_columns - fields - 1, batch.column(batch.num_columns - 1)
        known = hashed_metadata([c.to_pylist() for c in batch.columns[kept:-1]]) if fields else None
        parts = [model.score(text.slice(a, b - a), None if known is None else known[a:b]) for a, b in slices(text, SLICE_BYTES)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(np.concatenate([np.zeros(0), *parts]))], [*batch.schema.names[:kept], "score"])


def quality(
    docs: DataFrame, model: FactorisationMachine, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), metadata: tuple[str, ...] = ()
) -> DataFrame:
    """The columns in `keep` and a `score` from 0 to 1 for every row, higher for better texts.

    `metadata` names the columns that the model was fitted with, in the same
    order; their values count as text, and a null says nothing.  Null texts
    score as empty ones do, from the statistics of an empty text.  Rows are
    scored one by one; other columns play no part.
    """
    known = [F.col(c).cast("string").alias(f"_known{i}") for i, c in enumerate(metadata)]
    chosen = docs.select(*keep, *known, F.col(text_column).cast("string").alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[: len(keep)])
    fields = len(known)
    return chosen.mapInArrow(lambda b: _score(model, fields, b), f"{schema}, score double")
