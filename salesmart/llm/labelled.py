"""Labelled documents for fitting text classifiers, with a fixed fifth held out."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a classifier is fitted on.
FIT_ROWS = 6000


def held_out(id_column: str) -> Column:
    """Whether a row is kept from fitting: crc32 of its id's text, modulo 5, is 0."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(5)) == 0


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """At most `rows` labelled texts outside the held-out fifth, chosen by a hash of their ids, and their labels."""
    chosen = labels.where(~held_out("doc_id") & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    got = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("text", "label").toArrow()
    order = np.argsort([text_key(t) for t in got["text"].to_pylist()], kind="stable")
    return [got["text"][int(i)].as_py() for i in order], got["label"].to_numpy()[order]


def text_key(text: str) -> int:
    """A number that depends on the text alone."""
    return zlib.crc32(text.encode())


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best balanced accuracy, in the middle of the scores on both sides of it."""
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    below = np.cumsum(1 - labels) / max(1, (1 - labels).sum()) - np.cumsum(labels) / max(1, labels.sum())
    below[:-1][scores[1:] == scores[:-1]] = -2
    at = int(np.argmax(below[:-1])) if len(scores) > 1 else 0
    return float(scores[at] + scores[min(at + 1, len(scores) - 1)]) / 2
