"""Benchmark decontamination with a positional inverted index of the training texts.

The index lies in segments of some thousand documents each, so it grows by
adding segments and a search needs no shuffle.  A segment lists the positions
of every term.  A phrase is looked up from its rarest term: that term's
positions, moved by its offset in the phrase, are intersected with the moved
positions of the next rarest, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.llm.shared import slices
from salesmart.session import checkpoint_root

#: Words of a phrase, and free positions between documents, which proximity can't cross.
WORDS = 10
GAP = 64
#: Bytes of benchmark text that are sent to every task at once; as phrases they take some 13 times as much.
QUERY_BYTES = 4 << 20
_SEGMENT = "segment long, ids array<bigint>, starts binary, terms binary, firsts binary, positions binary"
_FOUND = "row long, id long, n_words long, matches array<struct<item:string,start:long,end:long>>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 24
    for batch in batches:
        for start, end in slices(batch.column(1)):
            hashes, at = texts.word_hashes(batch.column(1).slice(start, end - start), texts.ALPHANUMERIC)
            starts = at + np.arange(len(at)) * GAP
            positions = np.arange(len(hashes)) + np.repeat(np.arange(len(at) - 1) * GAP, np.diff(at))
            order = np.argsort(hashes, kind="stable")
            terms, firsts = np.unique(hashes[order], return_index=True)
            packed = [x.tobytes() for x in (starts, terms, np.r_[firsts, len(hashes)], positions[order].astype(np.uint32))]
            ids = pa.array([batch.column(0).slice(start, end - start).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([segment]), ids, *(pa.array([x], pa.binary()) for x in packed)], [c.split()[0] for c in _SEGMENT.split(", ")])
            segment += 1


def positional_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index as a table of segments, to be searched at once or stored for many searches."""
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(_index, _SEGMENT)


@dataclass
class Phrases:
    """Windows of words: their term hashes, how many there are, and the item each belongs to."""

    terms: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    names: list[str | None]


def phrases(column: pa.Array, names: list[str | None], words: int = WORDS) -> Phrases:
    hashes, at = texts.word_hashes(column, texts.ALPHANUMERIC)
    counts = np.diff(at)
    own = np.where(counts > words, counts - words + 1, (counts > 0).astype(np.int64))
    item = np.repeat(np.arange(len(counts)), own)
    start = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + at[:-1][item]
    lengths = np.minimum(words, counts)[item]
    terms = hashes[np.minimum(start[:, None] + np.arange(words), max(0, len(hashes) - 1))] if len(start) else np.zeros((0, words), np.uint64)
    return Phrases(terms, lengths, item, names)


class Segment:
    def __init__(self, row: dict) -> None:
        self.ids = row["ids"]
        self.starts, self.firsts = (np.frombuffer(row[c], np.int64) for c in ("starts", "firsts"))
        self.terms, self.positions = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.keys = (np.repeat(np.arange(len(self.terms)), np.diff(self.firsts)) << 32) | self.positions

    def rank(self, asked: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrases all of whose terms occur: which, their terms' numbers, and the terms' order from the rarest."""
        if not len(self.terms) or not len(asked.terms):
            return (np.zeros(0, np.int64),) * 4
        term = np.minimum(np.searchsorted(self.terms, asked.terms), len(self.terms) - 1)
        unused = np.arange(asked.terms.shape[1]) >= asked.lengths[:, None]
        which = np.flatnonzero(((self.terms[term] == asked.terms) | unused).all(1))
        term, unused = term[which], unused[which]
        count = np.where(unused, np.iinfo(np.int64).max, self.firsts[term + 1] - self.firsts[term])
        return which, term, np.argsort(count, axis=1, kind="stable"), count

    def anchors(self, term: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase all positions of its rarest term."""
        rare = term[np.arange(len(term)), order[:, 0]]
        n = self.firsts[rare + 1] - self.firsts[rare]
        phrase = np.repeat(np.arange(len(term)), n)
        return phrase, self.positions[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.firsts[rare][phrase]]

    def exact(self, asked: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of whole phrases: phrase, first position, and the position after the last."""
        which, term, order, _ = self.rank(asked)
        if not len(which):
            return which, which, which
        phrase, start = self.anchors(term, order)
        start = start - order[phrase, 0]
        for step in range(1, term.shape[1]):
            place = order[phrase, step]
            key = (term[phrase, place] << 32) | np.maximum(start + place, 0)
            found = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key
            keep = (start >= 0) & (found | (place >= asked.lengths[which[phrase]]))
            phrase, start = phrase[keep], start[keep]
        return which[phrase], start, start + asked.lengths[which[phrase]]

    def near(self, asked: Phrases, within: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where all terms of a phrase stand, in any order, within so many words of its rarest."""
        which, term, order, _ = self.rank(asked)
        if not len(which):
            return which, which, which
        phrase, anchor = self.anchors(term, order)
        low, high = anchor.copy(), anchor.copy()
        for step in range(1, term.shape[1]):
            place = order[phrase, step]
            base = term[phrase, place] << 32
            key = self.keys[np.minimum(np.searchsorted(self.keys, base | np.maximum(anchor - within, 0)), len(self.keys) - 1)]
            unused = place >= asked.lengths[which[phrase]]
            keep = unused | ((key >= base) & (key <= (base | (anchor + within))))
            at = np.where(unused, anchor, key & 0xFFFFFFFF)
            low, high = np.minimum(low, at)[keep], np.maximum(high, at)[keep]
            phrase, anchor = phrase[keep], anchor[keep]
        return which[phrase], low, high + 1


def _search(asked: Phrases, within: int | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("row", pa.int64()), ("id", pa.int64()), ("n_words", pa.int64()), ("matches", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            segment = Segment(row)
            phrase, start, end = segment.exact(asked) if within is None else segment.near(asked, within)
            item, n = asked.item[phrase], len(segment.ids)
            order = np.lexsort((end, start, item))
            matches: list[list[dict]] = [[] for _ in range(n)]
            text = np.searchsorted(segment.starts, start, "right") - 1
            for j in order.tolist():
                own, name = matches[text[j]], asked.names[item[j]]
                a, b = int(start[j] - segment.starts[text[j]]), int(end[j] - segment.starts[text[j]])
                if own and own[-1]["item"] == name and own[-1]["start"] <= a <= own[-1]["end"]:
                    own[-1]["end"] = max(b, own[-1]["end"])
                else:
                    own.append({"item": name, "start": a, "end": b})
            columns = [(row["segment"] << 16) + np.arange(n), row["ids"], np.diff(segment.starts) - GAP, matches]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [f for f, _ in fields])


def find_phrases(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, within: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, `n_words`, and `matches` with passages of the benchmark.

    A phrase is `words` consecutive words of an item, or all of a shorter one.
    A match names the `item` and the words `start` to `end` of the document;
    overlapping ones of an item are joined.  With `within`, matches are places
    where all words of a phrase stand close together in any order.  `benchmark`
    has `item_id` and `text` and is searched in blocks of bounded size.  Null
    texts have no words; repeated rows are searched each.  `docs` should be a
    stored table.
    """
    return search(positional_index(docs, id_column, text_column), benchmark, words, within).withColumnRenamed("id", id_column)


def search(index: DataFrame, benchmark: DataFrame, words: int = WORDS, within: int | None = None) -> DataFrame:
    """What :func:`find_phrases` finds, from a `positional_index` that may have been stored; the document's id is `id`."""
    if within is not None and within >= GAP:
        raise ValueError(f"within must be less than {GAP}")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    if parts > 1:
        checkpoint_root(index.sparkSession)
        index = index.checkpoint()
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").toArrow()
        asked = phrases(own["text"], own["item"].to_pylist(), words)
        matched = index.mapInArrow(lambda b, asked=asked: _search(asked, within, b), _FOUND)
        found = matched if found is None else found.unionByName(matched)
    if parts > 1:
        found = found.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("id", "n_words", "matches")


def covered(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    add = lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["total"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["end"], s["start"]))).alias("total"))
    return F.aggregate(spans, zero, add, lambda a: a["total"])
