"""Pack tokenised documents into training windows of equal length.

A document fills whole windows of its own first.  What is left of it is cut
into small pieces, and pieces of many documents share windows: Karmarkar-Karp
differencing merges partial partitions with opposing imbalances until all
windows are nearly equal, and one more window is used whenever one overflows.
Tasks pack what they read, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import slices

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
#: The one special string of these vocabularies; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
PIECE = 192
#: Windows that are balanced against each other, and tokens they leave free on average.
GROUP = 64
FREE = 2
COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Split items into k parts of nearly equal sums: the indices in each part."""
    tie = count()
    first = np.zeros(k, np.int64)
    heap = []
    for i, size in enumerate(sizes):
        sums = first.copy()
        sums[0] = size
        heap.append((-size, next(tie), sums, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a, one), (_, _, b, two) = heapq.heappop(heap), heapq.heappop(heap)
        sums = a + b[::-1]  # the largest of one meets the smallest of the other
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapq.heappush(heap, (-int(sums[0]), next(tie), sums, (one, two, order)))
    parts: list[list[int]] = [[] for _ in range(k)]
    merged = [(heap[0][3], np.arange(k))] if heap else []
    while merged:  # undo the merges to see which part each item went to
        node, part = merged.pop()
        if isinstance(node, int):
            parts[part[0]].append(node)
        else:
            one, two, order = node
            own = np.empty_like(part)
            own[order] = part
            merged += [(one, own), (two, own[::-1])]
    return parts


def balance(sizes: list[int], window: int) -> list[list[int]]:
    """Parts of at most `window` each, as few as differencing finds."""
    k = max(1, -(-sum(sizes) // window))
    while True:
        parts = difference(sizes, k)
        if all(sum(sizes[i] for i in p) <= window for p in parts):
            return [p for p in parts if p]
        k += 1


class Packer:
    """Collects the ends of documents and writes a group of windows whenever enough have come."""

    def __init__(self, window: int, first_id: int) -> None:
        self.window, self.next, self.rows = window, first_id, []
        self.waiting: list[tuple[int, int, np.ndarray]] = []
        self.held = 0

    def place(self, pieces: list[tuple[int, int, np.ndarray]]) -> None:
        offset = 0
        for row, start, ids in pieces:
            self.rows.append((row, start, len(ids), zlib.crc32(ids), self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, row: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self.place([(row, start, ids[start : start + self.window])])
        while whole < len(ids):
            room = GROUP * (self.window - FREE) - self.held
            part = ids[whole : whole + min(PIECE, room)]
            self.waiting.append((row, whole, part))
            whole += len(part)
            self.held += len(part)
            if self.held == GROUP * (self.window - FREE):
                self.flush()

    def flush(self) -> None:
        for part in balance([len(ids) for _, _, ids in self.waiting], self.window) if self.waiting else []:
            self.place([self.waiting[i] for i in part])
        self.waiting, self.held = [], 0


def _pack(tokenizer: str, window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer).encode
    packer = Packer(window, TaskContext.get().partitionId() << 40)
    ids_kept, tokens_kept = [], []

    def out() -> pa.RecordBatch:
        rows = np.array(packer.rows, np.int64).reshape(-1, 6)
        packer.rows = []
        ids, tokens = pa.chunked_array(ids_kept).combine_chunks(), np.array(tokens_kept)
        at = rows[:, 0]
        columns = [ids.take(pa.array(at)), rows[:, 1], rows[:, 2], rows[:, 3], tokens[at], rows[:, 4], rows[:, 5]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", *(c.split()[0] for c in COLUMNS.split(", "))])

    for batch in batches:
        for start, end in slices(batch.column(1)):
            ids_kept.append(batch.column(0).slice(start, end - start))
            for text in batch.column(1).slice(start, end - start):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), END], "<u4")
                packer.add(len(tokens_kept), ids)
                tokens_kept.append(len(ids))
            if len(packer.rows) > 50_000:
                yield out()
    packer.flush()
    if packer.rows:
        yield out()


def pack(docs: DataFrame, tokenizer: str, window: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut all documents into pieces and place the pieces in windows of at most `window` tokens.

    `tokenizer` is a byte-level BPE rank file that every executor can read.  A
    document is the ids of its text, then id 0; a null text counts as empty,
    and `<|endoftext|>` inside a text is one id.
    Returns a row per piece: the document's id, `start` and `length` in its
    ids, `ids_crc32`, the document's `doc_tokens`, the window's `sequence_id`
    and the piece's `offset` there.  Repeated rows are packed as often as they
    occur.  `docs` should be a stored table, so that a task that runs again
    sees the same rows.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return chosen.mapInArrow(lambda b: _pack(tokenizer, window, b), f"id long, {COLUMNS}").withColumnRenamed("id", id_column)
