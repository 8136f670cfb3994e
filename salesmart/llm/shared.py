"""Find which keys of a text, such as shingles or anchors, also occur in another text.

Most keys of a corpus occur once and can never take part in a match.  Blocks
of texts announce their distinct keys to buckets of the key space as packed
arrays; a bucket answers only with the keys that several texts hold and with
how common they are.  A key that many texts of a block share is announced
once, so the most frequent key of a corpus costs a bucket one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import texts

#: Bytes of text in one block and, on average, behind one bucket.
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 12 << 20

MANY = 0x8000
_PACKED = "bucket int, block long, keys binary, texts binary, counts binary, ids array<bigint>, sizes binary, signatures binary"
_SHARED = "id long, n_keys long, signature long, shared binary"

Keys = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def label(bucket: np.ndarray, key: np.ndarray) -> np.ndarray:
    """56 bits that stand for a key once its bucket and its low half are known."""
    return texts.mix((bucket.astype(np.uint64) << np.uint64(32)) | key.astype(np.uint64)) >> np.uint64(8)


def commonness(holders: np.ndarray | int) -> np.ndarray:
    """The top byte of a key's label: it rises with the number of texts that hold the key, up to 60,000."""
    return np.minimum(255, 16 * np.log2(holders)).astype(np.uint8)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def slices(column: pa.Array, limit: int = BLOCK_BYTES, rows: int = MANY - 1) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with at most `limit` bytes of text, or a single longer one."""
    _, offsets = texts.buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), start + rows, len(column))
        yield start, end
        start = end


def bucket_count(texts_: DataFrame, column: str, size: int = BUCKET_BYTES) -> int:
    total = texts_.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 + int(total) // size


def _binary(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _table(rows: list[dict]) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in _PACKED.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


@texts.frugal
def _pack(keys: Keys, buckets: int, block: int, ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    """Of one block: its texts' sizes, the keys that several of them hold, and every key once for its bucket."""
    n = len(column)
    hashes, text = keys(column)
    order = np.argsort(hashes, kind="stable")
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[keep], text[keep].astype(np.uint16)
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, text, texts.mix(hashes))
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(hashes)])
    many = np.repeat(count > 1, count)
    rows = [{"bucket": block % buckets, "block": block, "keys": _binary(hashes[many]), "texts": _binary(text[many]), "ids": ids.to_pylist(),
             "sizes": _binary(np.bincount(text, minlength=n)), "signatures": _binary(sums)}]
    said = np.where(count > 1, MANY | np.minimum(count, MANY - 1), text[first]).astype(np.uint16)
    own = hashes[first]
    to = bucket_of(own, buckets)
    cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1]]) if len(own) else []
    for a, b in zip(cuts, [*cuts[1:], len(own)], strict=True):
        rows.append({"bucket": int(to[a]), "block": block, "keys": _binary(own[a:b].astype(np.uint32)), "texts": _binary(said[a:b])})
    return _table(rows)


def _announce(keys: Keys, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end in slices(batch.column(1)):
            yield _pack(keys, buckets, block, *(c.slice(start, end - start) for c in batch.columns))
            block += 1


@texts.frugal
def _answer(table: pa.Table) -> pa.Table:
    """Of one bucket: what several texts hold, back to the blocks that hold it."""
    asked = table.filter(pc.is_null(table["ids"]))
    through = table.filter(pc.is_valid(table["ids"]))
    rows = asked.select(["bucket", "block"]).to_pylist()
    keys = [np.frombuffer(x, np.uint32) for x in asked["keys"].to_pylist()]
    said = [np.frombuffer(x, np.uint16) for x in asked["texts"].to_pylist()]
    if not rows:
        return through
    every, told = np.concatenate(keys), np.concatenate(said)
    order = np.argsort(every, kind="stable")
    held = np.where(told & MANY, told & (MANY - 1), 1)[order].astype(np.int64)
    ranked = every[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    total = np.add.reduceat(held, first)
    counts = np.empty(len(every), np.int64)
    counts[order] = np.repeat(total, np.diff(np.r_[first, len(every)]))
    common = commonness(counts)
    at, out = 0, []
    for row, k, t in zip(rows, keys, said, strict=True):
        own = slice(at, at + len(k))
        keep = counts[own] > 1
        at += len(k)
        if keep.any():
            out.append(row | {"keys": _binary(k[keep]), "texts": _binary(t[keep]), "counts": _binary(common[own][keep])})
    return pa.concat_tables([through, pa.Table.from_batches([_table(out)])])


@texts.frugal
def _gather(buckets: int, percent: int, table: pa.Table) -> pa.Table:
    """Of one block: each text's shared keys, rare ones first."""
    info = table.filter(pc.is_valid(table["ids"])).to_pylist()[0]
    answers = table.filter(pc.is_null(table["ids"]))
    sizes, n = np.frombuffer(info["sizes"], np.int64), len(info["ids"])
    join = lambda name, kind: np.frombuffer(b"".join(answers[name].to_pylist()), kind)
    keys, said, common = join("keys", np.uint32), join("texts", np.uint16), join("counts", np.uint8)
    lengths = np.array([len(x) // 2 for x in answers["texts"].to_pylist()], np.int64)
    labels = label(np.repeat(answers["bucket"].to_numpy(), lengths), keys) | (common.astype(np.uint64) << np.uint64(56))
    many = (said & MANY) > 0
    hashes, text = np.frombuffer(info["keys"], np.uint64), np.frombuffer(info["texts"], np.uint16)
    known = np.sort(labels[many] & np.uint64((1 << 56) - 1))
    ranks = labels[many][np.argsort(labels[many] & np.uint64((1 << 56) - 1))]
    local = ranks[np.searchsorted(known, label(bucket_of(hashes, buckets), hashes & np.uint64(0xFFFFFFFF)))] if len(hashes) else np.zeros(0, np.uint64)
    labels, text = np.r_[labels[~many], local], np.r_[said[~many], text]
    shared = np.bincount(text, minlength=n)
    keep = (100 * shared >= percent * sizes)[text]
    labels, text = labels[keep], text[keep]
    order = np.lexsort((labels, text))
    offsets = np.r_[0, np.cumsum(np.bincount(text, minlength=n))] * 8
    shared = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_binary(labels[order]))])
    return pa.table({"id": pa.array(info["ids"], pa.int64()), "n_keys": pa.array(sizes), "signature": pa.array(np.frombuffer(info["signatures"], np.int64)), "shared": shared})


def shared_keys(docs: DataFrame, id_column: str, text_column: str, keys: Keys, buckets: int, percent: int = 0) -> DataFrame:
    """For each row of `docs`: how many distinct keys its text has, and those that other rows have too.

    `keys` maps a column of texts to 64-bit hashes and the number of the text
    that each belongs to.  `docs` is read once and should be a stored table,
    so that a task that runs again sees the same rows.  Returns `id`,
    `n_keys`, `signature` (equal for equal sets of keys) and `shared`: 64-bit
    labels in rising order, whose top byte rises with the number of holders.
    Texts of whose keys less than `percent` are shared get none.
    """
    packed = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(lambda b: _announce(keys, buckets, b), _PACKED)
    answered = packed.groupBy("bucket").applyInArrow(lambda t: _answer(t), _PACKED)
    return answered.groupBy("block").applyInArrow(lambda t: _gather(buckets, percent, t), _SHARED)
