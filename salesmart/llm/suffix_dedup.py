"""Remove passages that an earlier document has too, by suffix order.

Every string of `length` bytes has an anchor: the smallest hash of the short
grams in it, which is the same wherever the string stands.  So only stretches
whose anchor several documents hold can repeat, and all copies of a string meet
in the bucket of its anchor.  There the suffixes that start in the stretches
are sorted.  The longest earlier match of a suffix is with the nearest suffix
before or after it, in this order, of a document with a smaller id.  Where that
longest previous factor has `length` bytes, they go; the first copy stays.

At the edges of a passage the stretches also hold the text beside it, so they
differ in every document and would all fill the bucket of their anchor.  If many
documents hold an anchor, its stretches are cut into single strings, which
spread over all buckets by their own hashes and are matched there like others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import texts
from salesmart.llm.shared import bucket_count, bucket_of, commonness, label, shared_keys, slices

LENGTH = 50
GRAM = 20
#: Consecutive rows of the input that are handled together.
BLOCK_ROWS = 512
#: Bytes of text behind one bucket, whose suffixes are sorted in memory.
BUCKET_BYTES = 2 << 20
PARTS = 5
#: Texts that must hold an anchor for its strings to be spread over all buckets.
HOLDERS = 4096

#: `data` is compressed; spans that are already found have none.
_STRETCHES = "bucket int, block long, texts binary, ids binary, starts binary, sizes binary, data binary"
_KEPT = "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string, text string, row long"


def stretches(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with the same anchor: the anchor, the text, the first start and the last."""
    data, offsets = texts.buffer(column)
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    low = texts.window_hashes(texts.prefix_hashes(data), GRAM)
    reach, wanted = 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    counts = np.maximum(0, np.diff(offsets) - length + 1)
    inside = np.zeros(len(low) + 1, np.int32)
    np.add.at(inside, offsets[:-1][counts > 0], 1)
    np.add.at(inside, (offsets[:-1] + counts)[counts > 0], -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    new[offsets[:-1][counts > 0]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(np.r_[first[1:], len(low)], (offsets[:-1] + counts)[text]) - 1
    # The smallest hashes crowd at the low end; mixed again, they spread over all buckets.
    return texts.mix(low[first]), text, first - offsets[text], last - offsets[text]


def _anchors(length: int, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return stretches(column, length)[:2]


def _rows(schema: str, rows: list[dict]) -> pa.Table:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema([(n, types[t]) for n, t in (c.split() for c in schema.split(", "))]))


def planes(x: np.ndarray) -> bytes:
    """The values' lowest bytes, then the next, and so on: high bytes are mostly alike and compress away."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def first_holders(ids: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and id, where in it new keys begin, and in it the smallest id with the same key."""
    order = np.lexsort((ids, key))
    new = np.ones(len(order), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    return order, new, ids[order][new][np.cumsum(new) - 1]


def _runs(x: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = [0, *(np.flatnonzero(x[1:] != x[:-1]) + 1).tolist(), len(x)]
    return list(zip(cuts[:-1], cuts[1:], strict=True)) if len(x) else []


@texts.frugal
def _send(length: int, buckets: int, docs: pa.Table, shared: pa.Table) -> pa.Table:
    """Of one block: what may repeat, each stretch or string once with its smallest document id, to its bucket."""
    out = []
    if not len(docs):
        return _rows(_STRETCHES, out)
    known, _ = texts.buffer(shared["shared"])
    known = np.unique(known.view(np.uint64)) if len(known) else np.zeros(0, np.uint64)
    many = (known >> np.uint64(56)) >= commonness(HOLDERS)
    few, many = (known[x] & np.uint64((1 << 56) - 1) for x in (~many, many))
    block = docs["block"][0].as_py()
    place, names = docs["row"].to_numpy() % BLOCK_ROWS, docs["id"].to_numpy()
    column = docs["text"].combine_chunks()
    done: list[np.ndarray] = []
    for a, b in slices(column):
        part = column.slice(a, b - a)
        data, offsets = texts.buffer(part)
        anchor, text, first, last = stretches(part, length)
        bucket = bucket_of(anchor, buckets)
        labels = label(bucket, anchor & np.uint64(0xFFFFFFFF))
        prefix = texts.prefix_hashes(data)

        size = last - first + length
        whole, spread = np.flatnonzero(np.isin(labels, few)), np.flatnonzero(np.isin(labels, many))
        n = (last - first + 1)[spread]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        which = np.r_[whole, np.repeat(spread, n)]
        text, first = text[which], first[which] + np.r_[np.zeros(len(whole), np.int64), inner]
        size = np.r_[size[whole], np.full(len(inner), length)]
        at = offsets[text] + first
        same = texts.span_hashes(prefix, at, at + size)
        to = np.r_[bucket[whole], bucket_of(same[len(whole) :], buckets)]
        ids, own = names[a:b][text], place[a:b][text]
        order, _, lowest = first_holders(ids, same)
        repeats = ids[order] > lowest  # an earlier document of the block has the same stretch
        gone = order[repeats]
        done.append(np.stack([own[gone], first[gone], first[gone] + size[gone]], 1))
        order = order[~repeats]
        order = order[np.argsort(to[order], kind="stable")]
        for i, j in _runs(to[order]):
            sent = order[i:j]
            n = size[sent]
            held = data[np.repeat(at[sent] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            out.append({"bucket": int(to[sent[0]]), "block": block, "texts": planes(own[sent].astype(np.uint16)), "ids": planes(ids[sent]),
                        "starts": planes(first[sent]), "sizes": planes(n), "data": pa.compress(held, "zstd", asbytes=True)})
    gone = np.concatenate(done).astype(np.int64)
    out.append({"bucket": block % buckets, "block": block, "starts": gone.tobytes()})
    return _rows(_STRETCHES, out)


def previous_smaller(x: np.ndarray) -> np.ndarray:
    """For each place, the nearest one before it that has a smaller value, or -1.

    Minima of 2, 4, 8 ... places lead there: up to the first range on the left
    with a smaller value, then down to the last such place in it.
    """
    lows = [x]
    while len(lows[-1]) > 1:
        if len(lows[-1]) % 2:
            lows[-1] = np.r_[lows[-1], np.iinfo(x.dtype).max]
        lows.append(np.minimum(lows[-1][::2], lows[-1][1::2]))
    place = node = np.arange(len(x))
    found = []
    for low in lows:
        hit = (node % 2 == 1) & (low[node - 1] < x[place])
        found.append((place[hit], node[hit] - 1))
        place, node = place[~hit], node[~hit] // 2
    place = node = np.zeros(0, np.int64)
    for low, (more, at) in zip(reversed(lows), reversed(found), strict=True):
        node = 2 * node + 1
        node -= low[node] >= x[place]
        place, node = np.r_[place, more], np.r_[node, at]
    out = np.full(len(x), -1)
    out[place] = node
    return out


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, `length` at most, are alike from `a` and from `b` on; `words` has the eight bytes from each place on."""
    out = np.full(len(a), length)
    left = np.arange(len(a))
    for i in _word_starts(length):
        differs = words[a[left] + i] ^ words[b[left] + i]
        ends = differs > 0
        rest = np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), differs[ends], "right")
        out[left[ends]] = i + 8 - rest
        left = left[~ends]
    return out


def _word_starts(length: int) -> list[int]:
    return [*range(0, length - 7, 8), length - 8]  # the last word overlaps the one before


def previous_factors(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For the suffixes at `starts`, how many bytes, `length` at most, one with a smaller id shares with them.

    Matches of fewer than eight bytes may count as less.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : len(padded) - 7 + i]
    out = np.zeros(len(starts), np.int64)
    parts = words[starts] % np.uint64(PARTS)  # copies share their first word, so parts can be sorted one by one
    for part in range(PARTS):
        own = np.flatnonzero(parts == part)
        order = own[np.lexsort([words[starts[own] + i] for i in reversed(_word_starts(length))])]
        at, held = starts[order], ids[order]
        before, after = previous_smaller(held), len(held) - 1 - previous_smaller(held[::-1])[::-1]
        for near, known in ((before, before >= 0), (after, after < len(held))):
            shared = common_prefix(words, at[known], at[near[known]], length)
            out[order[known]] = np.maximum(out[order[known]], shared)
    return out


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([from_planes(x, kind) for x in table[name].to_pylist()])


def _blocks(table: pa.Table) -> np.ndarray:
    return np.repeat(table["block"].to_numpy(), [len(x) // 2 for x in table["texts"].to_pylist()])


def _match_stretches(length: int, asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Block and span of each part of a stretch that an earlier document has."""
    own, ids, first, size = (_column(asked, *c) for c in (("texts", np.uint16), ("ids", np.int64), ("starts", np.int64), ("sizes", np.int64)))
    lengths = [int(from_planes(x, np.int64).sum()) for x in asked["sizes"].to_pylist()]
    data = np.concatenate([np.frombuffer(pa.decompress(x, n, "zstd"), np.uint8) for x, n in zip(asked["data"].to_pylist(), lengths, strict=True)])
    at = np.cumsum(size) - size
    same = texts.span_hashes(texts.prefix_hashes(data), at, at + size)
    order, new, low = first_holders(ids, same)
    lowest = np.empty(len(ids), np.int64)
    lowest[order] = low
    whole = ids > lowest
    # Equal stretches are sorted once; their first holder may still repeat parts of other stretches.
    once = order[new]
    n = size[once] - length + 1
    text = np.repeat(np.arange(len(once)), n)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    again = previous_factors(data, at[once][text] + inner, ids[once][text], length) == length
    hit = np.flatnonzero(again)
    if len(hit):
        start = np.r_[True, (hit[1:] != hit[:-1] + 1) | (text[hit][1:] != text[hit][:-1])]
        end = np.r_[start[1:], True]
        part, a, b = text[hit[start]], inner[hit[start]], inner[hit[end]] + length
    else:
        part = a = b = np.zeros(0, np.int64)
    # Other holders with the same id as the first repeat the same parts.
    tied = np.flatnonzero(~whole & ~np.isin(np.arange(len(ids)), once))
    group = np.empty(len(ids), np.int64)
    group[order] = np.cumsum(new) - 1
    held = [(once[part], a, b)] + [(np.full((part == group[t]).sum(), t), a[part == group[t]], b[part == group[t]]) for t in tied]
    which = np.concatenate([np.flatnonzero(whole), *(h[0] for h in held)])
    low = np.concatenate([np.zeros(whole.sum(), np.int64), *(h[1] for h in held)])
    high = np.concatenate([size[whole], *(h[2] for h in held)])
    return _blocks(asked)[which], np.stack([own[which].astype(np.int64), first[which] + low, first[which] + high], 1)


@texts.frugal
def _match(length: int, table: pa.Table) -> pa.Table:
    """Of one bucket: the parts of its stretches that an earlier document has, back to their blocks."""
    found, asked = table.filter(pc.is_null(table["data"])), table.filter(pc.is_valid(table["data"]))
    if not len(asked):
        return found
    block, spans = _match_stretches(length, asked)
    order = np.argsort(block, kind="stable")
    block, spans = block[order], spans[order]
    return pa.concat_tables([found, _rows(_STRETCHES, [{"bucket": 0, "block": int(block[i]), "starts": spans[i:j].tobytes()} for i, j in _runs(block)])])


def union(spans: np.ndarray) -> np.ndarray:
    """Join overlapping and touching (start, end) spans."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[new, 0], reach[np.r_[np.flatnonzero(new)[1:], len(spans)] - 1]], 1)


@texts.frugal
def _cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
    gone = np.frombuffer(b"".join(answers["starts"].to_pylist()), np.int64).reshape(-1, 3)
    gone = gone[np.argsort(gone[:, 0], kind="stable")]
    bounds = np.searchsorted(gone[:, 0], np.arange(BLOCK_ROWS + 1))
    out = []
    for row, name, text in zip(docs["row"].to_pylist(), docs["id"].to_pylist(), docs["text"], strict=True):
        data, own = text.as_buffer().to_pybytes() if text.is_valid else b"", row % BLOCK_ROWS
        spans = gone[bounds[own] : bounds[own + 1], 1:]
        spans = union(spans).tolist() if len(spans) else []
        edges = [0, *(x for s in spans for x in s), len(data)]
        pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
        out.append({"id": name, "n_bytes": len(data), "removed": [{"start": a, "end": b} for a, b in spans],
                    "kept_sha256": hashlib.sha256(b"".join(pieces)).hexdigest(), "text": "".join(p.decode("utf-8", "ignore") for p in pieces), "row": row})
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.Table.from_pylist(out, pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", span), ("kept_sha256", pa.string()), ("text", pa.string()), ("row", pa.int64())]))


def drop_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that starts in a document with a smaller id.

    Returns one row per row of `docs`: the id, `n_bytes` before, the `removed`
    spans of bytes, `kept_sha256` of the bytes that are left, and the `text`
    they make, without the rests of characters that a cut went through.  `row` is
    the row's `monotonically_increasing_id` in `docs`.  A null text counts as empty.  Rows with the same id don't remove from each other.
    `docs` is read twice and should be a stored table.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    row = F.monotonically_increasing_id()
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).withColumn("row", row)
    rows = rows.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))
    buckets = bucket_count(rows, "text", BUCKET_BYTES)
    shared = shared_keys(rows, "row", "text", lambda c: _anchors(length, c), buckets)
    shared = shared.select(F.floor(F.col("id") / BLOCK_ROWS).alias("block"), "shared")
    blocks = rows.groupBy("block")
    sent = blocks.cogroup(shared.groupBy("block")).applyInArrow(lambda a, b: _send(length, buckets, a, b), _STRETCHES)
    answers = sent.groupBy("bucket").applyInArrow(lambda t: _match(length, t), _STRETCHES)
    return blocks.cogroup(answers.select("block", "starts").groupBy("block")).applyInArrow(lambda a, b: _cut(a, b), _KEPT).withColumnRenamed("id", id_column)
