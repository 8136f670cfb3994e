"""Product quantisation of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds over all vectors, in exact integer arithmetic.
Entries stand in groups.  A vector keeps, for each part and group, a lower
bound on the distance to the group's entries and the round in which it was
measured.  All earlier codebooks are retained too, so a bound of an old round
is lowered by the way that the group's entries have really moved since then,
which is shorter than the sum of their steps.  Only groups whose bound still
lies below the best distance found are measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path

#: Components become whole multiples of 1 / SCALE, and stay within REACH.
SCALE = 1024
REACH = 1 << 27
HALVINGS = 4
_SUMS = "part int, entry int, at int, total long"


def halved(points: np.ndarray, members: np.ndarray, times: int = HALVINGS) -> list[np.ndarray]:
    """Split entries into groups of near ones by halving them along their widest direction; each in rising order."""
    if not times or len(members) < 2 or not points.shape[1]:
        return [np.sort(members)]
    centred = points[members] - points[members].mean(0)
    along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
    order = members[np.argsort(along, kind="stable")]
    half = len(order) // 2
    return halved(points, order[:half], times - 1) + halved(points, order[half:], times - 1)


class Part:
    """One part position: its codebooks of all rounds and the groups of their entries."""

    def __init__(self, first: np.ndarray) -> None:
        self.books = [first]
        self.groups = halved(first.astype(np.float64), np.arange(len(first)))
        self.group_of = np.zeros(len(first), np.int64)
        for g, members in enumerate(self.groups):
            self.group_of[members] = g

    def moved(self) -> np.ndarray:
        """For each earlier round and group, the longest way of an entry from there to its place now."""
        ways = [np.sqrt(((self.books[-1] - book).astype(np.float64) ** 2).sum(1)) for book in self.books]
        return np.array([[way[members].max() for members in self.groups] for way in ways])

    def assign(self, points: np.ndarray, entry: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Update each point's nearest entry, ties to the lower number, and its bounds; return squared distances."""
        book = self.books[-1]
        reach = max(1, int(np.abs(points).max(initial=0)), int(np.abs(book).max(initial=0)))
        exact = np.float64 if 4 * reach * reach * max(1, book.shape[1]) < 1 << 53 else np.int64
        points, book = points.astype(exact), book.astype(exact)
        own = self.group_of[entry]
        low = bounds - np.take_along_axis(self.moved(), stamps.astype(np.int64), 0) - 1e-3
        best = np.full(len(points), np.iinfo(np.int64).max)

        def measure(rows: np.ndarray, g: int) -> None:
            members = self.groups[g]
            near, centres = points[rows], book[members]
            squares = (near * near).sum(1)[:, None] - 2 * (near @ centres.T) + (centres * centres).sum(1)
            nearest = squares.argmin(1)
            distance = squares[np.arange(len(rows)), nearest].astype(np.int64)
            found = members[nearest]
            better = (distance < best[rows]) | ((distance == best[rows]) & (found < entry[rows]))
            entry[rows[better]], best[rows[better]] = found[better], distance[better]
            bounds[rows, g] = np.minimum(np.sqrt(distance), 65535)  # cut down to whole numbers, so still a bound
            stamps[rows, g] = len(self.books) - 1

        for g in range(len(self.groups)):
            measure(np.flatnonzero(own == g), g)
        for g in range(len(self.groups)):
            measure(np.flatnonzero((own != g) & (low[:, g] <= np.sqrt(best))), g)
        return best

    def refine(self, sums: np.ndarray, counts: np.ndarray) -> None:
        """Add the codebook of means, rounded down; an entry without points stays."""
        self.books.append(np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], self.books[-1]))


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Rows of equal binary values as a matrix of their own."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).copy()


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix)], pa.binary())


def _assign(parts: list[Part], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = [len(p.groups) for p in parts]
    cuts = np.cumsum([0, *groups])
    width = parts[0].books[0].shape[1]
    for batch in batches:
        n = len(batch)
        kept = batch.columns[:-5]
        points = np.asarray(batch.column("_vector").flatten()).reshape(n, len(parts) * width).astype(np.int64)
        if len(parts[0].books) == 1:  # nothing is known yet: all bounds are 0
            entries, bounds, stamps = np.zeros((n, len(parts)), np.int64), np.zeros((n, cuts[-1]), np.uint16), np.zeros((n, cuts[-1]), np.uint8)
        else:
            entries = _matrix(batch.column("_entries"), np.uint16, len(parts)).astype(np.int64)
            bounds, stamps = _matrix(batch.column("_bounds"), np.uint16, cuts[-1]), _matrix(batch.column("_stamps"), np.uint8, cuts[-1])
        error = np.zeros(n, np.int64)
        for i, part in enumerate(parts):
            of = slice(cuts[i], cuts[i + 1])
            error += part.assign(points[:, i * width : (i + 1) * width], entries[:, i], bounds[:, of], stamps[:, of])
        state = [batch.column("_vector"), _binary(entries.astype(np.uint16)), _binary(bounds), _binary(stamps), pa.array(error)]
        yield pa.RecordBatch.from_arrays([*kept, *state], batch.schema.names)


def _sum(parts: int, entries: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part, entry and place in it, the sum over one task's points; at -1 their number."""
    sums = None
    for batch in batches:
        n = len(batch)
        points = np.asarray(batch.column(0).flatten()).reshape(n, parts, -1)
        chosen = _matrix(batch.column(1), np.uint16, parts)
        if sums is None:
            sums = np.zeros((parts, entries, 1 + points.shape[2]), np.int64)
        for i in range(parts):
            np.add.at(sums[i], chosen[:, i], np.c_[np.ones(n, np.int64), points[:, i]])
    if sums is not None:
        part, entry = np.nonzero(sums[:, :, 0])
        width = sums.shape[2]
        columns = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(-1, width - 1), len(part))]
        yield pa.RecordBatch.from_arrays([*(pa.array(c.astype(np.int32)) for c in columns), pa.array(sums[part, entry].ravel())], ["part", "entry", "at", "total"])


def whole_components(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite components, with these as integers in `_vector`."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    scaled = lambda x: F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.floor(F.greatest(F.lit(-1e6), F.least(F.lit(1e6), x.cast("double"))) * SCALE))).cast("int")
    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn("_vector", F.transform(column, scaled))


def compress(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace vectors by short codes: a table of codes and one codebook per part.

    Components are rounded down to multiples of 1/1024; codebooks start as the
    parts of the `entries` vectors with the smallest ids.  The table has the
    id, the columns to `keep`, `code` (an entry's number for each part) and
    `error`, the squared distance between the vector and what its code stands
    for, in units of 1/1024 squared.

    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors are filled up with zeros to the longest one's length, and
    that to a multiple of `parts`.  Components beyond 131,072 count as that.
    Repeated rows each have a code; no vectors give no codes and empty
    codebooks.  With fewer vectors than entries, there are as many entries as vectors.
    """
    spark = vectors.sparkSession
    whole = whole_components(vectors.select(id_column, *keep, column), column).drop(column)
    longest = whole.agg(F.max(F.size("_vector"))).first()[0] or 0
    width = -(-longest // parts)
    zeros = F.array_repeat(F.lit(0), F.lit(width * parts) - F.size("_vector"))
    whole = whole.withColumn("_vector", F.concat("_vector", zeros))
    first = whole.orderBy(F.asc_nulls_first(id_column), "_vector").select("_vector").limit(entries).collect()
    start = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width)
    books = [Part(start[:, i]) for i in range(parts)]
    empty = [F.lit(None).cast("binary").alias(c) for c in ("_entries", "_bounds", "_stamps")]
    state = whole.select(id_column, *keep, "_vector", *empty, F.lit(0).cast("long").alias("error"))
    if not first:
        return state.select(id_column, *keep, F.array().cast("array<int>").alias("code"), "error"), [b.books[-1] for b in books]
    schema = state.schema
    for _ in range(rounds):
        path = scratch_path(spark, "vector-codes")
        state.mapInArrow(lambda b, books=books: _assign(books, b), schema).write.parquet(path)
        state = spark.read.parquet(path)
        sums = state.select("_vector", "_entries").mapInArrow(lambda b: _sum(parts, len(first), b), _SUMS)
        got = sums.groupBy("part", "entry", "at").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros((parts, len(first), 1 + width), np.int64)
        total[got["part"].to_numpy(), got["entry"].to_numpy(), got["at"].to_numpy() + 1] = got["total"].to_numpy()
        for book, own in zip(books, total, strict=True):
            book.refine(own[:, 1:], own[:, 0])
    final = state.mapInArrow(lambda b: _assign(books, b), schema)
    number = lambda i: F.conv(F.concat(*(F.hex(F.substring("_entries", 2 * i + k, 1)) for k in (2, 1))), 16, 10).cast("int")
    return final.select(id_column, *keep, F.array(*(number(i) for i in range(parts))).alias("code"), "error"), [b.books[-1] for b in books]
