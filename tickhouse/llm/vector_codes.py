"""Vector compression by product quantisation, with adaptive distance bounds.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook. Codebooks are learned by k-means, whose
assignments are where the time goes. Most parts keep their entry from one round
to the next, and bounds prove it without measuring all distances: with each part
travel its ``b`` closest entries, a lower bound on the distance to each, in
ascending order, and one outer bound for all others. When entries move, bounds
shrink by as much. Only entries whose bound does not exceed the distance to the
present entry are measured; all of them only if the outer bound fails. ``b``
starts at a quarter of the entries and shrinks to what was needed.

Components are whole numbers (256ths, rounded down), and distances are compared
as whole numbers, so results do not depend on how rows are dealt to tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tickhouse.session import materialize

STEPS = 256


def is_finite(vector: Column) -> Column:
    """Whether a vector has a value and so has each component."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _whole(column, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if pc.any(pc.not_equal(pc.list_value_length(column), width)).as_py():
        raise ValueError(f"all vectors must have {width} components")
    return column.flatten().to_numpy().reshape(len(column), width)


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole square roots, rounded down."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) * (roots + 1) <= squares)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    difference = points - entries
    return np.einsum("...i,...i->...", difference, difference)


def _nearest(points: np.ndarray, book: np.ndarray, b: int) -> tuple[np.ndarray, ...]:
    """Measure all entries: the ``b`` nearest, their bounds, the outer bound and
    the least squared distance. Equal distances go by entry number."""
    k = len(book)
    keys = _squares(points[:, None, :], book) * k + np.arange(k)
    if b < k:
        keys = np.partition(keys, b, axis=1)
        outer = _root(keys[:, b] // k)
    else:
        outer = np.full(len(points), np.iinfo(np.int32).max)
    keys = np.sort(keys[:, :b], axis=1)
    return keys % k, _root(keys // k), outer, keys[:, 0] // k


def reassign(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray,
             outer: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest entries after each moved by at most ``moved``, from the bounds
    before. Also returns how many places of the list were needed."""
    k, b = len(book), near.shape[1]
    outer = outer - moved.max(initial=0)
    low = np.minimum(low - moved[near], outer[:, None])
    low = np.maximum(np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1], 0)
    present = _squares(points, book[near[:, 0]])
    low[:, 0] = 0
    open_ = np.maximum(outer, 0) ** 2 <= present if b < k else np.zeros(len(points), dtype=bool)
    check = (low * low <= present[:, None]) & ~open_[:, None]
    needed = int(check.sum(axis=1).max(initial=1))

    row, place = np.nonzero(check)
    keys = np.full(near.shape, np.iinfo(np.int64).max)
    keys[row, place] = _squares(points[row], book[near[row, place]]) * k + near[row, place]
    best = keys.argmin(axis=1)
    least = keys[np.arange(len(points)), best] // k
    low[row, place] = _root(keys[row, place] // k)
    # The nearest comes first; the others stay in the order of their bounds.
    rank = low.copy()
    rank[np.arange(len(points)), best] = -1
    order = np.argsort(rank, axis=1, kind="stable")
    near, low = np.take_along_axis(near, order, axis=1), np.take_along_axis(low, order, axis=1)
    if open_.any():
        near[open_], low[open_], outer[open_], least[open_] = _nearest(points[open_], book, b)
    return near, low, outer, least, needed


def _rows(fixed: list, vectors: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray, error: np.ndarray) -> pa.RecordBatch:
    """Lists hold the nearest entry of each part, then each second nearest, ..."""
    def lists(values):
        values = values.reshape(len(vectors), -1).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
    return pa.RecordBatch.from_arrays([*fixed, *map(lists, (vectors, near, low, outer)), pa.array(error)],
                                      ["id", "label", "vector", "near", "low", "outer", "error"])


def _first_codes(books: np.ndarray, limit: int):
    parts, k, width = books.shape
    b = max(1, k // 4)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                vectors = to_steps(_whole(rows.column(2), parts * width), limit)
                found = [_nearest(vectors[:, p * width:(p + 1) * width], books[p], b) for p in range(parts)]
                near, low, outer, error = (np.stack(x, axis=-1) for x in zip(*found))
                yield _rows(rows.columns[:2], vectors, near, low, outer, error.sum(axis=1))
    return run


def _next_codes(books: np.ndarray, moved: np.ndarray):
    parts, k, width = books.shape

    def run(batches):
        for batch in batches:
            vectors, outer = _whole(batch.column(2), parts * width).astype(np.int64), _whole(batch.column(5), parts).astype(np.int64)
            offsets = batch.column(3).offsets.to_numpy()
            near, low = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (3, 4))
            # Rows may come with lists of several lengths: the shortest holds for all.
            sizes = np.diff(offsets)
            size = int(sizes.min(initial=parts * k))
            longer = np.flatnonzero(sizes > size)
            cells = offsets[:-1, None] - offsets[0] + np.arange(size)
            if len(longer):
                outer[longer] = np.minimum(outer[longer], low[offsets[longer, None] - offsets[0] + size + np.arange(parts)])
            near, low = (x[cells].reshape(len(vectors), -1, parts) for x in (near, low))
            found = [reassign(vectors[:, p * width:(p + 1) * width], books[p], moved[p], near[:, :, p], low[:, :, p], outer[:, p])
                     for p in range(parts)]
            b = min(near.shape[1], max(1, k // 8, *(x[4] for x in found)))
            near, low, outer, error = (np.stack(x, axis=-1) for x in list(zip(*found))[:4])
            if b < near.shape[1]:
                outer = np.minimum(outer, low[:, b])
            yield _rows(batch.columns[:2], vectors, near[:, :b], low[:, :b], outer, error.sum(axis=1))
    return run


def _sum_parts(parts: int, k: int, width: int):
    """What a task adds to the sum and number of the parts of each entry."""
    def run(batches):
        sums, counts = np.zeros((parts * k, width), dtype=np.int64), np.zeros(parts * k, dtype=np.int64)
        for batch in batches:
            cells = (_whole(batch.column(1), parts) + np.arange(parts) * k).ravel()
            np.add.at(sums, cells, _whole(batch.column(0), parts * width).reshape(-1, width))
            counts += np.bincount(cells, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["cell", "position", "total", "n"])
    return run


def to_steps(vectors: np.ndarray, limit: int) -> np.ndarray:
    steps = np.floor(vectors.astype(np.float64) * STEPS)
    if np.abs(steps).max(initial=0) > limit:
        raise ValueError(f"components must lie within {limit / STEPS:g} of 0")
    return steps.astype(np.int64)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(id_col, label_col, codes, error)`` per vector, and the codebooks.

    ``codes`` names the nearest codebook entry of each of ``parts`` equal parts,
    ``error`` is the sum of their squared distances, in 256ths of a component.
    Codebooks, an array by part, entry and component, start as the vectors of
    the ``entries`` smallest ids and are moved ``rounds`` times to the mean of
    their parts, rounded down; an unused entry stays. Equal distances go to the
    lower entry.

    Rows without a vector, or with a component that is null or not finite, are
    left out. All others must have one length, a multiple of ``parts``, and
    components small enough for exact sums (within about 262,000 for parts of
    four). Of an empty table, codebooks are empty. Other columns are not read."""
    kept = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(
        is_finite(F.col("vector")))
    types = [kept.schema[name].dataType.simpleString() for name in ("id", "label")]
    first = kept.orderBy("id", "vector").limit(entries).collect()
    if not first:
        empty = vectors.sparkSession.createDataFrame([], "id {}, label {}, codes array<int>, error long".format(*types))
        return empty.toDF(id_col, label_col, "codes", "error"), np.zeros((parts, 0, 0), dtype=np.int64)
    length, k = len(first[0].vector), len(first)
    if not length or length % parts or any(len(r.vector) != length for r in first):
        raise ValueError(f"all vectors must have one length, a multiple of {parts}")
    width = length // parts
    limit = math.isqrt((1 << 63) // (k * width)) // 2 - 1
    books = to_steps(np.array([r.vector for r in first]), limit).reshape(k, parts, width).transpose(1, 0, 2)

    state = "id {}, label {}, vector array<int>, near array<int>, low array<int>, outer array<int>, error long".format(*types)
    coded = materialize(kept.mapInArrow(_first_codes(books, limit), state), "vector-codes")
    for _ in range(rounds):
        used = coded.select("vector", F.slice("near", 1, parts).alias("codes")).mapInArrow(
            _sum_parts(parts, k, width), "cell long, position long, total long, n long")
        before, books = books, books.copy()
        for cell, position, total, n in used.groupBy("cell", "position").agg(F.sum("total"), F.sum("n")).collect():
            books[cell // k, cell % k, position] = total // n
        moved = _root(_squares(books, before)) + 1
        moved[(books == before).all(axis=2)] = 0
        coded = materialize(coded.mapInArrow(_next_codes(books, moved), state), "vector-codes")
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col),
                        F.slice("near", 1, parts).alias("codes"), "error"), books


def error_by_label(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """All rows with ``label_error``: the error summed over rows of their label.
    Rows without a label belong together."""
    sums = materialize(coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col(label_col).eqNullSafe(F.col("_label")), "left").drop("_label")
