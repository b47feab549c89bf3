"""Suffix-array deduplication down to a fixed depth.

To find every string of ``length`` bytes that starts in more than one place,
suffixes need ordering by their first ``length`` bytes only. This is done by
passes from the most significant digit on; a suffix alone in its group after a
pass is settled, and groups that are still equal at full depth are exactly the
repeated strings.

The first digit is chosen so that neighbouring suffixes travel together: the
anchor, which is the gram of least hash among those within ``length`` bytes.
Equal strings have equal anchors. One row per anchor stands for all suffixes
that share it, about one for every 85 bytes at a length of 200. Rows whose
whole surroundings are equal are settled as one. Only where an anchor is
repeated in different surroundings are suffixes ordered further: by tasks that
each take a bounded number of surroundings. An anchor with more of them than a
task takes, such as one in a passage that very many documents share, is first
split by further digits, the bytes next to the anchor."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickhouse.llm.textbytes import SLICE_BYTES, RangeHash, mix, slices
from tickhouse.session import materialize

GRAM = 32
BUCKET_ROWS = 40_000
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POSITION_BITS = np.uint64(28)


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Of a slice: for each anchor its row, the first and last start it stands
    for and its own place (within the row), its gram hash and the hash of its
    surroundings."""
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return (empty,) * 6
    hashed = RangeHash(data)
    grams = mix(hashed.every(GRAM))
    ordered = grams >> _POSITION_BITS << _POSITION_BITS | np.arange(len(grams), dtype=np.uint64)
    at = (_least_within(ordered, length - GRAM + 1) & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(row)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    at = at[starts]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])])[:len(row)])
    if not len(new):
        return (empty,) * 6
    first, last, at, row = starts[new], starts[np.append(new[1:], len(row)) - 1], at[new], row[new]
    around = _surroundings(hashed, first, last, at, length)
    return (row, *(x - offsets[row] for x in (first, last, at)), grams[at].view(np.int64), around)


def _surroundings(hashed: RangeHash, first: np.ndarray, last: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return mix(hashed.ranges(first, last + length) + (at - first).astype(np.uint64) * _STEP
               + mix((last - first).astype(np.uint64))).view(np.int64)


def _anchor_rows(batch: pa.RecordBatch, row: np.ndarray, first, last, at, gram, around) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(row)), pa.array(first), pa.array(last), pa.array((at - first).astype(np.int32)),
         pa.array(gram), pa.array(around)], ["id", "first", "last", "ahead", "gram", "around"])


def _find_anchors(length: int, piece_bytes: int):
    def run(batches):
        for batch, data, offsets in slices(batches, "text", piece_bytes):
            # A very long text comes alone. It is cut into pieces; each start lies in one.
            step = max(piece_bytes, len(data) if len(offsets) > 2 else 1)
            for low in range(0, max(len(data) - length + 1, 1), step):
                piece = data[low:low + step + length - 1]
                row, first, last, at, gram, around = anchors(piece, offsets if len(offsets) > 2 else np.array([0, len(piece)]), length)
                yield _anchor_rows(batch, row, first + low, last + low, at + low, gram, around)
    return run


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """The places listed for the rows of a batch, and the row of each."""
    places = pa.Table.from_batches([batch.select(["places"])])["places"].combine_chunks()
    return np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy())), places.flatten()


def _split_anchors(length: int, width: int):
    """Cut the starts of an anchor into runs of ``width``, by their distance from
    it. A run's gram is then all that its suffixes have in common."""
    def run(batches):
        for batch, data, offsets in slices(batches, "text"):
            row, flat = _places(batch)
            first, last, ahead = (flat.field(n).to_numpy().astype(np.int64) for n in ("first", "last", "ahead"))
            first, last = first + offsets[row], last + offsets[row]
            at = first + ahead
            nearest = (at - last) // width
            runs = ahead // width - nearest + 1
            part = np.repeat(np.arange(len(row)), runs)
            near = (nearest[part] + np.arange(len(part)) - np.repeat(np.cumsum(runs) - runs, runs)) * width
            row, at = row[part], at[part]
            far = np.minimum(near + width - 1, length - GRAM)
            first, last = np.maximum(first[part], at - far), np.minimum(last[part], at - near)
            hashed = RangeHash(data)
            common = mix(hashed.ranges(at - near, at - far + length) + mix((near * length + width).astype(np.uint64)))
            yield _anchor_rows(batch, row, *(x - offsets[row] for x in (first, last, at)), common.view(np.int64),
                               _surroundings(hashed, first, last, at, length))
    return run


def _cut_surroundings(length: int):
    def run(batches):
        for batch, data, offsets in slices(batches, "text"):
            row, flat = _places(batch)
            first, last = (flat.field(n).to_numpy() for n in ("first", "last"))
            starts = offsets[row] + first
            pieces = [data[a:b].tobytes() for a, b in zip(starts, starts + last - first + length)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), flat.field("bucket"),
                                              pa.array(first), pa.array(pieces, pa.binary())],
                                             ["id", "bucket", "first", "bytes"])
    return run


def _order_suffixes(length: int, passes: int = 4):
    """Order the suffixes of a bucket by a quarter of their depth at a time."""
    def run(table: pa.Table) -> pa.Table:
        column = table["bytes"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        counts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(row)) + row * (length - 1)
        hashed = RangeHash(data)
        for digit in range(1, passes + 1):
            keys = hashed.ranges(starts, starts + length * digit // passes)
            order = np.argsort(keys)
            same = keys[order][1:] == keys[order][:-1]
            tied = np.sort(order[np.append(same, False) | np.insert(same, 0, False)]) if len(order) else order
            starts, row = starts[tied], row[tied]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(row) != 0)])[:len(row)])
        ends = np.append(new[1:], len(row))[:len(new)] - 1
        origin = table["first"].to_numpy()[row[new]] - offsets[row[new]]
        return pa.table({"id": table["id"].take(pa.array(row[new])), "start": pa.array(starts[new] + origin),
                         "end": pa.array(starts[ends] + origin + length)})
    return run


def _with_places(docs: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    listed = places.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return docs.join(listed.hint("merge"), "id")


def repeated_places(docs: DataFrame, length: int, bucket_rows: int = BUCKET_ROWS,
                    piece_bytes: int = SLICE_BYTES) -> DataFrame:
    """``(id, start, end)``: byte ranges of ``(id, text)`` made of strings of
    ``length`` bytes that start elsewhere too. Ranges may overlap."""
    id_type = docs.schema["id"].dataType.simpleString()
    anchor_type = f"id {id_type}, first long, last long, ahead int, gram long, around long"
    found, width = docs.mapInArrow(_find_anchors(length, piece_bytes), anchor_type), length - GRAM + 1
    whole, mixed = [], []
    while True:
        # What is joined by a frequent gram is written first: adaptive execution
        # splits a hot key of a join only if no aggregation lies in between.
        found = materialize(found, "anchors")
        repeated = materialize(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-grams")
        open_ = materialize(found.join(repeated, "gram"), "repeated-anchors")
        kinds = materialize(open_.groupBy("gram", "around").agg(
            F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "ahead")).alias("place")), "surroundings")
        whole.append(open_.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
            "id", F.col("first").alias("start"), (F.col("last") + length).alias("end")))
        # Grams met in several surroundings: order the suffixes around each of them.
        several = materialize(kinds.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1"), "mixed-grams")
        places = kinds.join(several, "gram").select("gram", "m", "place.*")
        many = F.col("m") > bucket_rows // 2
        mixed.append(places.where(~many))
        if several.where(many).isEmpty():
            break
        # Runs of one start have nothing but what they share, so this ends.
        width = -(-width // 4)
        found = _with_places(docs, places.where(many), "first", "last", "ahead").mapInArrow(
            _split_anchors(length, width), anchor_type)

    mixed = reduce(DataFrame.unionByName, mixed)
    buckets = 1 + mixed.count() // bucket_rows
    bucket = F.pmod(F.xxhash64("gram"), F.lit(buckets)).cast("int")
    partly = (_with_places(docs, mixed.withColumn("bucket", bucket), "first", "last", "bucket")
              .mapInArrow(_cut_surroundings(length), f"id {id_type}, bucket int, first long, bytes binary")
              .groupBy("bucket").applyInArrow(_order_suffixes(length), f"id {id_type}, start long, end long"))
    return reduce(DataFrame.unionByName, whole, partly)


def _cut_out(batches):
    for batch, data, offsets in slices(batches, "text"):
        kept, removed, runs = [], [], []
        for text, stop, found in zip(offsets[:-1], offsets[1:], batch.column(2)):
            found = found.values
            low, high = (found.field(name).to_numpy() for name in ("start", "end")) if found else np.zeros((2, 0), dtype=np.int64)
            order = np.argsort(low, kind="stable")
            low, high = low[order], np.maximum.accumulate(high[order])
            # A run begins where no earlier span reaches.
            new = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1]])[:len(low)])
            low, high = low[new], high[np.append(new[1:], len(low))[:len(new)] - 1]
            kept.append(b"".join(data[a:b].tobytes() for a, b in zip([text, *(text + high)], [*(text + low), stop])))
            removed.append(int((high - low).sum()))
            runs.append(len(low))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   bucket_rows: int = BUCKET_ROWS, piece_bytes: int = SLICE_BYTES) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)`` per document.

    Every byte is removed that lies in a string of ``length`` bytes (at least
    64) which also starts anywhere else, in the same document or another; all
    occurrences go. ``kept`` holds the remaining UTF-8 bytes, ``n_spans`` counts
    the maximal runs removed. A task orders the suffixes of about ``bucket_rows``
    places and reads longer texts by ``piece_bytes``; the result does not depend on
    either. A null text is empty. Ids must be
    unique. Other columns are not read."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = (repeated_places(texts, length, bucket_rows, piece_bytes).groupBy("id")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans.hint("merge"), "id", "left")
            .mapInArrow(_cut_out, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_col))
