"""Removing repeated runs of words, counted by super-k-mers.

A window is a fixed number of consecutive words. Its minimiser is the least hash
of the short word runs inside it, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs. Neighbours that do travel together, as
one packed string that holds them all, to the bucket of their minimiser. There,
sorting the windows by their words counts each exactly.

Two things keep the shuffle small. A minimiser met once can have no repeated
window, so its string stays where it is. Equal strings are counted before they
travel: one of them stands for all. A minimiser with more different strings than
a task should take, such as one at the edge of a passage that very many
documents share, has its windows counted one by one, as rows."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tickhouse.llm.textbytes import IS_SPACE, RangeHash, hash_words, mix, pieces, words
from tickhouse.session import materialize

RUN = 8
BUCKET_STRINGS = 20_000
_OTHER = np.uint64(0xD6E8FEB86659FD93)


def _runs(at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive positions of one group."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (group[1:] != group[:-1])
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(at))[:len(first)] - 1


def _window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The word at which each window starts, and its row."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(row)) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts), row


def _lists(column: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """The entries of a column of lists, and the row of each."""
    return np.repeat(np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy()), column.flatten()


def _pack(length: int):
    """One row for each run of windows with one minimiser."""
    def run(batches):
        for batch in batches:
            for row0, data, offsets, base in pieces(batch.column(1), IS_SPACE, length - 1):
                starts, ends, first = words(data, offsets, IS_SPACE)
                at, row = _window_starts(first, length)
                if not len(at):
                    continue
                hashed = RangeHash(hash_words(data, starts, ends))
                short = mix(hashed.every(RUN))
                least = np.lib.stride_tricks.sliding_window_view(short, length - RUN + 1).min(axis=1)[at]
                # A run ends where the minimiser changes or the text does.
                a, b = _runs(at, np.cumsum(np.concatenate([[False], (least[1:] != least[:-1]) | (row[1:] != row[:-1])])))
                # One that goes on when its first minimiser is left behind may repeat windows of its own.
                # In two parts, it is not taken for a minimiser met once.
                left = np.flatnonzero(short[at] == least)
                cut = np.append(left, len(at))[np.searchsorted(left, a)]
                cut = cut[cut < b]
                a, b = np.sort(np.concatenate([a, cut + 1])), np.sort(np.concatenate([b, cut]))
                low, high = at[a], at[b] + length
                content = mix(hashed.ranges(low, high) + mix((high - low).astype(np.uint64)))
                origin = base - offsets[row[a]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row0 + row[a])), pa.array(starts[low] + origin),
                     pa.array(ends[high - 1] + origin), pa.array(least[a].view(np.int64)),
                     pa.array(content.view(np.int64))], ["id", "start", "end", "minimiser", "content"])
    return run


def _cut(batches):
    """The packed strings at the places listed with each text."""
    for batch in batches:
        texts, places = batch.column(1).cast(pa.large_binary()), batch.column(2)
        owner, listed = _lists(places)
        spans = zip(owner.tolist(), listed.field("start").to_pylist(), listed.field("end").to_pylist())
        held, done, strings = -1, 0, []
        for at, (row, start, end) in enumerate(spans, 1):
            if row != held:
                held, text = row, memoryview(texts[row].as_buffer())
            strings.append(bytes(text[start:end]))
            if at == len(owner) or at - done == 10_000:
                part = listed.slice(done, at - done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[done:at])), *(part.field(name) for name in ("bucket", "start", "n")),
                     pa.array(strings, pa.binary())], ["id", "bucket", "start", "n", "packed"])
                done, strings = at, []


def _read_packed(packed) -> tuple[np.ndarray, ...]:
    """Word bounds of packed strings, put one after the other."""
    column = packed.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    return data, offsets, *words(data, offsets, IS_SPACE)


def _number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left * (right.max() + 1) + right, return_inverse=True)[1]


def number_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Equal numbers for equal runs of ``length`` words, from sorting words, then
    pairs of words, pairs of pairs, and so on."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = data[np.cumsum(inside[:-1], dtype=np.int8) > 0] if len(data) else data
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    numbers, size = spelled.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while size < length:
        step = min(size, length - size)
        numbers = _number_pairs(numbers[:-step], numbers[step:])
        size += step
    return numbers


def _sort_windows(length: int):
    """Places of the windows of a bucket that occur more than once, in strings
    that stand for themselves only."""
    def run(table: pa.Table) -> pa.Table:
        data, offsets, starts, ends, first = _read_packed(table["packed"].combine_chunks())
        at, row = _window_starts(first, length)
        number = number_windows(data, starts, ends, length)[at]
        copies = table["n"].to_numpy()[row]
        again = np.flatnonzero((np.bincount(number, weights=copies)[number] > 1) & (copies == 1))
        at, row = at[again], row[again]
        a, b = _runs(at, row)
        origin = table["start"].to_numpy()[row[a]] - offsets[row[a]]
        return pa.table({"id": table["id"].take(pa.array(row[a])), "start": pa.array(starts[at[a]] + origin),
                         "end": pa.array(ends[at[b] + length - 1] + origin)})
    return run


def _list_windows(length: int):
    """One row for each window of packed strings, with 128 bits of hash."""
    def run(batches):
        for batch in batches:
            data, offsets, starts, ends, first = _read_packed(batch.column(4))
            at, row = _window_starts(first, length)
            hashed = hash_words(data, starts, ends)
            keys = [mix(RangeHash(h).every(length)[at]).view(np.int64) for h in (hashed, mix(hashed + _OTHER))]
            origin = batch.column(2).to_numpy()[row] - offsets[row]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array(starts[at] + origin), pa.array(ends[at + length - 1] + origin),
                 batch.column(3).take(rows), *map(pa.array, keys)], ["id", "start", "end", "n", "key", "other"])
    return run


def repeated_windows(docs: DataFrame, length: int, bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """``(id, start, end)``: byte ranges of ``(id, text)`` made of runs of
    ``length`` words that start elsewhere too. Ranges may overlap."""
    id_type = docs.schema["id"].dataType.simpleString()
    found = materialize(docs.mapInArrow(
        _pack(length), f"id {id_type}, start long, end long, minimiser long, content long"), "packed-windows")
    # What is joined by a frequent minimiser is written first: adaptive execution
    # splits a hot key of a join only if no aggregation lies in between.
    repeated = materialize(found.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser"), "minimisers")
    found = materialize(found.join(repeated, "minimiser"), "shared-minimisers")
    strings = materialize(found.groupBy("minimiser", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "end")).alias("place")), "strings")
    whole = found.join(strings.where("n > 1").select("minimiser", "content"), ["minimiser", "content"]).select("id", "start", "end")

    # Minimisers of several strings: some of their windows may be equal.
    several = materialize(strings.groupBy("minimiser").agg(F.count("*").alias("m")).where("m > 1"), "mixed-minimisers")
    total = several.agg(F.sum("m")).first()[0] or 0
    buckets = 1 + total // bucket_strings
    bucket = F.when(F.col("m") <= bucket_strings, F.pmod(F.xxhash64("minimiser"), F.lit(buckets)).cast("int"))
    places = (strings.join(several, "minimiser").select("place.*", "n", bucket.alias("bucket"))
              .groupBy("id").agg(F.collect_list(F.struct("bucket", "start", "end", "n")).alias("places")))
    packed = docs.join(places.hint("merge"), "id").mapInArrow(
        _cut, f"id {id_type}, bucket int, start long, n long, packed binary")
    ranges = f"id {id_type}, start long, end long"
    if several.where(F.col("m") > bucket_strings).isEmpty():
        return whole.unionByName(packed.groupBy("bucket").applyInArrow(_sort_windows(length), ranges))
    packed = materialize(packed, "packed-strings")
    listed = materialize(packed.where("bucket is null").mapInArrow(
        _list_windows(length), f"{ranges}, n long, key long, other long"), "listed-windows")
    again = materialize(listed.groupBy("key", "other").agg(F.sum("n").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    return reduce(DataFrame.unionByName, [
        whole, packed.where("bucket is not null").groupBy("bucket").applyInArrow(_sort_windows(length), ranges),
        listed.where("n = 1").join(again, ["key", "other"]).select("id", "start", "end")])


def _keep_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, stays: np.ndarray) -> list[bytes]:
    """The words that stay in each row, joined by one space."""
    kept = np.flatnonzero(stays)
    sizes = ends[kept] - starts[kept] + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(bounds[-1]) + np.repeat(starts[kept] - bounds[:-1], sizes)
    source[bounds[1:] - 1] = 0
    joined = data[source] if len(source) else np.zeros(0, np.uint8)
    joined[bounds[1:] - 1] = 32
    cuts = bounds[np.searchsorted(kept, first)]
    joined = joined.tobytes()
    return [joined[a:max(a, b - 1)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _remove(batches):
    for batch in batches:
        n_words, n_removed = np.zeros((2, batch.num_rows), dtype=np.int64)
        kept = [[] for _ in range(batch.num_rows)]
        owner, spans = _lists(batch.column(2))
        low, high = (spans.field(name).to_numpy() for name in ("start", "end"))
        for row0, data, offsets, base in pieces(batch.column(1), IS_SPACE):
            starts, ends, first = words(data, offsets, IS_SPACE)
            rows = len(offsets) - 1
            here = slice(*np.searchsorted(owner, [row0, row0 + rows]))
            origin, stop = offsets[owner[here] - row0], offsets[owner[here] - row0 + 1]
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            for edge, step in ((low, 1), (high, -1)):
                np.add.at(change, np.searchsorted(starts, np.clip(edge[here] - base + origin, origin, stop)), step)
            stays = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(~stays)])[first]
            n_words[row0:row0 + rows] += np.diff(first)
            n_removed[row0:row0 + rows] += np.diff(before)
            for row, text in enumerate(_keep_words(data, starts, ends, first, stays), row0):
                if text:
                    kept[row].append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words), pa.array(n_removed), pa.array(map(b" ".join, kept), pa.binary())],
            ["id", "n_words", "n_removed", "kept"])


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35,
                            bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """``(id_col, n_words, n_removed, kept)`` per document.

    Words are what ASCII white space separates. Every word is removed that lies
    in a run of ``length`` words (at least 8) which also starts anywhere else, in
    the same document or another; all occurrences go. ``kept`` holds the UTF-8
    bytes of the other words, joined by single spaces. A task sorts about
    ``bucket_strings`` packed strings; the result does not depend on it. A null
    text has no words. Ids must be unique. Other columns are not read."""
    if length < RUN:
        raise ValueError(f"length must be at least {RUN}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = (repeated_windows(texts, length, bucket_strings).groupBy("id")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.join(spans.hint("merge"), "id", "left")
            .mapInArrow(_remove, f"id {id_type}, n_words long, n_removed long, kept binary")
            .withColumnRenamed("id", id_col))
