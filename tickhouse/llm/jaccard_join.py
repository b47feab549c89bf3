"""N-gram Jaccard join: link documents whose sets of word n-grams are alike.

Three steps, each exact:

1. Only the n-grams of least hash of each set are listed. Similar sets share a
   known number of them. Documents whose lists hold fewer shared n-grams are
   settled without being compared. An n-gram's hub is the least document that
   lists it; the others meet at the hubs of most of what they share, leaving out
   as many n-grams as cannot matter. Groups are not merged along chains: a
   document joins each of its hubs, mostly one.
2. The documents of a hub are dealt to blocks of bounded size. Each block is an
   inverted index, searched for every document's T-occurrence problem: lists
   are merged when short, the longest are only probed for the documents that
   can still reach the required overlap (DivideSkip).
3. The links of all blocks form the groups.

Documents with equal sets are searched once. No list, group or number of
partners is capped: a large group is searched block by block."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickhouse.llm.components import connected_components
from tickhouse.llm.textbytes import IS_SPACE, LOWER_ASCII, hash_words, mix, slices, words
from tickhouse.session import materialize

BLOCK_DOCUMENTS = 1024
# How many n-grams, in percent of a set, are listed beyond those that a similar
# set may lack. So many at least are shared. More of them cost a longer list and
# tell passages and phrases that unlike documents share from real likeness.
PREFIX_SLACK = 16
_STEP = np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int):
    """The sorted distinct n-gram hashes of each row of a slice, ASCII letters
    in lower case. A row with fewer than n words has one: all its words."""
    data = LOWER_ASCII[data]
    starts, ends, first = words(data, offsets, IS_SPACE)
    hashes = hash_words(data, starts, ends)
    grams = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        grams = mix(grams * _STEP + hashes[i:i + len(grams)])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        elif b > a:
            whole = np.full(1, b - a, dtype=np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * _STEP + h)
            yield whole
        else:
            yield hashes[:0]


def prefix(grams: np.ndarray, percent: int) -> np.ndarray:
    """The least n-grams of a set: as many as a similar set may lack, and the
    slack (rounded up), which it then shares."""
    lacking = (100 - percent) * len(grams) // 100
    slack = (PREFIX_SLACK * len(grams) + 99) // 100
    return grams[:lacking + slack]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(n: int, percent: int):
    def run(batches):
        for batch, data, offsets in slices(batches, "text"):
            sets = list(ngram_sets(data, offsets, n))
            digests = mix(np.array([mix(g ^ _STEP).sum(dtype=np.uint64) for g in sets], dtype=np.uint64))
            lists = [prefix(g, percent) for g in sets]
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(g) for g in sets], pa.int64()), _signed(digests),
                 pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate(lists)))],
                ["id", "size", "digest", "grams"])
    return run


def occurrence_search(queries: list[np.ndarray], index: list[np.ndarray], percent: int):
    """For each query set, the positions in ``index`` of the sets similar to it.

    The lists of a query are ordered by length. A set that shares T n-grams
    with the query occurs at least T - L times outside the L longest lists, so
    those are not merged: they are probed for the remaining candidates only."""
    sizes = np.array([len(g) for g in index], dtype=np.int64)
    grams = np.concatenate([np.zeros(0, dtype=np.uint64), *index])
    owners = np.repeat(np.arange(len(index)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    for query in queries:
        low, high = np.searchsorted(grams, query), np.searchsorted(grams, query, side="right")
        least = -(-percent * len(query) // 100)
        by_length = np.argsort(high - low, kind="stable")
        low, high = low[by_length], high[by_length]
        lengths = high - low
        long = min(int(least / (0.01 * np.log2(max(lengths[-1], 2)) + 1)), least - 1)
        short = len(query) - long
        total = int(lengths[:short].sum())
        if not total:
            yield np.zeros(0, dtype=np.int64)
            continue
        skip = np.repeat(low[:short] - np.concatenate([[0], np.cumsum(lengths[:short])[:-1]]), lengths[:short])
        counts = np.bincount(owners[np.arange(total) + skip], minlength=len(index))
        near = np.flatnonzero(counts >= least - long)
        overlap = counts[near]
        for a, b in zip(low[short:], high[short:]):
            if b > a and len(near):
                at = np.searchsorted(owners[a:b], near)
                overlap = overlap + (owners[a:b][np.minimum(at, b - a - 1)] == near)
        yield near[100 * overlap >= percent * (len(query) + sizes[near] - overlap)]


def _search_block(n: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        text = pa.array(rows["text"], pa.large_string())
        sets = [g for _, data, offsets in slices(iter([pa.RecordBatch.from_arrays([text], ["text"])]), "text")
                for g in ngram_sets(data, offsets, n)]
        first, second = int(rows["first"].iloc[0]), int(rows["second"].iloc[0])
        met: dict[int, list[int]] = {}
        for i, hubs in enumerate(rows["earlier"]):
            for hub in hubs:
                met.setdefault(hub, []).append(i)
        left = np.flatnonzero(rows["own"] == first)
        right = np.flatnonzero(rows["own"] == second)
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        group, links = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for i, found in zip(left, occurrence_search([sets[i] for i in left], [sets[i] for i in right], percent)):
            found = right[found]
            joined = np.unique(group[np.append(found, i)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            # A pair that also meets at an earlier hub is counted there.
            for hub in rows["earlier"].iloc[i]:
                found = found[~np.isin(found, met[hub])]
            found = found[found != i]
            links[i] += copies[found].sum()
            if first != second:
                links[found] += copies[i]
        return pd.DataFrame({"id": ids, "near": ids[group], "links": links})
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      percent: int = 80, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """One row per document: ``(id_col, n_shingles, component_id, n_links)``.

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least ``percent`` / 100. ``component_id`` is the smallest id
    reachable over links and ``n_links`` the number of documents linked
    directly. Words are separated by ASCII white space; ASCII letters compare
    in lower case. A document with fewer than n words has one n-gram, all its
    words. A null, empty or blank text has none and is linked with nothing.
    Ids are expected to be unique; rows that share an id and n-grams count as
    one document. Other columns of ``docs`` are not read."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = materialize(texts.mapInArrow(
        _describe(n, percent), "id long, size long, digest long, grams array<long>"), "ngram-sets")
    filled = described.where("size > 0")
    same = materialize(filled.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                    F.first("size").alias("size"), F.first("grams").alias("grams")), "equal-sets")
    listed = same.select("digest", "size", F.explode("grams").alias("gram"))
    # Hubs are written first: adaptive execution splits a common n-gram of a join
    # only if no aggregation lies in between.
    shared = materialize(listed.groupBy("gram").agg(F.min("digest").alias("hub"), F.max("digest").alias("last"))
                         .where("hub < last"), "shared-ngrams")
    # A pair shares ``least`` listed n-grams or more. Each side may leave out less
    # than half of these and still meets the other at some n-gram's hub.
    least = F.ceil(F.col("size") * (PREFIX_SLACK * percent) / 10_000)
    own = Window.partitionBy("digest")
    size_step = 1.0001 * math.log(100 / percent) if percent < 100 else 1.0
    same = same.drop("size", "grams")
    candidates = (listed.join(shared.select("gram", "hub"), "gram").groupBy("digest", "size", "hub").count()
                  .withColumns({"all": F.sum("count").over(own), "upto": F.sum("count").over(
                      own.orderBy("count", "hub").rowsBetween(Window.unboundedPreceding, 0))})
                  .where((F.col("all") >= least) & (2 * F.col("upto") > least - 1))
                  .select("digest", "hub", F.floor(F.log("size") / size_step).alias("scale")))
    candidates = materialize(candidates, "candidates")
    # Similar sets are of like size: their scales differ by one at most.
    company = (candidates.groupBy("hub", "scale").count()
               .select("hub", F.explode(F.array(*(F.col("scale") + i for i in (-1, 0, 1)))).alias("scale"), "count")
               .groupBy("hub", "scale").agg(F.sum("count").alias("near")).where("near > 1").drop("near"))
    groups = materialize(
        candidates.join(company, ["hub", "scale"]).join(same, "digest")
        .select("id", "copies", "hub", F.collect_list("hub").over(
            own.orderBy("hub").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")), "candidate-groups")

    # Blocks of a group are dealt by hash; every pair of blocks is searched once.
    counts = groups.groupBy("hub").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    dealt = (groups.join(counts, "hub")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "copies", "earlier", "hub", "own",
                     F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    # The candidates grow with the documents, so they are never broadcast.
    found = materialize(texts.join(dealt.hint("merge"), "id").groupBy("hub", "first", "second")
                        .applyInPandas(_search_block(n, percent), "id long, near long, links long"), "links")
    linked = connected_components(found.where("id <> near"), "id", "near", "link-groups")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_set = (same.join(linked.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
              .select("digest", F.coalesce("component", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (described.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(of_set, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("links", F.lit(0).cast("long")).alias("n_links")))
