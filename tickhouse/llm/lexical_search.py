"""Ranked lexical search that scores each distinct bag of words once.

To a set of queries, a document is no more than its length class and how often
it holds the queries' terms. Copies, near copies and short texts often agree in
both, so documents are first restricted to the queries' vocabulary and grouped
by that bag. Each group is scored once, and only the winners are expanded to
documents again, by ascending id.

A term found in ``df`` of the ``N`` documents with text weighs
``w = floor(1000 ln((2N + 2) / (2df + 1)))``. Found ``tf`` times in a document of
``n`` terms, it adds ``w * (10^9 tf div (1000 tf + 8m))``, where
``m = 10 + 90nN div L`` and ``L`` counts the terms of all documents."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tickhouse.llm.expressions import lower_ascii
from tickhouse.llm.textbytes import LOWER_ASCII, hash_words, pieces, words
from tickhouse.session import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS = 200_000
_SUMS = 4_000_000
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _hash_terms(terms: list[str]) -> np.ndarray:
    spelled = [t.encode() for t in terms]
    ends = np.cumsum([len(t) for t in spelled])
    return hash_words(np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def _restrict(vocabulary: np.ndarray, order: np.ndarray):
    """Each document's number of terms, and its bag of those in the vocabulary."""
    def run(batches):
        for batch in batches:
            n, keys = np.zeros(batch.num_rows, dtype=np.int64), []
            for row0, data, offsets, _ in pieces(batch.column(1), IS_BREAK):
                data = LOWER_ASCII[data]
                starts, ends, first = words(data, offsets, IS_BREAK)
                n[row0:row0 + len(offsets) - 1] += np.diff(first)
                hashes = hash_words(data, starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                row = np.searchsorted(first, known, side="right") - 1 + row0
                keys.append(np.unique(row * len(order) + order[at[known]], return_counts=True))
            keys, tf = (np.concatenate(x) for x in zip(*keys)) if keys else np.zeros((2, 0), dtype=np.int64)
            keys, where = np.unique(keys, return_inverse=True)
            tf = np.bincount(where, weights=tf, minlength=len(keys)).astype(np.int64)
            bounds = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(order)).astype(np.int32))
            bags = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (keys % len(order), tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *bags], ["id", "n", "terms", "tf"])
    return run


def _best(item: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Indexes of each item's highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -score, item))
    sorted_items = item[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items)
    return order[place < top]


def _score(weights: np.ndarray, holders: np.ndarray, bounds: np.ndarray, items: int, top: int):
    """The best bags of a task for each item. ``holders`` lists the items that
    hold each term, from ``bounds[term]`` on."""
    def run(batches):
        best = tuple(np.zeros((3, 0), dtype=np.int64))
        least = np.ones(items, dtype=np.int64)
        for batch in batches:
            ids, m = (batch.column(i).to_numpy() for i in (0, 1))
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            row = np.repeat(np.arange(len(ids)), sizes)
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
            spread = bounds[term + 1] - bounds[term]
            cost = np.concatenate([[0], np.cumsum(np.bincount(row, weights=spread, minlength=len(ids)) + items)])
            low = 0
            while low < len(ids):
                high = max(low + 1, int(np.searchsorted(cost, cost[low] + _SUMS, side="right")) - 1)
                here = slice(*np.searchsorted(row, [low, high]))
                reach = spread[here]
                holder = np.arange(reach.sum()) + np.repeat(bounds[term[here]] - np.cumsum(reach) + reach, reach)
                # Sums of whole numbers below 2^53 are exact in doubles.
                sums = np.bincount(np.repeat((row[here] - low) * items, reach) + holders[holder],
                                   weights=np.repeat(gain[here], reach), minlength=(high - low) * items)
                sums = sums.astype(np.int64).reshape(-1, items)
                bag, item = np.nonzero(sums >= least)
                best = tuple(map(np.concatenate, zip(best, (item, sums[bag, item], ids[low + bag]))))
                keep = _best(*best, top)
                best = tuple(x[keep] for x in best)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == top)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
                low = high
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "bag"])
    return run


def _search_block(docs: DataFrame, queries: list, query_type: str, top: int) -> DataFrame:
    """Rank all documents for a block of queries, each with its distinct terms."""
    spark = docs.sparkSession
    terms = sorted({t for _, found in queries for t in found})
    number = {t: i for i, t in enumerate(terms)}
    hashes = _hash_terms(terms)
    order = np.argsort(hashes)
    bags = materialize(docs.mapInArrow(_restrict(hashes[order], order), "id long, n long, terms array<int>, tf array<int>"), "bags")

    filled, total = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = dict(bags.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))])
    pairs = np.array(sorted((number[t], item) for item, (_, found) in enumerate(queries) for t in found))
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))

    # Grouping by the bag itself compares whole bags, not only their hashes.
    bags = bags.where(F.size("terms") > 0).select(
        "id", F.expr(f"10 + (90 * n * {filled}) div {total or 1}").alias("m"), "terms", "tf")
    groups = bags.groupBy("m", "terms", "tf").agg(F.min("id").alias("bag"))
    scored = groups.select("bag", "m", "terms", "tf").mapInArrow(
        _score(weights, pairs[:, 1], bounds, len(queries), top), "item long, score long, bag long")
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), "bag")
    winners = materialize(scored.withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= top).drop("place"), "best-bags")

    # Of a bag's documents, no more than the first ones can be among the best.
    chosen = bags.join(winners.select("bag").distinct(), F.col("id") == F.col("bag"), "left_semi").withColumnRenamed("id", "bag")
    by_id = Window.partitionBy("bag").orderBy("id")
    members = (bags.join(materialize(chosen, "chosen-bags"), ["m", "terms", "tf"]).select("bag", "id")
               .withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top).drop("place"))
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    keys = spark.createDataFrame(list(enumerate(q for q, _ in queries)), f"item long, query {query_type}")
    return (winners.join(members, "bag").withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
            .join(keys, "item").select("query", "rank", F.col("id"), "score"))


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
           query_text_col: str = "text", top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(query_col, rank, id_col, score)``: the ``top`` documents for each query.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    only A-Z are lower-cased. A query counts each of its terms once; rows with
    one ``query_col`` are one query. Only scores above 0 are listed, equal ones
    by ascending ``id_col`` (whole numbers, unique). A null text has no terms.
    Other columns are not read.

    Queries are taken in blocks of about ``block_terms`` terms, which every task
    receives; each block reads all documents once."""
    query_type = queries.schema[query_col].dataType.simpleString()
    found = F.explode(F.regexp_extract_all(lower_ascii(F.col(query_text_col)), F.lit(TERM), F.lit(0)))
    terms = materialize(queries.select(F.col(query_col).alias("query"), found.alias("term")).distinct(), "query-terms")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = 1 + terms.count() // block_terms
    ranked = [docs.sparkSession.createDataFrame([], f"query {query_type}, rank int, id long, score long")]
    for block in range(blocks):
        held = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).groupBy("query").agg(F.collect_list("term")).collect()
        if held:
            ranked.append(_search_block(docs, held, query_type, top))
    return reduce(DataFrame.unionByName, ranked).toDF(query_col, "rank", id_col, "score")
