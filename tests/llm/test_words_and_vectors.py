"""Repeated word runs, lexical search and vector codes against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import SCHEMA, UPPER, made_up, words
from tickhouse.llm import lexical_search, repeated_windows, textbytes, vector_codes


def kept_by_comparing_all(texts, length):
    found = {i: words(t) for i, t in texts.items()}
    starts = Counter(tuple(w[k:k + length]) for w in found.values() for k in range(len(w) - length + 1))
    want = {}
    for i, w in found.items():
        cut = set()
        for k in range(len(w) - length + 1):
            if starts[tuple(w[k:k + length])] > 1:
                cut |= set(range(k, k + length))
        want[i] = (len(w), len(cut), " ".join(x for k, x in enumerate(w) if k not in cut))
    return want


@pytest.mark.parametrize("length, bucket_strings", [(35, repeated_windows.BUCKET_STRINGS), (12, 40), (12, 1), (8, 3)])
def test_repeated_windows(spark, length, bucket_strings):
    docs, texts = made_up(spark)
    found = repeated_windows.remove_repeated_windows(docs, length=length, bucket_strings=bucket_strings).collect()
    want = kept_by_comparing_all(texts, length)
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found} == want
    assert any(0 < removed < n for n, removed, _ in want.values())


def test_windows_repeated_in_one_text_only(spark):
    numbers = " ".join(map(str, range(50)))
    texts = {0: "same " * 60 + numbers, 1: "a b c " * 30, 2: " ".join(f"w{i % 20}" for i in range(70)) + " end", 3: "once " * 35, 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_windows.remove_repeated_windows(docs).collect()
    want = kept_by_comparing_all({i: t or "" for i, t in texts.items()}, 35)
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found} == want
    assert want[0] == (110, 60, numbers) and want[1][1] == 90 and want[3][1] == 0


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(9)
    long = " ".join(str(rng.randrange(10 ** 9)) for _ in range(250_000))
    passage = " ".join(str(i) for i in range(40))
    cut = long.index(" ", 1_048_500)
    texts = {0: long[:cut] + " " + passage + long[cut:], 1: passage + " end", 2: "same " * 300_000, 3: "x" * 3_000_000 + " y"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_windows.remove_repeated_windows(docs).collect()
    want = {0: long, 1: "end", 2: "", 3: texts[3]}
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == want
    items = spark.createDataFrame([(1, "39 END"), (2, "same")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(lexical_search.search(docs, items).collect())] == [
        (1, 1, 1), (1, 2, 0), (2, 1, 2)]


def test_hash_of_a_word_does_not_depend_on_its_place():
    data = np.frombuffer(b"abc " + b"d" * 3_000_000 + b" abc", np.uint8)
    starts, ends = np.array([0, 4, len(data) - 3]), np.array([3, 3_000_004, len(data)])
    hashes = textbytes.hash_words(data, starts, ends)
    alone = textbytes.hash_words(data[4:3_000_004], np.array([0]), np.array([3_000_000]))
    assert hashes[0] == hashes[2] and hashes[1] == alone[0]


def ranked_by_scoring_all(texts, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    bags = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    df, total = Counter(t for bag in bags.values() for t in bag), sum(map(Counter.total, bags.values()))
    want = []
    for item, asked in items.items():
        scores = []
        for i, bag in bags.items():
            m = 10 + 90 * bag.total() * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(asked)) if t in bag)
            scores.append((-score, i))
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(want)


@pytest.mark.parametrize("top, block_terms", [(10, lexical_search.BLOCK_TERMS), (3, 20)])
def test_search(spark, top, block_terms):
    docs, texts = made_up(spark)
    some = [t for t in texts.values() if len(words(t)) > 30][:8]
    items = {10 * i: " ".join(words(t)[5:9 + i]).upper() for i, t in enumerate(some)} | {1: "One", 2: "...", 3: None, 4: "absent"}
    # An item in two rows is one item; so is a repeated row.
    rows = [*items.items(), (10, items[10]), (20, "two")]
    items[20] += " two"
    found = lexical_search.search(docs, spark.createDataFrame(rows, "item_id long, text string"), top=top, block_terms=block_terms)
    assert sorted(map(tuple, found.collect())) == ranked_by_scoring_all(texts, items, top)


def codes_by_measuring_all(rows, parts, entries, rounds):
    steps = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int).reshape(parts, -1) for i, v, _ in rows}
    books = np.stack([steps[i] for i in sorted(steps)[:entries]], axis=1)
    for turn in range(rounds + 1):
        far = {i: ((books - v[:, None]) ** 2).sum(axis=2) for i, v in steps.items()}
        codes = {i: d.argmin(axis=1) for i, d in far.items()}
        for p in range(parts if turn < rounds else 0):
            for c in range(books.shape[1]):
                mine = [steps[i][p] for i in steps if codes[i][p] == c]
                if mine:
                    books[p, c] = np.sum(mine, axis=0) // len(mine)
    return {i: (codes[i].tolist(), int(far[i].min(axis=1).sum())) for i in steps}, books


@pytest.mark.parametrize("entries, rounds, n", [(64, 2, 900), (16, 6, 900), (64, 2, 40), (3, 4, 200), (1, 1, 5)])
def test_vector_codes(spark, entries, rounds, n):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(12, 12))
    rows = [(i * 7 % 1000, (centres[i % 12] + rng.normal(size=12) * 0.2).astype(np.float32).tolist(), i % 3 or None) for i in range(n)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(50)]
    odd = [(-1, None, 1), (-2, [None] + [1.0] * 11, 1), (-3, [math.nan] * 12, 2), (-4, [math.inf] + [0.0] * 11, None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(3)
    coded, books = vector_codes.compress_vectors(vectors, parts=4, entries=entries, rounds=rounds)
    want, want_books = codes_by_measuring_all(rows, 4, entries, rounds)
    found = vector_codes.error_by_label(coded).collect()
    assert (books == want_books).all()
    assert {r.vec_id: (r.codes, r.error) for r in found} == want
    sums = Counter()
    for i, _, label in rows:
        sums[label] += want[i][1]
    assert all(r.label_error == sums[r.label] for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert repeated_windows.remove_repeated_windows(none).isEmpty()
    assert lexical_search.search(none, items).isEmpty() and lexical_search.search(none, items.limit(0)).isEmpty()
    vectors = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(vectors)
    assert vector_codes.error_by_label(coded).isEmpty() and books.size == 0
