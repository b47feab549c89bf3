"""Near copies, repeated spans and benchmark passages against brute force."""

import re
from collections import Counter

import pytest

from tests.llm.texts import SCHEMA, UPPER, made_up, words
from tickhouse.llm import decontaminate, jaccard_join, repeated_spans


def groups_by_comparing_all(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        w = words(text.translate(UPPER))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group, links = {i: i for i in sets}, Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], links[i]) for i in sets}


@pytest.mark.parametrize("n, percent, block", [(3, 90, 1024), (5, 80, 1024), (2, 50, 4)])
def test_similar_documents(spark, n, percent, block):
    docs, texts = made_up(spark)
    found = jaccard_join.similar_documents(docs, n=n, percent=percent, block=block).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == groups_by_comparing_all(texts, n, percent)


@pytest.mark.parametrize("bucket_rows, piece_bytes", [(repeated_spans.BUCKET_ROWS, 1 << 20), (8, 1 << 20), (1, 1 << 20), (8, 150)])
def test_repeated_spans(spark, bucket_rows, piece_bytes):
    docs, texts = made_up(spark)
    data = {i: t.encode() for i, t in texts.items()}
    starts = Counter(b[k:k + 80] for b in data.values() for k in range(len(b) - 79))
    want = {}
    for i, b in data.items():
        cut = bytearray(len(b))
        for k in range(len(b) - 79):
            if starts[b[k:k + 80]] > 1:
                cut[k:k + 80] = b"\1" * 80
        want[i] = (len(b), sum(cut), len(re.findall(b"\1+", bytes(cut))), bytes(x for x, c in zip(b, cut) if not c))
    found = repeated_spans.remove_repeats(docs, length=80, bucket_rows=bucket_rows, piece_bytes=piece_bytes).collect()
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in found} == want


def test_benchmark_overlap(spark):
    docs, texts = made_up(spark)
    some = [t for t in texts.values() if len(words(t)) > 30][:6]
    items = [" ".join(words(t)[5:29]).upper() if i % 2 else " ".join(words(t)[3:9]) for i, t in enumerate(some)]
    items = list(enumerate([*items, None, "--", items[0]]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))

    windows = {}
    for i, text in items:
        w = terms(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(str(i))
    want = {}
    for i, text in texts.items():
        w, hit, held = terms(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    held |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), len(hit), sorted(held))
    found = decontaminate.benchmark_overlap(docs, benchmark).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert any(v[1] for v in want.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_documents(none).isEmpty()
    assert repeated_spans.remove_repeats(none).isEmpty()
    assert decontaminate.benchmark_overlap(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
