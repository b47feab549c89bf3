"""Quality classifier trained by co-training on two views of a document.

One classifier sees what a text says, the other only its page metadata. In
each round both are fitted, and each hands the labels it is most sure of to
the other as training rows. At the end both are calibrated on held-out labels
and combined; the result scores every document.

Fitting uses a sample of bounded size, on the driver. Features and scores are
computed where the documents are."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickhouse.llm.textbytes import LOWER_ASCII, RangeHash, mix, slices, words

SAMPLE_ROWS = 6000
VOCABULARY = 500
META_BUCKETS = 256
_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
# Classes of bytes whose shares describe the style of a text.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", ".,;:'\"()-?", "!", "\n",
            " \t\r"]
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _i


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice: word hashes, the row of each word, and the style of each row
    (class shares, length, and the share of five-word runs seen before)."""
    rows = len(offsets) - 1
    starts, ends, first = words(data, offsets, _NOT_LETTER)
    hashes = mix(RangeHash(LOWER_ASCII[data]).ranges(starts, ends) + (ends - starts).astype(np.uint64))
    owner = np.repeat(np.arange(rows), np.diff(first))
    kinds = len(_CLASSES) + 1
    of_byte = np.repeat(np.arange(rows) * kinds, np.diff(offsets))
    shares = np.bincount(of_byte + _CLASS[data], minlength=rows * kinds).reshape(rows, kinds) \
        / np.maximum(np.diff(offsets), 1)[:, None]
    runs = np.zeros(max(len(hashes) - 4, 0), dtype=np.uint64)
    for i in range(5):
        runs = mix(runs + hashes[i:i + len(runs)])
    within = owner[:len(runs)] == owner[4:] if len(runs) else np.zeros(0, dtype=bool)
    keys = np.sort(owner[:len(runs)][within].astype(np.uint64) << np.uint64(40) | runs[within] >> np.uint64(24))
    again = (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)
    counts = np.maximum(np.diff(first), 1)
    repeats = np.bincount(again, minlength=rows) / counts
    style = np.column_stack([shares, np.log(shares + 0.002), np.log1p(counts), repeats, np.log(repeats + 0.01)])
    return hashes, owner, style


def meta_features(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """A bucket for each metadata value; numbers count by order of magnitude."""
    found = []
    for i, name in enumerate(columns):
        column = batch.column(batch.schema.get_field_index(name))
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            values = np.nan_to_num(column.cast(pa.float64()).to_numpy(zero_copy_only=False), nan=-1.0)
            codes = np.where(values < 0, -1, np.floor(2 * np.log2(np.abs(values) + 1))).astype(np.int64)
        else:
            values = column.cast(pa.string()).fill_null("").dictionary_encode()
            data, offsets = next(((d, o) for _, d, o in slices(iter([pa.RecordBatch.from_arrays(
                [values.dictionary], ["v"])]), "v", 1 << 40)), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
            codes = RangeHash(data).ranges(offsets[:-1], offsets[1:]).view(np.int64)[values.indices.to_numpy()]
        found.append((mix(codes.astype(np.int64).view(np.uint64) + np.uint64(i * 7919 + 1))
                      % np.uint64(META_BUCKETS)).astype(np.int64))
    return np.column_stack(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression (accelerated descent)."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    v = np.random.default_rng(0).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(8):
        v = x.T @ (x @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    scale = 1 / (0.25 * float(np.linalg.norm(x @ v)) ** 2 / len(x) * 1.1 + penalty)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    shrink = np.full(x.shape[1], penalty, dtype=np.float32)
    shrink[-1] = 0
    for step in range(steps):
        now = ahead - scale * (x.T @ (_sigmoid(x @ ahead) - y) / len(x) + shrink * ahead)
        ahead, w = now + step / (step + 3) * (now - w), now
    return w.astype(np.float64)


@dataclass
class QualityModel:
    """What scoring needs: a vocabulary, the weights of both views, and how
    their scores combine. Its size does not depend on the data."""
    vocabulary: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    text_weights: np.ndarray
    meta_weights: np.ndarray
    combine: np.ndarray
    meta_columns: list[str]

    def word_matrix(self, hashes: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        found = np.zeros((rows, len(self.vocabulary)), dtype=np.float32)
        found[owner[known], at[known]] = 1
        return found

    def text_scores(self, hashes: np.ndarray, owner: np.ndarray, style: np.ndarray) -> np.ndarray:
        x = np.column_stack([self.word_matrix(hashes, owner, len(style)), (style - self.mean) / self.spread])
        return x @ self.text_weights[:-1] + self.text_weights[-1]

    def meta_scores(self, buckets: np.ndarray) -> np.ndarray:
        return self.meta_weights[buckets].sum(axis=1) + self.meta_weights[-1]

    def probability(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return _sigmoid(self.combine[0] * text + self.combine[1] * meta + self.combine[2])


def constant_model(probability: float, meta_columns: list[str]) -> QualityModel:
    """A model that gives every document the same probability."""
    style = 2 * (len(_CLASSES) + 1) + 3
    return QualityModel(np.zeros(1, np.uint64), np.zeros(style), np.ones(style), np.zeros(style + 2), np.zeros(META_BUCKETS + 1),
                        np.array([0, 0, np.log(probability / (1 - probability))]), meta_columns)


def _one_hot(buckets: np.ndarray) -> np.ndarray:
    x = np.zeros((len(buckets), META_BUCKETS), dtype=np.float32)
    np.add.at(x, (np.arange(len(buckets))[:, None], buckets), 1)
    return x


def _features(columns: list[str]):
    def run(batches):
        for batch, data, offsets in slices(batches, "text"):
            hashes, owner, style = text_features(data, offsets)
            each = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(
                np.searchsorted(owner, np.arange(len(style))), np.searchsorted(owner, np.arange(len(style)), "right"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("good")), pa.array(each, pa.list_(pa.int64())),
                 pa.array(list(style), pa.list_(pa.float64())),
                 pa.array(list(meta_features(batch, columns)), pa.list_(pa.int64()))],
                ["good", "words", "style", "meta"])
    return run


def co_train(docs: DataFrame, labels: DataFrame, meta_columns: list[str], id_col: str = "doc_id",
             text_col: str = "text", sample: int = SAMPLE_ROWS, rounds: int = 3, sure: float = 0.98,
             on_exchange: Callable[[tuple[int, int]], None] | None = None) -> QualityModel:
    """Fit the model on at most ``sample`` labelled and as many other documents.

    ``labels`` holds ``(id_col, good)``; rows with a null ``good`` count as
    unlabelled, and of repeated ids the largest label holds. Rows are drawn by
    a hash of their id, so a repeated run fits the same model. A view's label
    counts as sure from the calibrated probability ``sure``. ``on_exchange`` is
    told how many labels the text and the metadata view hand over each time.

    Without both good and bad labels there is nothing to tell apart. The model
    then gives every document the same probability: the share of good labels,
    with one good and one bad label added (a half if there are none)."""
    known = labels.where("good is not null").groupBy(F.col(id_col).alias("id")).agg(F.max("good").alias("good"))
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    by_hash = F.xxhash64("id")
    drawn = (known.join(ids, "id", "left_semi").orderBy(by_hash).limit(sample).unionByName(
        ids.join(known, "id", "left_anti").orderBy(by_hash).limit(sample).withColumn("good", F.lit(None).cast("boolean"))))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *(F.col(c).alias(f"meta_{i}") for i, c in enumerate(meta_columns)))
            .join(F.broadcast(drawn), "id").drop("id")  # bounded: two samples of ids
            .mapInArrow(_features([f"meta_{i}" for i in range(len(meta_columns))]),
                        "good boolean, words array<long>, style array<double>, meta array<long>").toArrow())
    y = np.array([np.nan if good is None else float(good) for good in rows["good"].to_pylist()])
    if len(set(y[~np.isnan(y)])) < 2:
        return constant_model((np.nansum(y) + 1) / (np.sum(~np.isnan(y)) + 2), meta_columns)
    counts = np.array([len(w) for w in rows["words"].to_pylist()])
    hashes = rows["words"].combine_chunks().flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(y)), counts)
    style = np.array(rows["style"].to_pylist())
    meta = _one_hot(np.array(rows["meta"].to_pylist()))

    # Every fifth labelled row is held out, to calibrate and combine the views.
    order = np.argsort(np.array([h[0] if len(h) else 0 for h in np.split(hashes, np.cumsum(counts)[:-1])]), kind="stable")
    labelled = order[~np.isnan(y[order])]
    held, train, pool = labelled[::5], np.delete(labelled, slice(0, None, 5)), order[np.isnan(y[order])]

    # The words whose presence tells most about the label.
    in_train = np.isin(owner, train)
    distinct, index = np.unique(hashes[in_train], return_inverse=True)
    bad = np.bincount(index, weights=1 - y[owner[in_train]])
    total = np.bincount(index)
    share = 1 - y[train].mean()
    gain = np.where(total >= 3, (bad - total * share) ** 2 / (total * share * (1 - share) + 1e-9), 0)
    chosen = np.sort(distinct[np.argsort(-gain, kind="stable")[:VOCABULARY]])
    model = QualityModel(chosen, style.mean(axis=0), style.std(axis=0) + 1e-6, np.zeros(0), np.zeros(0), np.zeros(3),
                         meta_columns)
    text = np.column_stack([model.word_matrix(hashes, owner, len(y)), (style - model.mean) / model.spread])
    views, taught = [text, meta], [(train, y[train]), (train, y[train])]
    for turn in range(rounds):
        weights = [fit_logistic(x[rows_], target) for x, (rows_, target) in zip(views, taught)]
        scores = [x @ w[:-1] + w[-1] for x, w in zip(views, weights)]
        if turn == rounds - 1 or not len(pool):
            break
        given = []
        for giver, taker in ((0, 1), (1, 0)):
            scale = fit_logistic(scores[giver][held, None], y[held], 1e-2, 300)
            p = _sigmoid(scores[giver][pool] * scale[0] + scale[1])
            certain = (p >= sure) | (p <= 1 - sure)
            taught[taker] = (np.concatenate([train, pool[certain]]),
                             np.concatenate([y[train], (p[certain] > 0.5).astype(float)]))
            given.append(int(certain.sum()))
        if on_exchange:
            on_exchange(tuple(given))
    model.text_weights, model.meta_weights = weights
    model.combine = fit_logistic(np.column_stack([s[held] for s in scores]), y[held], 1e-3, 500)
    return model


def score_documents(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """Every row of ``docs`` with a new column ``score_col``: the combined
    probability that the document is good.

    A null text is scored as an empty one, null metadata as a value of its own.
    A column named ``score_col`` is replaced; all others pass through unchanged."""
    meta = [f"meta_{i}" for i in range(len(model.meta_columns))]

    def run(batches):
        for batch, data, offsets in slices(batches, "text", 1 << 21):
            quality = model.probability(model.text_scores(*text_features(data, offsets)),
                                        model.meta_scores(meta_features(batch, meta)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(quality)],
                                             ["text", "rest", "quality"])

    others = F.struct(F.lit(0).alias("none"), *(c for c in docs.columns if c not in (text_col, score_col)))
    rows = docs.select(F.col(text_col).alias("text"), others.alias("rest"),
                       *(F.col(c).alias(m) for c, m in zip(model.meta_columns, meta)))
    rest_type = rows.schema["rest"].dataType.simpleString()
    scored = rows.mapInArrow(run, f"text string, rest {rest_type}, quality double")
    return scored.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c)
                           for c in docs.columns if c != score_col), F.col("quality").alias(score_col))
