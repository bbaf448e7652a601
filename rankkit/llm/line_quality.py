"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its evidence is how it is built (letters, capitals,
symbols, repetition and so on) and how its neighbours are, and labels of adjacent
lines depend on each other.  Forward-backward gives every line its marginal
probability of being good; their mean, weighted by length, is the document's
quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.words import chunks, mix, split_words, utf8_bytes

FEATURES = 10
BINS = 8
NEWLINE = 0x0A

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_STOP = np.isin(_BYTES, list(b".,;:'\"-?()"))
_SYMBOL = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~(_UPPER | _LOWER | _DIGIT | _STOP)


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of numbers for each line, its length in bytes, and each text's first line."""
    data, offsets = utf8_bytes(column)
    breaks = np.flatnonzero(data == NEWLINE) + 1
    # A line begins with each text and after each newline inside it.
    inner = breaks[~np.isin(breaks, offsets)]
    first = np.searchsorted(inner, offsets) + np.arange(len(offsets))
    start = np.insert(inner, np.searchsorted(inner, offsets[:-1]), offsets[:-1])
    end = np.append(start[1:], offsets[-1]) if len(start) else start
    size = end - start

    def share(kind: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (upto[end] - upto[start]) / np.maximum(size, 1)

    w = split_words(column)
    line = np.searchsorted(start, w.start, side="right") - 1
    words = np.bincount(line, minlength=len(start))
    key = np.sort(mix(w.hash + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24) | (line.astype(np.uint64) << np.uint64(40)))
    fresh = np.ones(len(key), dtype=bool)
    fresh[1:] = key[1:] != key[:-1]
    distinct = np.bincount((key[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(start))
    length = np.bincount(line, weights=w.end - w.start, minlength=len(start))
    longest = np.zeros(len(start))
    np.maximum.at(longest, line, w.end - w.start)
    features = np.stack(
        [
            np.log1p(size),
            share(_UPPER),
            share(_LOWER),
            share(_DIGIT),
            share(_STOP),
            share(_SYMBOL),
            distinct / np.maximum(words, 1),
            length / np.maximum(words, 1),
            longest,
            share(_BYTES >= 0x80),
        ],
        axis=1,
    )
    return features, size, first


@dataclass
class LineModel:
    """Bin edges of the features and the weights of the field."""

    edges: np.ndarray
    weights: np.ndarray
    """Of each bin of each feature of the line before, the line and the next one."""
    step: np.ndarray
    """Of each pair of labels of adjacent lines."""
    prior: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(self.edges[i], features[:, i], side="right") for i in range(FEATURES)], axis=1)


def _columns(bins: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the weights that apply to each line; neighbours outside the text
    use a bin of their own."""
    own = bins + np.arange(FEATURES) * (BINS + 1)
    none = np.arange(FEATURES) * (BINS + 1) + BINS
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = none
    after[first[1:] - 1] = none
    width = FEATURES * (BINS + 1)
    return np.concatenate([before, own + width, after + 2 * width], axis=1)


def _marginals(evidence: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels of adjacent
    lines (0 at first lines).  All texts advance together, line by line."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, sizes = first[:-1][order], count[order]
    active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
    move = np.exp(step - step.max())
    own = np.stack([1 / (1 + np.exp(evidence)), 1 / (1 + np.exp(-evidence))], axis=1)
    forward, backward = own.copy(), np.ones_like(own)
    for i, k in enumerate(active):
        at = begin[:k] + i
        if i:
            forward[at] *= forward[at - 1] @ move
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for i in range(len(active) - 1, 0, -1):
        at = begin[: active[i]] + i
        back = (backward[at] * own[at]) @ move.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    pairs = np.zeros((len(own), 2, 2))
    later = np.setdiff1d(np.arange(len(own)), first[:-1])
    pairs[later] = forward[later - 1][:, :, None] * move * (own[later] * backward[later])[:, None, :]
    pairs[later] /= pairs[later].sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs


def fit_line_model(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 300) -> LineModel:
    """Maximise the likelihood of the labels; ``good`` labels each text's lines."""
    cuts = np.arange(1, BINS) / BINS
    edges = np.stack([np.quantile(features[:, i], cuts) if len(features) else np.zeros(BINS - 1) for i in range(FEATURES)])
    model = LineModel(edges, np.zeros(3 * FEATURES * (BINS + 1)), np.zeros((2, 2)), 0.0)
    if not len(features) or good.min() == good.max():
        model.prior = 4.0 * (2 * int(good[0]) - 1) if len(good) else 0.0
        return model
    columns = _columns(model.bins(features), first)
    label = np.repeat(good, np.diff(first)).astype(np.int64)
    # Every text counts alike, and so do both labels.
    share = np.where(good == 1, 0.5 / good.sum(), 0.5 / (len(good) - good.sum())) / np.diff(first)
    share = np.repeat(share, np.diff(first))
    later = np.setdiff1d(np.arange(len(label)), first[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[later - 1], label[later]), share[later])
    moments = [np.zeros(len(model.weights) + 5) for _ in range(2)]
    for i in range(1, rounds + 1):
        evidence = model.weights[columns].sum(axis=1) + model.prior
        p, pairs = _marginals(evidence, model.step, first)
        off = share * (label - p)
        slope = np.concatenate(
            [
                np.bincount(columns.ravel(), weights=np.repeat(off, columns.shape[1]), minlength=len(model.weights)) - 1e-4 * model.weights,
                (seen - (pairs * share[:, None, None]).sum(axis=0)).ravel() - 1e-2 * model.step.ravel(),
                [off.sum()],
            ]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        change = 0.1 * (moments[0] / (1 - 0.9**i)) / (np.sqrt(moments[1] / (1 - 0.99**i)) + 1e-8)
        model.weights += change[:-5]
        model.step += change[-5:-1].reshape(2, 2)
        model.prior += change[-1]
    return model


def score_lines(model: LineModel, column: pa.Array) -> np.ndarray:
    """Quality of each text: mean marginal of its lines, weighted by length."""
    features, size, first = line_features(column)
    evidence = model.weights[_columns(model.bins(features), first)].sum(axis=1) + model.prior
    p, _ = _marginals(evidence, model.step, first)
    weight = size + 1e-3
    return np.add.reduceat(p * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    texts: int = 4000,
    max_bytes: int = 100_000,
) -> LineModel:
    """Fit the field on a sample of at most ``texts`` labelled texts.

    Up to half of it is of each label, chosen by hash of the id; texts of more
    than ``max_bytes`` are left out of it.  Only the sampled ids are sent to the
    tasks that read texts, and only features of lines reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            features, _, first = line_features(batch.column("text"))
            flat = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(flat, pa.binary())], names=["label", "features"])

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(texts // 2) for label in (0, 1)]
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        f"octet_length(text) between 1 and {int(max_bytes)}"
    ).join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    found = sample.select("label", "text").mapInArrow(run, "label int, features binary").collect()
    found = sorted((r["label"], bytes(r["features"])) for r in found)
    features = [np.frombuffer(f, dtype=np.float32).reshape(-1, FEATURES) for _, f in found]
    first = np.concatenate([[0], np.cumsum([len(f) for f in features])]).astype(np.int64)
    return fit_line_model(
        np.concatenate([np.zeros((0, FEATURES)), *features]), first, np.array([label for label, _ in found], dtype=np.int64)
    )


def quality_of(text: Column, model: LineModel) -> Column:
    """Quality of each text from 0 to 1; a null or empty text is one empty line."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [score_lines(model, part.column("text")) for part in chunks(iter([batch]), "text")]
        return pa.array(np.clip(np.concatenate([np.zeros(0), *found]), 0.0, 1.0))

    return quality(text)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Quality of each text from 0 to 1; higher means good is likelier.

    ``labels`` has ids of ``docs`` with labels 1 (good) and 0 (bad).  Returns a row for each row of ``docs``: the id and ``score``.  Null and
    empty texts are scored as one empty line.  With labels of one kind all scores
    are near that label, with none they are one half."""
    model = learn_quality(docs, labels, id_col, text_col, label_col)
    return docs.select(id_col, quality_of(F.col(text_col), model).alias("score"))
