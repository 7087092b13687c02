"""Text quality learnt from trusted positives and unlabelled text.

The classifier minimises the non-negative unbiased risk of positive-unlabelled learning: unlabelled text
counts as negative, less the share of positives that it is estimated to hold. It reads only the form of a text:
shares of character classes, word lengths and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import held_out, sample_ids, sampled_texts
from adlens.llm.words import shingle_hashes, text_bytes, word_hashes, word_spans

SAMPLE = 15_000  # most positives and most unlabelled texts to learn from
HIDDEN, ROUNDS, RATE = 16, 1000, 0.02
CAUTION = 0.98  # the prior is taken slightly low: one that is too high hides rare kinds of bad text
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!", b"?", b"|", b"#", b"*",
           b"$", b"%", b"&", b"<>{}[]\\/=_^~`@+", b" ", b"\n", bytes(range(128, 256))]


def text_features(column: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty text gives zeros."""
    raw, offsets = text_bytes(column)
    table = np.full(256, len(CLASSES), np.int64)
    for i, chars in enumerate(CLASSES):
        table[list(chars)] = i
    n, kinds, sizes = len(column), len(CLASSES) + 1, np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(n) * kinds, sizes) + table[raw], minlength=n * kinds).reshape(n, kinds)
    starts, ends, rows = word_spans(raw, offsets)
    words = word_hashes(raw, starts, ends, fold_case=False)
    n_words = np.diff(rows)
    distinct = [_distinct_share(words, rows)]
    for size in (2, 3):
        distinct.append(_distinct_share(*shingle_hashes(words, rows, size)))
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))
    mean_length = np.diff(lengths[rows]) / np.maximum(n_words, 1)
    return np.column_stack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]), *distinct, np.log1p(mean_length),
                            np.log1p(n_words) / 4]).astype(np.float64)


def _distinct_share(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) / (b - a) if b > a else 0.0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)])


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def raw(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7) -> QualityModel:
    """Minimise prior * R_p(+) + max(0, R_u(-) - prior * R_p(-)) with logistic losses and Adam steps.

    ``prior`` is the share of positives in unlabelled text. Where the second part falls below zero, the
    step climbs it instead, which keeps the network from fitting the sample's unlabelled positives.
    """
    both = np.vstack([positive, unlabelled])
    model = QualityModel(unlabelled.mean(0), both.std(0) + 0.02, [])
    x, split = (both - model.mean) / model.scale, len(positive)
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, ROUNDS + 1):
        hidden = np.tanh(x @ w[0] + w[1])
        out = hidden @ w[2] + w[3]
        p = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_negative = np.logaddexp(0, out)
        rest = as_negative[split:].mean() - prior * as_negative[:split].mean()
        slope = np.zeros(len(x))
        if rest >= 0:
            slope[:split] = prior * (p[:split] - 1) / split - prior * p[:split] / split
            slope[split:] = p[split:] / (len(x) - split)
        else:
            slope[:split] = prior * p[:split] / split
            slope[split:] = -p[split:] / (len(x) - split)
        back = np.outer(slope, w[2]) * (1 - hidden ** 2)
        for i, g in enumerate([x.T @ back, back.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]):
            g = g + 1e-4 * w[i]
            first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
            w[i] = w[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.weights = w
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample: int = SAMPLE) -> QualityModel | None:
    """Fit on at most ``sample`` positives and as many unlabelled texts; None without both.

    The class prior is the share of positives among the labels, which are taken as a fair sample. Held-out documents take no part.
    """
    usable = labels.where(~held_out(id_col) & F.col(label_col).isNotNull())
    prior = usable.agg(F.avg((F.col(label_col) == 1).cast("double"))).first()[0]
    texts = sampled_texts(docs, {"positive": sample_ids(usable.where(F.col(label_col) == 1), id_col, sample),
                                 "unlabelled": sample_ids(docs.where(~held_out(id_col)), id_col, sample)}, id_col, text_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("sample"), pa.array(list(text_features(part.column("text"))))],
                                                 names=["sample", "x"])

    found = texts.select("sample", "text").mapInArrow(measure, "sample string, x array<double>").toArrow()
    x, positive = np.array(found["x"].to_pylist()), np.array(found["sample"].to_pylist()) == "positive"
    if not positive.any() or positive.all():
        return None
    order = np.lexsort(x.T)  # the same sums however Spark dealt the rows
    x, positive = x[order], positive[order]
    return fit_positive_unlabelled(x[positive], x[~positive], min(max(CAUTION * prior, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add the column quality_score, 0 to 1, to every row; 0.5 without a model. Null texts count as empty."""
    rest = [c for c in docs.columns if c != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = model.scores(text_features(part.column(text_col))) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(scores)], names=[*rest, "quality_score"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in rest)
    return docs.select(*[f"`{c}`" for c in rest]).mapInArrow(score, fields + "quality_score double")
