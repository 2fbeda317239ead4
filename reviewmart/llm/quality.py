"""Text quality learned from preferences: a Bradley-Terry score over features of the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import WHITESPACE, Texts, text_slices, words
from reviewmart.llm.columns import add_columns
from reviewmart.llm.logistic import sigmoid

_GROUPS = [
    [*range(0x41, 0x5B)], [*range(0x61, 0x7B)], [*range(0x30, 0x3A)], [*range(0x80, 0x100)], [0x20], [0x0A],
    *([code] for code in range(0x21, 0x7F) if not chr(code).isalnum()),
]
_WIDTH = len(_GROUPS) + 8


def features(texts: Texts) -> np.ndarray:
    """Per text: its size, how its bytes divide into letters, digits and each
    sign, the length of its words, and how far words and lines repeat."""
    n = len(texts)
    size = np.diff(texts.offsets)
    text_of_byte = np.repeat(np.arange(n), size)
    counts = np.bincount(text_of_byte * 256 + texts.data, minlength=n * 256).reshape(n, 256)
    shares = np.stack([counts[:, group].sum(axis=1) for group in _GROUPS], axis=1) / np.maximum(size, 1)[:, None]
    found = words(texts, WHITESPACE, lower=True)
    total = np.diff(found.first)
    word_text, length = np.repeat(np.arange(n), total), found.end - found.start
    mean = np.bincount(word_text, length, minlength=n) / np.maximum(total, 1)
    square = np.bincount(word_text, length.astype(float) ** 2, minlength=n) / np.maximum(total, 1)
    line_of_word = np.cumsum(texts.data == 0x0A)[found.start] if len(found.start) else found.start
    line = np.concatenate([np.flatnonzero(np.diff(line_of_word + word_text * (len(texts.data) + 1), prepend=-1)), [len(length)]])
    line_text = word_text[line[:-1]]
    line_codes = np.add.reduceat(found.codes, line[:-1]) if len(line) > 1 else found.codes
    lines = np.bincount(line_text, minlength=n)
    return np.column_stack([
        np.log1p(size), np.log1p(total), np.sqrt(shares), mean, np.sqrt(np.maximum(square - mean**2, 0)),
        _distinct(word_text, found.codes, n) / np.maximum(total, 1), np.log1p(lines),
        _distinct(line_text, line_codes, n) / np.maximum(lines, 1), total / np.maximum(lines, 1) / 50,
    ])


def _distinct(text: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((codes, text))
    text, codes = text[order], codes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    return np.bincount(text[new], minlength=n)


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scaled(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.mean) / self.spread, -5, 5)

    def strength(self, values: np.ndarray) -> np.ndarray:
        return self.scaled(values) @ self.weights

    @property
    def reach(self) -> float:
        """No strength is further from 0."""
        return 5 * float(np.abs(self.weights).sum()) or 1.0

    def place(self, scaled: np.ndarray, levels: int) -> np.ndarray:
        """Where strengths lie among ``levels`` even ones from ``-reach`` to ``reach``, from 0 on."""
        return np.clip((scaled @ self.weights / self.reach + 1) / 2, 0, 1) * (levels - 1)

    def score(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.strength(features(texts)) - self.threshold)


#: Strengths between which preferences are interpolated while fitting, and those the threshold is chosen from.
_LEVELS = 2048
_FINE_LEVELS = 1 << 18


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    good_share: float = 0.85,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    ridge: float = 1.25e-4,
) -> QualityModel:
    """A model from all documents that have a 0 or 1 ``label``. Ids with both
    labels aren't used.

    Every text of label 1 is preferred to every text of label 0. The chance that
    a text wins is the logistic function of the difference of the two strengths,
    which are linear in the features. The weights minimise the mean logistic loss
    of all these pairs plus ``ridge / 2`` times their squared length. The
    threshold is the strength that ``good_share`` of documents is expected to
    reach, taken as a quantile of all strengths weighted to that share. Without
    examples of both classes every strength is 0 and every score 0.5."""
    rated = _rated_features(documents, labels, label, doc_id, text).persist()
    try:
        return _fit(rated, good_share, ridge)
    finally:
        rated.unpersist()


def _rated_features(documents: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str) -> DataFrame:
    """Label and features of each labelled document. Features are computed before
    the join, so that no text is shuffled."""

    def measure(batch: pa.RecordBatch) -> dict[str, object]:
        values = np.concatenate([np.empty((0, _WIDTH)), *(features(t) for t in text_slices(batch.column("text")))])
        offsets = np.arange(len(values) + 1, dtype=np.int32) * _WIDTH
        return {"text": pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))}

    texts = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    measured = add_columns(texts, "text array<float>", lambda: measure).withColumnRenamed("text", "features")
    rated = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id"))
    rated = rated.agg(F.min(label).cast("int").alias("label"), F.max(label).alias("_most")).where("label = _most")
    return measured.join(rated, "_id").select("label", "features")


def _total(rated: DataFrame, shape: tuple[int, ...], compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``compute`` returns for the labels and features of some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().astype(float).reshape(len(batch), _WIDTH)
            total += compute(batch.column("label").to_numpy(), values)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "total"])

    sums = rated.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["at"].to_numpy()] = sums["total"].to_numpy()
    return total


def _fit(rated: DataFrame, good_share: float, ridge: float) -> QualityModel:
    sums = _total(rated, (2, 1 + 2 * _WIDTH), _moments)
    bad, good = sums[:, 0]
    if not bad or not good:
        return QualityModel(np.zeros(_WIDTH), np.ones(_WIDTH), np.zeros(_WIDTH), 0.0)
    mean, square = (sums[:, 1:].sum(axis=0) / (bad + good)).reshape(2, _WIDTH)
    variance = square - mean**2
    spread = np.sqrt(np.where(variance > 1e-12 * square, variance, 1.0))
    model = QualityModel(mean.round(9), spread.round(9), np.zeros(_WIDTH), 0.0)
    for _ in range(30):
        step = _newton_step(rated, model, good * bad, ridge)
        model = replace(model, weights=model.weights - step)
        if np.abs(step).max() < 1e-5:
            break
    # Sums differ in their last digits with the order of rows; the model shouldn't.
    model = replace(model, weights=model.weights.round(9))
    return replace(model, threshold=_threshold(rated, model, good_share))


def _moments(label: np.ndarray, values: np.ndarray) -> np.ndarray:
    columns = np.column_stack([np.ones(len(values)), values, values**2])
    return np.stack([columns[label == value].sum(axis=0) for value in (0, 1)])


def _newton_step(rated: DataFrame, model: QualityModel, pairs: float, ridge: float) -> np.ndarray:
    """The step towards the least loss over all pairs.

    How a text fares against all of the other class depends on its strength only.
    So texts are summed by strength, each divided between the two nearest of
    ``_LEVELS`` levels, and the levels are paired instead of the texts."""

    def by_level(label: np.ndarray, values: np.ndarray) -> np.ndarray:
        scaled = model.scaled(values)
        place = model.place(scaled, _LEVELS)
        low = np.minimum(place.astype(int), _LEVELS - 2)
        rows = np.column_stack([np.ones(len(scaled)), scaled])
        total = np.zeros(2 * _LEVELS * (_WIDTH + 1))
        for level, share in ((low, low + 1 - place), (low + 1, place - low)):
            at = ((label * _LEVELS + level) * (_WIDTH + 1))[:, None] + np.arange(_WIDTH + 1)
            total += np.bincount(at.ravel(), (rows * share[:, None]).ravel(), minlength=len(total))
        return total.reshape(2, _LEVELS, _WIDTH + 1)

    bad, good = _total(rated, (2, _LEVELS, _WIDTH + 1), by_level)
    levels = np.linspace(-model.reach, model.reach, _LEVELS)
    upset = sigmoid(levels[None, :] - levels[:, None])  # by level of the good text, then of the bad one
    slope = (good[:, 0] @ upset) @ bad[:, 1:] - (upset @ bad[:, 0]) @ good[:, 1:]
    doubt = upset * (1 - upset)
    mixed = good[:, 1:].T @ doubt @ bad[:, 1:]
    against = np.stack([good[:, 0] @ doubt, doubt @ bad[:, 0]])

    def curvature(label: np.ndarray, values: np.ndarray) -> np.ndarray:
        scaled = model.scaled(values)
        place = model.place(scaled, _LEVELS)
        weight = np.where(label == 1, *(np.interp(place, np.arange(_LEVELS), against[value]) for value in (1, 0)))
        return (scaled * weight[:, None]).T @ scaled

    curve = _total(rated, (_WIDTH, _WIDTH), curvature) - mixed - mixed.T
    return np.linalg.solve(curve / pairs + ridge * np.eye(_WIDTH), slope / pairs + ridge * model.weights)


def _threshold(rated: DataFrame, model: QualityModel, good_share: float) -> float:
    def count(label: np.ndarray, values: np.ndarray) -> np.ndarray:
        level = np.rint(model.place(model.scaled(values), _FINE_LEVELS)).astype(int)
        return np.bincount(label * _FINE_LEVELS + level, minlength=2 * _FINE_LEVELS).reshape(2, _FINE_LEVELS)

    bad, good = _total(rated, (2, _FINE_LEVELS), count)
    weight = good * (good_share / good.sum()) + bad * ((1 - good_share) / bad.sum())
    level = np.flatnonzero(weight)
    cut = int(np.searchsorted(np.cumsum(weight[level]), 1 - good_share))
    near = np.linspace(-model.reach, model.reach, _FINE_LEVELS)[level[max(cut - 1, 0) : cut + 1]]
    return float(near.mean())


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Documents with ``quality``, from 0 to 1; 0.5 and more is good. Null texts
    score as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> dict[str, object]:
        parts = [shared.value.score(texts) for texts in text_slices(batch.column(text))]
        return {"quality": np.concatenate([np.empty(0), *parts])}

    return add_columns(documents, "quality double", lambda: score)
