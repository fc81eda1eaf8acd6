"""Grade texts with an ordinal regression: one set of text weights and a threshold between grades.

The cumulative-link model says P(grade <= k) = logistic(threshold k - weights . features). All grades
share the weights, so ratings of every grade teach them. Features are the shares of hashed four-byte
runs, which show signs, case and endings, and two figures on length and repetition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm import textbatch
from geoweave.llm.labelled import labelled_sample

BUCKETS = 1 << 13
ROUNDS = 400


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes that begin at each place."""
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.uint32)
    run = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    return (run * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64)


def _figures(column: pa.Array) -> np.ndarray:
    """Length and repetition: logs of the number of words and of the share that is new in the text."""
    hashes, _, _, first = textbatch.words(column)
    count = np.diff(first)
    new = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:], strict=False)], dtype=np.int64)
    return np.stack([np.log1p(count) / 5, np.log(np.where(count > 0, new / np.maximum(count, 1), 1.0) + 0.01)], axis=1)


def _link(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, grade: np.ndarray, grades: int, weight: np.ndarray) -> GradeModel:
    """Fit by adaptive gradient steps; ``weight`` is what each rated text stands for."""
    data, offsets = textbatch.string_buffers(texts)
    size = np.maximum(np.diff(offsets), 1)
    inputs = np.zeros((len(texts), BUCKETS + 2), dtype=np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        inputs[i, :BUCKETS] = np.bincount(_grams(data[a:b]), minlength=BUCKETS) * (30 / size[i])
    inputs[:, BUCKETS:] = _figures(texts)
    weights, steps = np.zeros(BUCKETS + 2), np.linspace(-1, 1, grades - 1)
    speed, step_speed = np.full(len(weights), 1e-4), np.full(grades - 1, 1e-4)
    rows = np.arange(len(grade))
    for _ in range(ROUNDS):
        below = np.concatenate([np.zeros((len(grade), 1)), _link(steps - (inputs @ weights.astype(np.float32))[:, None].astype(np.float64)), np.ones((len(grade), 1))], axis=1)
        high, low = below[rows, grade + 1], below[rows, grade]
        chance = np.maximum(high - low, 1e-9)
        up, down = weight * high * (1 - high) / chance, weight * low * (1 - low) / chance
        slope = -(inputs.T @ (up - down).astype(np.float32)) / len(grade) - 1e-5 * weights
        moves = np.array([up[grade == k].sum() - down[grade == k + 1].sum() for k in range(grades - 1)]) / len(grade)
        speed += slope**2
        step_speed += moves**2
        weights += 0.3 * slope / np.sqrt(speed)
        steps = np.maximum.accumulate(steps + 0.3 * moves / np.sqrt(step_speed) + 1e-6 * np.arange(grades - 1))
    return GradeModel(weights.astype(np.float32), steps)


def train_grades(
    docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade", sample: int = 1000, longest: int = 20_000
) -> GradeModel:
    """Fit on documents rated 0, 1, 2 and so on, lowest first.

    Training uses at most ``sample`` documents of each grade, of at most ``longest`` characters;
    each grade is weighted by its share of all ratings.

    Without examples of two grades every text gets the chances that the ratings show: with all of them
    equal, that grade for certain; without any, no chances and an expected grade of 0.
    """
    rows, share = labelled_sample(docs, ratings, doc_id, text, grade, sample, longest)
    grades = np.asarray(rows["label"], dtype=np.int64)
    if len(np.unique(grades)) < 2:
        below = np.array([sum(n for g, n in share.items() if g < k) for k in range(1, max(share, default=0) + 1)])
        return GradeModel(np.zeros(BUCKETS + 2, dtype=np.float32), 60 * below / max(sum(share.values()), 1) - 30)
    count = np.bincount(grades, minlength=max(share) + 1)
    weight = np.array([share.get(g, 0) / max(count[g], 1) for g in grades])
    return fit(rows["text"].combine_chunks(), grades, max(share) + 1, weight * len(weight) / weight.sum())


def grader(model: GradeModel) -> Callable[[Column], Column]:
    """A column function from texts to the array P(grade >= 1), P(grade >= 2) and so on."""

    @F.arrow_udf("array<double>")
    def grade(texts: pa.Array) -> pa.Array:
        tails = []
        for part in textbatch.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            column = part.column(0)
            data, offsets = textbatch.string_buffers(column)
            score = _figures(column) @ model.weights[BUCKETS:]
            for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                if b > a:
                    score[i] += sum(model.weights[_grams(data[k : min(k + (1 << 20), b)])].sum(dtype=np.float64) for k in range(a, b, 1 << 20)) * 30 / (b - a)
            tails.append(1 - _link(model.thresholds - score[:, None]))
        flat = np.concatenate([np.zeros(0), *(t.ravel() for t in tails)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(model.thresholds)), pa.array(flat))

    return grade


def add_grades(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """``docs`` with ``at_least`` (chance of grade 1 or more, of 2 or more, ...) and ``expected_grade``,
    their sum. Null and empty texts are graded as texts without words."""
    done = docs.withColumn("at_least", grader(model)(F.col(text)))
    return done.withColumn("expected_grade", F.aggregate("at_least", F.lit(0.0), lambda a, b: a + b))
