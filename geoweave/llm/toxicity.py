"""Tag toxic words with a linear-chain conditional random field and score whole texts by its tags.

The field has two tags, plain and toxic. A word speaks for the toxic tag through hashed weights of
its whole form and of its first letters, so that inflected forms share what is learnt; four weights
join the tags of neighbours. Runs of ``RUN`` words are one chain. Forward-backward gives each word's
probability of being toxic; a logistic step over their sum and maximum gives the text's score.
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

RUN = 64
HEADS = (3, 4, 5, 6, 7)
BUCKETS = 1 << 18
ROUNDS = 80


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by hashed feature, for the toxic tag
    step: np.ndarray  # 2 x 2, from tag to tag
    score: np.ndarray  # constant, log of the expected toxic words, largest probability


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word index, present), a row for each chain of at most RUN words of one text."""
    count = np.diff(first)
    pieces = -(-count // RUN)
    begin = np.concatenate([[0], np.cumsum(pieces)])
    start = np.repeat(first[:-1], pieces) + (np.arange(begin[-1]) - np.repeat(begin[:-1], pieces)) * RUN
    at = start[:, None] + np.arange(RUN)
    there = at < np.repeat(first[1:], pieces)[:, None]
    return np.where(there, at, 0), there


def marginals(speaks: np.ndarray, there: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of the toxic tag, expected tag pairs 2 x 2) for chains of word scores."""
    n, length = speaks.shape
    # Scaled messages: a[t] sums over all tags before t, b[t] over all after it.
    own = np.stack([np.ones_like(speaks), np.exp(np.clip(speaks, -30, 30))], axis=2)
    own[~there] = 1
    link = np.exp(step)
    a, b = np.empty((length, n, 2)), np.ones((length, n, 2))
    a[0] = own[:, 0]
    a[0] /= a[0].sum(1, keepdims=True)
    for t in range(1, length):
        a[t] = a[t - 1] @ link * own[:, t]
        a[t] /= a[t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        after = (b[t + 1] * own[:, t + 1]) @ link.T
        b[t] = np.where(there[:, t + 1, None], after / after.sum(1, keepdims=True), 1.0)
    both = a * b
    toxic = (both[..., 1] / both.sum(2)).T
    pairs = np.zeros((2, 2))
    for t in range(1, length):
        p = a[t - 1][:, :, None] * link * (own[:, t] * b[t])[:, None, :]
        pairs += (p / p.sum((1, 2), keepdims=True))[there[:, t]].sum(0)
    return np.where(there, toxic, 0.0), pairs


def toxic_words(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray, support: int) -> np.ndarray:
    """Tags of training words, from the labels of their texts.

    A word is toxic if its form or one of its beginnings follows at least ``support`` different
    words in toxic texts and stands in no clean text, or in one for every 200 of those. Counting the
    words before it keeps copies of one toxic text from marking all its words.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    tags = np.zeros(hashes.shape[1], dtype=bool)
    words, word = np.unique(hashes[0], return_inverse=True)
    before = np.concatenate([[0], word[:-1]])
    for row in hashes:
        forms, form = np.unique(row, return_inverse=True)
        bad, good = (np.bincount(np.unique(form[own] * size + by[own]) // size, minlength=len(forms)) for own, by, size in ((toxic[text], before, len(words)), (~toxic[text], text, len(toxic))))
        tags |= ((bad >= support) & (bad >= 200 * good))[form]
    return tags


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, support: int = 20) -> ToxicityModel:
    """Fit the field and its score on labelled texts; ``weight`` is what each text stands for."""
    hashes, _, _, first = textbatch.words(texts, HEADS)
    tags = toxic_words(hashes, first, toxic, support)
    forms, kind, word = np.unique(hashes[0], return_index=True, return_inverse=True)
    features = _features(hashes[:, kind])
    at, there = _chains(first)
    tag, word = tags[at] & there, word[at]
    weights, step = np.zeros(BUCKETS), np.zeros((2, 2))
    speed, step_speed = np.full(BUCKETS, 1e-3), np.full((2, 2), 1e-3)
    seen = np.zeros((2, 2))
    for i in (0, 1):
        for j in (0, 1):
            seen[i, j] = np.count_nonzero((tag[:, :-1] == i) & (tag[:, 1:] == j) & there[:, 1:])
    for _ in range(ROUNDS):  # adaptive gradient steps on the mean log-likelihood with a small ridge
        probability, pairs = marginals(weights[features].sum(0)[word], there, step)
        missing = np.bincount(word[there], (tag - probability)[there], minlength=len(forms))
        slope = np.bincount(features.ravel(), np.tile(missing, len(features)), minlength=BUCKETS) - 0.01 * weights
        step_slope = seen - pairs - 0.01 * step
        speed += slope**2
        step_speed += step_slope**2
        weights += 0.5 * slope / np.sqrt(speed)
        step += 0.5 * step_slope / np.sqrt(step_speed)
    model = ToxicityModel(weights.astype(np.float32), step, np.zeros(3))
    inputs = _evidence(_tagged(hashes, first, model), first)
    score = np.zeros(3)
    for _ in range(25):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(inputs @ score, -30, 30)))
        hessian = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
        score += np.linalg.solve(hessian, inputs.T @ (weight * (toxic - p)) - 0.1 * score)
    model.score = score
    return model


def constant(score: float) -> ToxicityModel:
    """A model that tags no word and gives every text the same score, 0 or 1."""
    return ToxicityModel(np.full(BUCKETS, -30, dtype=np.float32), np.zeros((2, 2)), np.array([60 * score - 30, 0.0, 0.0]))


def _tagged(hashes: np.ndarray, first: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The toxic probability of each word."""
    speaks = model.weights[_features(hashes)].sum(0)
    out = np.zeros(len(speaks))
    at, there = _chains(first)
    for k in range(0, len(at), 2048):
        own, real = at[k : k + 2048], there[k : k + 2048]
        probability = _toxic_only(speaks[own], real, model.step)
        out[own[real]] = probability[real]
    return out


def _toxic_only(speaks: np.ndarray, there: np.ndarray, step: np.ndarray) -> np.ndarray:
    """``marginals`` for scoring: odds of the toxic tag alone, without the expected pairs."""
    own = np.where(there, np.exp(np.clip(speaks, -30, 30)), 1.0).T
    (pp, pt), (tp, tt) = np.exp(step)
    before, after = np.empty_like(own), np.ones_like(own)
    before[0] = own[0]
    for t in range(1, len(own)):
        before[t] = (pt + before[t - 1] * tt) / (pp + before[t - 1] * tp) * own[t]
    for t in range(len(own) - 2, -1, -1):
        odds = after[t + 1] * own[t + 1]
        after[t] = np.where(there[:, t + 1], (tp + odds * tt) / (pp + odds * pt), 1.0)
    odds = before * after
    return (odds / (1 + odds)).T


def _evidence(probability: np.ndarray, first: np.ndarray) -> np.ndarray:
    padded = np.concatenate([probability, [0.0]])
    some = np.diff(first) > 0
    total = np.where(some, np.add.reduceat(padded, first[:-1]), 0.0)
    most = np.where(some, np.maximum.reduceat(padded, first[:-1]), 0.0)
    return np.stack([np.ones(len(total)), np.log(total + 0.01), most], axis=1)


def scorer(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function from texts to struct<score, spans>; see ``add_toxicity``."""

    @F.arrow_udf("score double, spans array<struct<begin:int,end:int>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, begins, ends, per_text = [np.zeros(0)], [], [], []
        for part in textbatch.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            column = part.column(0)
            hashes, start, end, first = textbatch.words(column, HEADS)
            probability = _tagged(hashes, first, model)
            scores.append(1 / (1 + np.exp(-np.clip(_evidence(probability, first) @ model.score, -30, 30))))
            hits = np.flatnonzero(probability >= 0.5)
            owner = np.searchsorted(first, hits, side="right") - 1
            per_text.append(np.bincount(owner, minlength=len(column)))
            if len(hits):
                data, offsets = textbatch.string_buffers(column)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
                begins.append(points[start[hits]] - points[offsets[owner]])
                ends.append(points[end[hits]] - points[offsets[owner]])
        lists = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *per_text]))]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *x]).astype(np.int32)) for x in (begins, ends)], names=["begin", "end"])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(lists), spans)], names=["score", "spans"])

    return score


def train_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = 1500, longest: int = 20_000
) -> ToxicityModel:
    """Fit the tagger on labelled documents.

    Training uses at most ``sample`` toxic and ``sample`` clean documents, chosen by a hash of their
    id, of at most ``longest`` characters each; scoring has no such bounds. Each class is weighted by
    its share of all labels, so scores are probabilities for the corpus.

    Without examples of both kinds there is nothing to learn: no word is toxic then, and every text
    scores 1 if all labels say toxic, else 0.
    """
    rows, share = labelled_sample(docs, labels, doc_id, text, toxic, sample, longest)
    is_toxic = np.asarray(rows["label"]) == 1
    if is_toxic.all() or not is_toxic.any():
        return constant(float(set(share) == {1}))
    weight = np.where(is_toxic, share[1] / is_toxic.sum(), share[0] / (~is_toxic).sum())
    support = min(20, max(3, int(is_toxic.sum()) // 20))
    return fit(rows["text"].combine_chunks(), is_toxic, weight * len(weight) / weight.sum(), support)


def add_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, the words tagged toxic as begin and end
    (exclusive) in code points. An empty or null text gets the score of a text without toxic words."""
    done = docs.withColumn("_toxicity", scorer(model)(F.col(text)))
    return done.withColumns({"toxicity": F.col("_toxicity.score"), "toxic_spans": F.col("_toxicity.spans")}).drop("_toxicity")
