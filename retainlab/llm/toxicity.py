"""Toxicity scores from subword bags.

A word is the average of vectors of its character n-grams, so a new misspelling
or ending shares vectors with the words seen in training.  The average goes into
a linear softmax; a document scores as its worst word, which keeps a short insult
visible in a long text.  Vectors and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.contamination import words_of
from retainlab.llm.labelled import fold, labelled_sample
from retainlab.session import ship_library

_BUCKETS, _SIZES = 1 << 17, (3, 4, 5)
_REMEMBERED = 500_000
#: Share of the training that teaches that a word without known n-grams is harmless.
_UNKNOWN = 0.1


def bag_of(text: str | None) -> list[bytes]:
    """The text's distinct words."""
    return list(dict.fromkeys(words_of(text)))


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word number of every n-gram; a word starts and ends with a blank."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    blank = text == 32
    word = np.cumsum(blank) - 1
    letters = text.astype(np.uint64)
    grams, owners = [], []
    for n in _SIZES:
        count = len(text) - n + 1
        if count <= 0:
            continue
        code, inside = np.full(count, n, dtype=np.uint64), np.ones(count, dtype=bool)
        for k in range(n):
            code = code * np.uint64(1099511628211) + letters[k:k + count]
            if 0 < k < n - 1:
                inside &= ~blank[k:k + count]
        code = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)
        grams.append(code[inside].astype(np.int32))
        owners.append(word[:count][inside].astype(np.int32))
    if not grams:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(grams), np.concatenate(owners)


class Model(NamedTuple):
    """Per n-gram bucket its vector times the softmax weights' difference, and the bias."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        grams, owners = subwords(words)
        sums = np.bincount(owners, self.weights[grams], minlength=len(words))
        return sums / np.maximum(np.bincount(owners, minlength=len(words)), 1)


def _spread(into: np.ndarray, rows: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows that ``of`` picks into ``size`` rows numbered by ``into``, one column at a time."""
    return np.stack([np.bincount(into, column[of], minlength=size) for column in rows.T], axis=1)


def train(bags: list[list[bytes]], labels: list[int], least: int = 2, dim: int = 4, steps: int = 60,
          rate: float = 0.05, decay: float = 0.01, seed: int = 7) -> Model:
    """Fit n-gram vectors and softmax by gradient steps over all given bags of words.

    The first third of the steps averages whole bags, which finds the telling
    words; the others follow each bag's worst word.  An n-gram that fewer than
    ``least`` texts have is left out, and weights decay with each step, so that
    the model can't learn single texts by heart.
    """
    rng = np.random.default_rng(seed)
    numbers: dict[bytes, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in bag], dtype=np.int64) for bag in bags]
    kept = [i for i, d in enumerate(docs) if len(d)]
    if len({labels[i] for i in kept}) < 2:
        return Model(np.zeros(_BUCKETS, np.float32), 0.0 if not labels else 4.0 * (2 * np.mean(labels) - 1))
    docs, truth = [docs[i] for i in kept], np.array([labels[i] for i in kept])
    grams, owners = subwords(list(numbers))
    per_word = np.maximum(np.bincount(owners, minlength=len(numbers)), 1)
    order = np.argsort(owners, kind="stable")
    grams, owners = grams[order], owners[order]
    first = np.searchsorted(owners, np.arange(len(numbers) + 1))

    def places(words: np.ndarray) -> np.ndarray:
        """Where the n-grams of these words lie."""
        count = first[words + 1] - first[words]
        return np.arange(count.sum()) + np.repeat(first[words] - np.cumsum(count) + count, count)

    texts = np.zeros(_BUCKETS, dtype=np.int64)
    for words in docs:
        texts[np.unique(grams[places(words)])] += 1
    shared = texts[grams] >= least
    grams, owners = grams[shared], owners[shared]
    first = np.searchsorted(owners, np.arange(len(numbers) + 1))

    flat, sizes = np.concatenate(docs), np.array([len(d) for d in docs])
    offsets = np.cumsum(sizes) - sizes
    balance = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean())) / len(docs)
    target = np.eye(2)[truth]
    params = [rng.normal(0, 0.01, (_BUCKETS, dim)), rng.normal(0, 0.5, (dim, 2)), np.zeros(2)]
    vectors, softmax, bias = params
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        if step <= steps // 3:
            words, doc, share = flat, np.repeat(np.arange(len(docs)), sizes), 1 / sizes[:, None]
        else:
            score = np.bincount(owners, (vectors @ (softmax[:, 1] - softmax[:, 0]))[grams], minlength=len(numbers)) / per_word
            top = np.flatnonzero(score[flat] == np.repeat(np.maximum.reduceat(score[flat], offsets), sizes))
            words, doc, share = flat[top[np.searchsorted(top, offsets)]], np.arange(len(docs)), 1.0
        used, word = np.unique(words, return_inverse=True)
        at = places(used)
        owner = np.searchsorted(used, owners[at])
        known = _spread(owner, vectors, grams[at], len(used)) / per_word[used, None]
        hidden = _spread(doc, known, word, len(docs)) * share
        logits = hidden @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - target) * balance[:, None]
        back = _spread(word, (error @ softmax.T) * share, doc, len(used)) / per_word[used, None]
        unknown = np.exp(bias - bias.max())
        to_bias = error.sum(0) + _UNKNOWN * (unknown / unknown.sum() - np.eye(2)[0])
        for p, mean, square, gradient in zip(params, means, squares, [_spread(grams[at], back, owner, _BUCKETS), hidden.T @ error, to_bias]):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            p -= rate * (mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5) + (decay * p if p.ndim == 2 else 0))
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _bags(texts: DataFrame) -> DataFrame:
    """``label`` and the distinct words of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(bag_of(t.as_py())) for t in batch.column(1)], pa.list_(pa.binary()))], names=["label", "words"])

    return texts.select("label", "text").mapInArrow(run, "label int, words array<binary>")


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 800, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score (0 to 1) of every whole text: doc_id, ``held_out`` and ``score``.

    The model learns from the distinct words of at most ``sample`` labelled texts of each kind outside
    the held-out fold.  Texts without a word, null ones too, score as low as
    texts of unknown words.  Without labels of both kinds the scores are constant.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = sorted((r.label, [bytes(w) for w in r.words]) for r in _bags(labelled_sample(documents, labels, "toxic", sample, folds, held_out)).collect())
    model = spark.sparkContext.broadcast(train([words for _, words in rows], [label for label, _ in rows]))
    del rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                bags = [set(words_of(t.as_py())) for t in part.column(2)]
                if len(known) > _REMEMBERED:
                    known.clear()
                new = list(set().union(*bags).difference(known))
                if new:
                    known.update(zip(new, model.value.word_scores(new).tolist()))
                worst = np.array([max(map(known.__getitem__, bag), default=0.0) for bag in bags])
                score = 1 / (1 + np.exp(-np.clip(worst + model.value.bias, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score)], names=["doc_id", "held_out", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double")
