"""Quality scores by votes of the nearest labelled documents.

Byte trigrams and a few measures of form are the terms of a document.  A latent
semantic space is fitted to labelled documents; their vectors go to every
executor, and each document meets all of them in blocks of exact cosine products.
The labels of the nearest ones count by their similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.labelled import fold, labelled_sample
from retainlab.session import ship_library

_TRIGRAMS, _FORM = 1024, 6
_SYMBOLS, _UPPER, _DIGITS, _MARKS = (np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>{}=_~^\\", bytes(range(65, 91)), b"0123456789", b"!?.,;:"))


def terms(texts: list[str | None]) -> np.ndarray:
    """One row per text: square roots of the trigrams' shares, then the measures of form."""
    out = np.zeros((len(texts), _TRIGRAMS + _FORM), dtype=np.float32)
    for row, text in zip(out, texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        if not words:
            row[-1] = 1
            continue
        letters = np.frombuffer(raw, dtype=np.uint8)
        counts = np.bincount(letters, minlength=256)
        if len(raw) > 2:
            x = letters.astype(np.uint32)
            code = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(22)
            row[:_TRIGRAMS] = np.sqrt(np.bincount(code, minlength=_TRIGRAMS) / len(code))
        same = sum(map(operator.eq, words, words[1:]))
        row[_TRIGRAMS:] = np.sqrt([counts[_SYMBOLS].sum() / len(raw), counts[_UPPER].sum() / len(raw), counts[_DIGITS].sum() / len(raw),
                                   counts[_MARKS].sum() / len(raw), same / len(words), 0])
    return out


class Neighbours(NamedTuple):
    """The latent space (mean, axes) and the labelled vectors in it, of length one."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def votes(self, rows: np.ndarray, nearest: int, unlabelled: float) -> np.ndarray:
        """The neighbours' mean label, weighted by similarity; ``unlabelled`` if there are none."""
        if not len(self.labels):
            return np.full(len(rows), unlabelled)
        near = self.project(rows) @ self.vectors.T
        k = min(nearest, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 1e-6) ** 4
        return (weight * self.labels[at]).sum(1) / weight.sum(1)


def fit(rows: np.ndarray, labels: np.ndarray, axes: int = 32, form_weight: float = 4.0) -> Neighbours:
    """The latent space of the labelled rows: the leading directions of their terms."""
    scale = np.ones(_TRIGRAMS + _FORM, np.float32)
    scale[_TRIGRAMS:] = form_weight
    mean = rows.mean(0) if len(rows) else np.zeros(len(scale), np.float32)
    centred = (rows - mean) * scale
    _, directions = np.linalg.eigh((centred.T @ centred).astype(np.float64))
    space = Neighbours(mean, (scale[:, None] * directions[:, :-axes - 1:-1]).astype(np.float32), np.zeros((0, axes)), labels)
    return space._replace(vectors=space.project(rows).astype(np.float32))


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = 2000, nearest: int = 15,
                  folds: int = 4, held_out: int = 2, unlabelled: float = 0.5) -> DataFrame:
    """All columns of ``documents``, ``held_out`` and ``quality_score`` (0 to 1) of every whole text.

    At most ``sample`` labelled texts of each kind, none from the held-out fold,
    are the neighbours, so their table has a fixed greatest size.  A text without
    a word, null ones too, is compared by that alone.  Without any labels every
    score is ``unlabelled``.  Columns of these names are replaced.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in terms(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], names=["label", "terms"])

    known = labelled_sample(documents, labels, "quality", sample, folds, held_out).select("text", "label").mapInArrow(
        measure, "label int, terms binary").collect()
    known.sort(key=lambda r: (r["label"], bytes(r["terms"])))
    rows = np.frombuffer(b"".join(bytes(r["terms"]) for r in known), dtype=np.float32).reshape(-1, _TRIGRAMS + _FORM)
    space = spark.sparkContext.broadcast(fit(rows, np.array([r["label"] for r in known], dtype=np.float32)))
    out = documents.drop("held_out", "quality_score").withColumns({
        "held_out": F.coalesce(fold(folds) == held_out, F.lit(False)), "quality_score": F.lit(0.0)})
    at = out.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                votes = space.value.votes(terms(part.column(at).to_pylist()), nearest, unlabelled)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(votes, pa.float64())], schema=part.schema)

    return out.mapInArrow(score, out.schema)
