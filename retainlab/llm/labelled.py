"""Bounded samples of labelled documents, and the folds that keep some labels unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, key: str = "doc_id") -> Column:
    """CRC-32 of the id as text, modulo the number of folds; null for a null id."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int,
                    folds: int, held_out: int) -> DataFrame:
    """Texts with a 0/1 label, at most ``size`` of each, none from the held-out fold.

    The labels are chosen by a hash of their id before the documents are read,
    so the join sends at most ``2 * size`` small rows to the executors.  Null
    labels and null ids are left out; repeated labels count as often as they occur.
    """
    usable = labels.filter(fold(folds) != held_out).select("doc_id", F.col(label).cast("int").alias("label"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [usable.filter(F.col("label") == value).orderBy(*order).limit(size) for value in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
