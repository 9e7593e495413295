"""Toxicity scores on texts that the model has not seen."""

import os
from collections import Counter

import numpy as np

from retainlab.llm import toxicity
from retainlab.llm.labelled import fold


def area_under_curve(scores, labels):
    """Chance that a text with label 1 scores higher than one with label 0."""
    ones, zeros = (np.array([s for s, y in zip(scores, labels) if y == label]) for label in (1, 0))
    return np.mean((ones[:, None] > zeros) + 0.5 * (ones[:, None] == zeros))


def test_held_out_texts_rank_as_well_as_by_their_worst_word(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents, labels).collect()}
    rows = documents.join(labels.where("toxic is not null"), "doc_id").select("doc_id", "text", "toxic", (fold(3) == 1).alias("held_out")).collect()
    seen, unseen = [r for r in rows if not r.held_out], [r for r in rows if r.held_out]
    assert all(found[r.doc_id].held_out for r in unseen) and not any(found[r.doc_id].held_out for r in seen)
    texts = Counter(r.toxic for r in seen)
    words = {label: Counter(w for r in seen if r.toxic == label for w in toxicity.bag_of(r.text)) for label in (0, 1)}
    odds = lambda w: np.log((words[1][w] + 0.5) / (texts[1] + 1) / (words[0][w] + 0.5) * (texts[0] + 1))
    plain = [max(map(odds, toxicity.bag_of(r.text)), default=0.0) for r in unseen]
    truth = [r.toxic for r in unseen]
    # The held-out texts are few, and a hundredth is one of them misplaced.
    assert area_under_curve([found[r.doc_id].score for r in unseen], truth) >= area_under_curve(plain, truth) - 0.01


def test_unseen_spellings_of_an_insult_are_found():
    """The texts are made up."""
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}".encode() for a in ("lor", "ips", "dol", "amet", "sit") for b in ("em", "um", "or", "a", "en", "is")]
    bags = [[plain[i] for i in rng.choice(30, 12, replace=False)] for _ in range(120)]
    labels = [i % 2 for i in range(120)]
    for i in range(1, 120, 2):
        bags[i].append((b"blockhead", b"blockheads", b"blokhead")[i % 3])
    model = toxicity.train(bags, labels)
    unseen = model.word_scores([b"blockheaded", b"bloockhead", *plain])
    assert unseen[:2].min() > unseen[2:].max()


def test_very_long_and_empty_texts(spark):
    rows = [(i, ("you blockhead " if i % 2 else "") + "fine words here", i % 2) for i in range(30)]
    rows += [(100, None, 0), (101, "", 1), (102, "harmless " * 200_000 + "blockhead", None), (103, "harmless " * 200_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert len(found) == 34 and found[102] > 0.7 > found[103] and found[100] == found[101] < 0.7
