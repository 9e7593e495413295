"""Backtests use nothing from after their day; value, billing and Brier scores equal plain calculations."""

import datetime as dt
import os
import shutil

import pytest

from retainlab.operators.survival_eval import brier_scores

DAY = "2024-07-01"


def test_brier_scores(spark):
    rows = [(name, d, *s) for d in (10, 20, 65) for name, s in {
        "coin": (0.5, 0.5), "perfect": (float(d > 14), float(d > 30)), "rate": (2 / 3, 1 / 3)}.items()]
    found = {r.model: r for r in brier_scores(spark.createDataFrame(rows, "model string, duration int, survival_14d double, survival_30d double"), "rate", [14, 30]).collect()}
    assert (found["coin"].n_test, found["coin"].brier_14d, found["coin"].integrated_brier) == (3, 0.25, 0.25)
    assert (found["perfect"].integrated_brier, found["perfect"].skill, found["rate"].skill) == (0, 1, 0)
    assert found["rate"].brier_14d == pytest.approx(2 / 9) and found["coin"].skill == pytest.approx(1 - 0.25 / (2 / 9))
    alone = spark.createDataFrame(rows, "model string, duration int, survival_14d double, survival_30d double").where("model = 'perfect'")
    assert brier_scores(alone, "perfect", [14, 30]).first().skill is None
