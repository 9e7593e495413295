"""The survival trees rank held-out users, with any number of distinct durations, and are calibrated."""

import numpy as np
import pytest

from retainlab.models import forests
from retainlab.models.forests import fit_boosted_survival, fit_survival_forest
from retainlab.operators.survival_eval import calibration, concordance_index
from retainlab.plans.survival import train_survival_models


@pytest.fixture(scope="module")
def users(spark):
    pick = np.random.default_rng(4)
    n = 4000
    x, noise = pick.normal(size=n), pick.normal(size=n)
    time = pick.exponential(np.exp(-x)) * 100
    seen = np.minimum(time, 150)
    rows = [(i, float(x[i]), float(noise[i]), float(seen[i]), bool(time[i] <= 150)) for i in range(n)]
    data = spark.createDataFrame(rows, "user_id long, x double, noise double, duration double, event boolean").repartition(4).cache()
    assert data.select("duration").distinct().count() > 2001
    return data


@pytest.mark.parametrize("fit", [lambda rows: fit_survival_forest(rows, ["x", "noise"], n_trees=8, depth=3, mtry=2),
                                 lambda rows: fit_boosted_survival(rows, ["x", "noise"], n_trees=6, depth=2, learning_rate=0.5)])
def test_trees_rank_held_out_users(spark, users, fit):
    model = fit(users.where("user_id % 4 > 0"))
    held_out = users.where("user_id % 4 = 0")
    scored = model.transform(held_out, [30]).join(held_out.select("user_id", "duration", "event"), "user_id")
    assert concordance_index(scored).first()["c_index"] > 0.7
    bins = calibration(scored).orderBy("decile").collect()
    assert sum(r.n_users for r in bins) == 1000
    assert all(a.predicted_churn > b.predicted_churn for a, b in zip(bins, bins[1:]))
    assert max(abs(r.predicted_churn - r.observed_churn) for r in bins) < 0.25


def test_stored_scores_change_no_tree(users, monkeypatch):
    fit = lambda: fit_boosted_survival(users, ["x", "noise"], n_trees=5, depth=2)
    whole = fit()
    monkeypatch.setattr(forests, "_ROUNDS_TOGETHER", 2)
    stored = fit()
    assert (stored.forest.feat == whole.forest.feat).all() and (stored.forest.thr == whole.forest.thr).all()
    assert np.allclose(stored.forest.leaf["value"], whole.forest.leaf["value"]) and np.allclose(stored.baseline, whole.baseline)


def test_both_tree_models_share_one_search_for_bins(spark, users, monkeypatch):
    def no_second_search(*_):
        raise AssertionError("the bins are known")

    monkeypatch.setattr(forests, "fit_bins", no_second_search)
    for name, settings in (("fit_boosted_survival", {"n_trees": 2}), ("fit_survival_forest", {"n_trees": 2})):
        fit = getattr(forests, name)
        monkeypatch.setattr(f"retainlab.plans.survival.{name}", lambda *rows, fit=fit, settings=settings, **known: fit(*rows, **known, **settings))
    models = train_survival_models(spark, users.withColumn("is_test", users.user_id % 4 == 0))
    assert models["boosted"]["model"].forest.edges == models["forest"]["model"].forest.edges
