"""Saved uplift models, reasons for a score, and the values of targeting policies, on small made-up experiments."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from retainlab.models.common import materialise
from retainlab.models.uplift import BoostSettings, TLearner
from retainlab.plans import uplift

FEATURES = ["a", "b", "c", "unused"]
SMALL = BoostSettings(trees=6, depth=2, row_sample=1.0, col_sample=1.0)


@pytest.fixture(scope="module")
def experiment(spark):
    """Treatment lowers churn where ``a`` is high."""
    draw = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000
    rows = spark.range(800).select(F.col("id").alias("user_id"), *[draw(i).alias(n) for i, n in enumerate(FEATURES[:3])],
                                   F.lit(1.0).alias("unused"), (draw(7) < 0.5).cast("int").alias("treatment"), draw(8).alias("u"))
    risk = F.when((F.col("treatment") == 1) & (F.col("a") > 0.5), 0.1).otherwise(0.2 + 0.6 * F.col("b"))
    return materialise(rows.withColumn("outcome", (F.col("u") < risk).cast("int")).withColumn("is_test", F.col("user_id") % 4 == 0).drop("u"))


@pytest.fixture(scope="module")
def t_learner(experiment):
    return TLearner.fit(experiment, FEATURES, SMALL)


def test_uplift_follows_the_true_effect(experiment, t_learner):
    scored = t_learner.transform(experiment)
    assert scored.select(F.corr("uplift", (F.col("a") > 0.5).cast("double"))).first()[0] > 0.5


def test_a_failed_model_stops_no_other(spark, experiment):
    def fails(rows, features):
        raise ValueError("no luck")

    fitted = uplift.fit_all(experiment, {"fails": fails, "t_learner": lambda rows, features: TLearner.fit(rows, features, SMALL)})
    scores = materialise(uplift.model_scores(experiment, fitted))
    assert scores.count() == 1600 and scores.where("model = 'fails' and uplift is null").count() == 800
    board = {r.model: r for r in uplift.leaderboard(scores, uplift.run_table(spark, fitted)).collect()}
    assert board["fails"].failed and board["fails"].qini is None and not board["fails"].is_best
    assert board["t_learner"].is_best and board["t_learner"].qini is not None
    assert '"trees": 6' in uplift.run_table(spark, fitted).where("model = 't_learner'").first().params
