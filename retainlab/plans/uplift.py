"""Uplift modelling jobs at the experiment snapshot (2024-06-24).

The modelling table is built once (features of campaign users in the cohort
at the snapshot, their arm, churn outcome and a held-out flag) and
materialised, so every learner reads a fixed table.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.models.common import materialise, model_features
from retainlab.models.store import load_learner, save_learner
from retainlab.models.uplift import (T_LEARNER, CausalForestLearner, SLearner, TLearner, UpliftForestLearner, XLearner,
                                     in_parallel)
from retainlab.operators import cohort as C
from retainlab.operators import features as FE
from retainlab.operators import uplift_eval as U
from retainlab.operators.current import campaign_per_user, current_users
from retainlab.operators.ranking import stratified_split
from retainlab.session import output_dir
from retainlab.sources.sinks import write_parquet
from retainlab.sources.tables import read_table

PREDICTION_COLUMNS = ["user_id", "treatment", "outcome", "quadrant", "campaign_type"]


def uplift_training_table(spark: SparkSession, data_dir: str, snapshot: str = C.UPLIFT_SNAPSHOT,
                          test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Campaign users in the cohort at the snapshot with features, arm, outcome, truth and is_test."""
    cur = current_users(read_table(spark, data_dir, "users"))
    feats = FE.churn_features(cur, read_table(spark, data_dir, "daily_activity"),
                              read_table(spark, data_dir, "subscriptions"),
                              read_table(spark, data_dir, "support_tickets"), snapshot)
    exp = campaign_per_user(read_table(spark, data_dir, "campaigns")).select(
        "user_id", "treatment", F.col("churned_within_30d").alias("outcome"), "campaign_type")
    truth = read_table(spark, data_dir, "ground_truth").select(
        "user_id", F.col("persuadability").alias("true_persuadability"))
    rows = feats.join(exp, "user_id").join(truth, "user_id", "left")
    return materialise(stratified_split(rows, "treatment", test_share, seed=seed))


def uplift_features(table: DataFrame) -> list[str]:
    return model_features(table, exclude=["churned_target"])


def _train(table: DataFrame) -> DataFrame:
    return table.where(~F.col("is_test"))


def t_learner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-learner uplift with both arm probabilities for every experiment user."""
    table = uplift_training_table(spark, data_dir)
    model = TLearner.fit(_train(table), uplift_features(table))
    return model.transform(table).select("user_id", "uplift", "p_control", "p_treated")


def s_learner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """S-learner uplift (treatment as a feature) for every experiment user."""
    table = uplift_training_table(spark, data_dir)
    model = SLearner.fit(_train(table), uplift_features(table))
    return model.transform(table).select("user_id", "uplift", "p_control", "p_treated")


def x_learner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """X-learner uplift and propensity for every experiment user."""
    table = uplift_training_table(spark, data_dir)
    model = XLearner.fit(_train(table), uplift_features(table))
    return model.transform(table).select("user_id", "uplift", "propensity")


def uplift_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KL-divergence uplift forest; uplift for every experiment user (positive lowers churn)."""
    table = uplift_training_table(spark, data_dir)
    return UpliftForestLearner.fit(_train(table), uplift_features(table)).transform(table).select("user_id", "uplift")


def causal_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest causal forest on residualised outcome and treatment; uplift for every experiment user."""
    table = uplift_training_table(spark, data_dir)
    return CausalForestLearner.fit(_train(table), uplift_features(table)).transform(table).select("user_id", "uplift")


def quadrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persuadable / Sure Thing / Sleeping Dog / Lost Cause from the T-learner's probabilities."""
    table = uplift_training_table(spark, data_dir)
    scored = TLearner.fit(_train(table), uplift_features(table)).transform(table)
    return scored.select("user_id", U.quadrants(scored).alias("quadrant"), "p_control", "p_treated", "uplift")


LEARNERS: dict[str, Callable] = {
    "t_learner": TLearner.fit,
    "s_learner": SLearner.fit,
    "x_learner": XLearner.fit,
    "uplift_random_forest": UpliftForestLearner.fit,
    "causal_forest": CausalForestLearner.fit,
}


def score_col(name: str) -> str:
    """Prediction column of a learner: ``uplift_<name>`` (names already starting with it are kept)."""
    return name if name.startswith("uplift_") else f"uplift_{name}"


def fit_all(table: DataFrame, learners: dict[str, Callable] | None = None) -> dict[str, tuple]:
    """Fit every learner concurrently; returns name -> (model or None, seconds, error)."""
    learners = learners or LEARNERS
    feats = uplift_features(table)
    train = _train(table)

    def run(name, fit):
        def go():
            start = time.time()
            try:
                return name, fit(train, feats), time.time() - start, None
            except Exception as exc:  # a failed learner must not stop the others
                return name, None, time.time() - start, repr(exc)
        return go

    results = in_parallel(*[run(n, f) for n, f in learners.items()])
    return {name: (model, secs, err) for name, model, secs, err in results}


def model_scores(table: DataFrame, fitted: dict[str, tuple]) -> DataFrame:
    """One row per user and model, with both arms' churn probabilities where the model has them.

    A model that failed keeps its rows, with NULL scores.
    """
    parts = []
    for name, (model, _, _) in fitted.items():
        scored = table if model is None else model.transform(table)
        optional = [F.col(c) if c in scored.columns else F.lit(None).cast("double").alias(c) for c in ("uplift", "p_control", "p_treated")]
        parts.append(scored.select("user_id", F.lit(name).alias("model"), "treatment", "outcome", "is_test", *optional))
    return reduce(DataFrame.unionByName, parts)


def score_columns(scores: DataFrame, models: Sequence[str] = tuple(LEARNERS)) -> DataFrame:
    """The scores with one row per user: ``uplift_<model>`` columns and the T-learner's quadrant."""
    of = lambda model, column: F.max(F.when(F.col("model") == model, F.col(column)))
    wide = scores.groupBy("user_id").agg(
        F.first("treatment").alias("treatment"), F.first("outcome").alias("outcome"), F.first("is_test").alias("is_test"),
        *[of(m, "uplift").alias(score_col(m)) for m in models],
        *[of("t_learner", c).alias(c) for c in ("p_control", "p_treated")])
    return wide.withColumn("quadrant", F.when(F.col("p_control").isNotNull(), U.quadrants(wide, uplift="uplift_t_learner"))).drop("p_control", "p_treated")


_RUN = "model string, fit_seconds double, failed boolean, error string, params string"


def run_table(spark: SparkSession, fitted: dict[str, tuple]) -> DataFrame:
    """What each fit took, its settings, and whether and why it failed."""
    rows = [(name, float(seconds), model is None, error, None if model is None else json.dumps(model.settings))
            for name, (model, seconds, error) in fitted.items()]
    return spark.createDataFrame(rows, _RUN)


def leaderboard(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Held-out Qini, AUUC and mean uplift per model; the best non-failed Qini is marked.

    ``scores`` has the rows of ``model_scores``, ``runs`` one row per model.
    """
    spark, parts, settled = scores.sparkSession, [], runs.collect()
    test = scores.where(F.col("is_test"))
    schema = "model string, qini double, auuc double, mean_uplift double, fit_seconds double, failed boolean"
    for run in settled:
        if run.failed:
            parts.append(spark.createDataFrame([(run.model, None, None, None, run.fit_seconds, True)], schema))
            continue
        rows = test.where(F.col("model") == run.model).select("user_id", F.col("uplift").alias("score"), "treatment", "outcome")
        q = U.qini_coefficient(rows).select("qini")
        a = U.auuc(rows).select("auuc")
        m = rows.agg(F.avg("score").alias("mean_uplift"))
        parts.append(q.crossJoin(a).crossJoin(m).select(  # single-row metrics side by side
            F.lit(run.model).alias("model"), "qini", "auuc", "mean_uplift", F.lit(run.fit_seconds).alias("fit_seconds"),
            F.lit(False).alias("failed")))
    board = materialise(reduce(DataFrame.unionByName, parts))
    position = F.array_position(F.array(*[F.lit(r.model) for r in settled]), F.col("model"))
    best = board.where(~F.col("failed")).agg(F.max_by("model", F.struct("qini", -position)).alias("_best"))
    return board.crossJoin(best).select("model", "qini", "auuc", "mean_uplift", "fit_seconds", "failed",
                                        F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("is_best"))


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_dir(spark, f"uplift_models/{name}", data_dir)


def uplift_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five uplift models, save them, and write every model's score per experiment user.

    This is the only job that fits them all; the others read what it has
    written.  Run it again when the tables have changed.
    """
    table = uplift_training_table(spark, data_dir)
    fitted = fit_all(table)
    for name, (model, _, _) in fitted.items():
        if model is not None:
            save_learner(spark, model, _store(spark, data_dir, name))
    write_parquet(run_table(spark, fitted), _store(spark, data_dir, "runs"))
    path = _store(spark, data_dir, "scores")
    write_parquet(model_scores(table, fitted), path)
    return spark.read.parquet(path)


def stored_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written scores and the table of fits; where there are none yet, the models are fitted first."""
    paths = [_store(spark, data_dir, name) for name in ("scores", "runs")]
    try:
        return tuple(spark.read.parquet(p) for p in paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return uplift_model_scores_job(spark, data_dir), spark.read.parquet(paths[1])


def saved_models(spark: SparkSession, data_dir: str) -> dict[str, object]:
    """The saved uplift models by name, without those whose fit failed."""
    _, runs = stored_scores(spark, data_dir)
    return {r.model: load_learner(spark, _store(spark, data_dir, r.model)) for r in runs.where(~F.col("failed")).collect()}


def experiment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign type and true persuadability of every user in the experiment."""
    truth = read_table(spark, data_dir, "ground_truth").select("user_id", F.col("persuadability").alias("true_persuadability"))
    return campaign_per_user(read_table(spark, data_dir, "campaigns")).select("user_id", "campaign_type").join(truth, "user_id", "left")


def uplift_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uplift of every model and the quadrant of each experiment user, written with the leaderboard."""
    scores, runs = stored_scores(spark, data_dir)
    write_run_table(leaderboard(scores, runs), runs, output_dir(spark, "uplift_leaderboard", data_dir))
    columns = [*PREDICTION_COLUMNS, *map(score_col, LEARNERS), "true_persuadability"]
    path = output_dir(spark, "uplift_predictions", data_dir)
    write_parquet(score_columns(scores).join(experiment_users(spark, data_dir), "user_id").select(*columns), path)
    return spark.read.parquet(path)


def write_run_table(board: DataFrame, runs: DataFrame, path: str) -> None:
    """Persist the leaderboard with each model's settings as ``params``."""
    write_parquet(board.join(runs.select("model", "params", "error"), "model", "left"), path)


def uplift_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out Qini, AUUC and mean uplift of every learner, same split; settings are recorded with them."""
    scores, runs = stored_scores(spark, data_dir)
    board = leaderboard(scores, runs)
    write_run_table(board, runs, output_dir(spark, "uplift_leaderboard", data_dir))
    return board


def uplift_vs_truth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares line of each model's uplift on true persuadability."""
    scores, _ = stored_scores(spark, data_dir)
    scored = score_columns(scores).join(experiment_users(spark, data_dir), "user_id")
    return U.uplift_vs_truth(scored, [score_col(n) for n in LEARNERS]).withColumn(
        "model", F.when(F.col("model") == "uplift_random_forest", "uplift_random_forest")
        .otherwise(F.regexp_replace("model", "^uplift_", "")))


def best_uplift_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uplift score column with the highest mean in the scored table."""
    scores, _ = stored_scores(spark, data_dir)
    return U.best_uplift_column(score_columns(scores).select(*map(score_col, LEARNERS)))


def base_learners() -> dict:
    """The classifiers that are compared unless others are given; they need a running session."""
    return {"logistic_regression": LogisticRegression(maxIter=100, regParam=0.01),
            "random_forest": RandomForestClassifier(numTrees=100, maxDepth=6, seed=42),
            "boosted_trees": T_LEARNER}


def uplift_base_learners_job(spark: SparkSession, data_dir: str, bases: dict | None = None) -> DataFrame:
    """The T- and the S-learner with each base classifier, compared on held-out users.

    ``bases`` maps names to unfitted MLlib classifiers, or settings of boosted trees.
    """
    table = uplift_training_table(spark, data_dir)
    bases = base_learners() if bases is None else bases
    named = {f"{learner}/{base}": (lambda rows, features, fit=fit, value=value: fit(rows, features, value))
             for learner, fit in (("t_learner", TLearner.fit), ("s_learner", SLearner.fit)) for base, value in bases.items()}
    fitted = fit_all(table, named)
    board = leaderboard(materialise(model_scores(table, fitted)), run_table(spark, fitted))
    parts = F.split("model", "/", 2)
    return board.select(parts[0].alias("learner"), parts[1].alias("base_learner"), "qini", "auuc", "mean_uplift", "failed", "is_best")
