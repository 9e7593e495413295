"""Survival modelling jobs: datasets, fits, leaderboard and scoring at a snapshot."""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainlab.models.common import materialise, model_features
from retainlab.models.cox import CoxModel, fit_cox, hazard_ratios
from retainlab.models.forests import fit_boosted_survival, fit_survival_forest
from retainlab.models.trees import fit_bins
from retainlab.models.uplift import in_parallel
from retainlab.operators import cohort as C
from retainlab.operators import features as FE
from retainlab.operators.current import current_users
from retainlab.operators.ranking import stratified_split, with_scalars
from retainlab.operators.survival_eval import CURVE_DAYS, brier_scores, calibration, concordance_index, curves_by_outcome, risk_tiers
from retainlab.session import output_dir
from retainlab.sources.sinks import write_parquet
from retainlab.sources.tables import read_table

SURVIVAL_DAYS = (7, 14, 30, 45, 60)


def survival_dataset(spark: SparkSession, data_dir: str, snapshot: str = C.DEFAULT_SNAPSHOT,
                     end: str = C.OBSERVATION_END, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Churn features at the snapshot with the censored outcome and a held-out flag, materialised once."""
    cur = current_users(read_table(spark, data_dir, "users"))
    feats = FE.churn_features(cur, read_table(spark, data_dir, "daily_activity"),
                              read_table(spark, data_dir, "subscriptions"),
                              read_table(spark, data_dir, "support_tickets"), snapshot)
    target = C.survival_target(cur, snapshot, end)
    rows = feats.join(target, "user_id")
    return materialise(stratified_split(rows, "event", test_share, seed=seed))


def survival_features(data: DataFrame) -> list[str]:
    return model_features(data)


def cox_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net Cox coefficients on standardised features at 2024-10-27."""
    data = survival_dataset(spark, data_dir)
    model = fit_cox(data.where(~F.col("is_test")), survival_features(data))
    return model.coefficient_table(spark)


def hazard_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen Cox features with the largest absolute coefficient."""
    data = survival_dataset(spark, data_dir)
    model = fit_cox(data.where(~F.col("is_test")), survival_features(data))
    return hazard_ratios(model, spark, 15)


# ---------------------------------------------------------------- tree models, leaderboard, scoring

def boosted_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted Cox-loss trees (50 rounds, depth 3); risk and survival for every cohort user."""
    data = survival_dataset(spark, data_dir)
    model = fit_boosted_survival(data.where(~F.col("is_test")), survival_features(data))
    return model.transform(data, SURVIVAL_DAYS)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the boosted model's loss reduction per feature, ranked."""
    data = survival_dataset(spark, data_dir)
    feats = survival_features(data)
    model = fit_boosted_survival(data.where(~F.col("is_test")), feats)
    rows = spark.createDataFrame([(f, float(v)) for f, v in zip(feats, model.importance)],
                                 "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))  # one row per feature
    return rows.withColumn("rank", F.row_number().over(w))


def survival_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random survival forest (50 trees, depth 4, log-rank splits); risk and survival for every cohort user."""
    data = survival_dataset(spark, data_dir)
    model = fit_survival_forest(data.where(~F.col("is_test")), survival_features(data))
    return model.transform(data, SURVIVAL_DAYS)


def _held_out_c(scored: DataFrame) -> float | None:
    return concordance_index(scored.where(F.col("is_test"))).first()["c_index"]


def train_survival_models(spark: SparkSession, data: DataFrame) -> dict[str, dict]:
    """Fit the Cox, boosted and forest models on the same split, concurrently; metrics per model."""
    feats = survival_features(data)
    train = data.where(~F.col("is_test"))
    keep = ("user_id", "duration", "event", "is_test")
    edges = fit_bins(train, feats)
    fits = {
        "cox": (lambda: fit_cox(train, feats), {"penalizer": 0.01, "l1_ratio": 0.1}),
        "boosted": (lambda: fit_boosted_survival(train, feats, edges=edges),
                    {"n_trees": 50, "max_depth": 3, "learning_rate": 0.1, "subsample": 0.8}),
        "forest": (lambda: fit_survival_forest(train, feats, edges=edges), {"n_trees": 50, "max_depth": 4}),
    }

    def timed(fit):
        def go():
            start = time.time()
            model = fit()
            return model, time.time() - start
        return go

    results = in_parallel(*[timed(f) for f, _ in fits.values()])
    out = {}
    for (name, (_, params)), (model, secs) in zip(fits.items(), results):
        if name == "cox":
            scored = model.transform(data.select(*keep, *feats), SURVIVAL_DAYS)
        else:
            scored = model.transform(data, SURVIVAL_DAYS, keep=keep)
        out[name] = {"model": model, "seconds": secs, "params": params, "c_index": _held_out_c(scored), "scored": scored}
    return out


def leaderboard(spark: SparkSession, data: DataFrame, results: dict[str, dict]) -> DataFrame:
    """One row per model with held-out C-index, split sizes, fit time and the chosen model."""
    n_test = data.where(F.col("is_test")).count()
    n_train = data.count() - n_test
    trees = {k: v["c_index"] or float("-inf") for k, v in results.items() if k in ("boosted", "forest")}
    best = "boosted" if trees.get("boosted", float("-inf")) >= trees.get("forest", float("-inf")) else "forest"
    rows = [(name, r["c_index"], n_train, n_test, float(r["seconds"]), name == best, json.dumps(r["params"]))
            for name, r in results.items()]
    return spark.createDataFrame(rows, "model string, c_index double, n_train bigint, n_test bigint, "
                                       "fit_seconds double, is_best boolean, params string")


def survival_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox, boosted and forest models ranked by held-out concordance (parameters recorded)."""
    data = survival_dataset(spark, data_dir)
    board = leaderboard(spark, data, train_survival_models(spark, data))
    write_parquet(board, output_dir(spark, "survival_leaderboard", data_dir))
    return board.drop("params")


def score_cohort(model, data: DataFrame) -> DataFrame:
    """Risk, tier, survival at 7..60 days, the curve at the report days, and the observed outcome."""
    keep = ("user_id", "duration", "event")
    if isinstance(model, CoxModel):
        scored = model.transform(data, SURVIVAL_DAYS, curve_days=CURVE_DAYS)
    else:
        days = sorted(set(SURVIVAL_DAYS) | set(CURVE_DAYS))
        scored = model.transform(data, days, keep=keep).withColumn(
            "curve", F.array(*[F.col(f"survival_{d}d") for d in CURVE_DAYS]))
    tiered = risk_tiers(scored.select("user_id", "risk_score", *[f"survival_{d}d" for d in SURVIVAL_DAYS],
                                      "curve", "duration", "event"))
    return tiered.select("user_id", "risk_score", "risk_tier", *[f"survival_{d}d" for d in SURVIVAL_DAYS],
                         F.col("event").alias("actual_event"), F.col("duration").cast("double").alias("actual_time"),
                         "curve")


def _chosen(results: dict[str, dict]):
    b, f = results["boosted"], results["forest"]
    return b["model"] if (b["c_index"] or -1) >= (f["c_index"] or -1) else f["model"]


def survival_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the survival models, keep the better tree model, score every cohort user and persist it all."""
    data = survival_dataset(spark, data_dir)
    results = train_survival_models(spark, data)
    write_parquet(leaderboard(spark, data, results), output_dir(spark, "survival_leaderboard", data_dir))
    model = _chosen(results)
    model.save(spark, output_dir(spark, "survival_model", data_dir))
    scored = score_cohort(model, data)
    path = output_dir(spark, "survival_curves", data_dir)
    write_parquet(scored, path)
    return spark.read.parquet(path).drop("curve")


def stored_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written scores of the chosen survival model; where there are none yet, the models are fitted first."""
    path = output_dir(spark, "survival_curves", data_dir)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    survival_scoring_job(spark, data_dir)
    return spark.read.parquet(path)


def survival_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed churn by decile of 30-day survival, on users that no model has learned from."""
    scored = stored_curves(spark, data_dir).select(
        "user_id", "survival_30d", F.col("actual_event").alias("event"), F.col("actual_time").alias("duration"))
    return calibration(stratified_split(scored, "event", 0.2).where("is_test"))


def survival_brier_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each survival model's probabilities are from what happened to held-out users.

    The model ``no_features`` gives every user the share of training users still subscribed on the day.
    """
    data = survival_dataset(spark, data_dir)
    share = [F.avg((F.col("duration") > d).cast("double")).alias(f"survival_{d}d") for d in SURVIVAL_DAYS]
    scored = with_scalars(data.where("is_test").select("duration"), data.where(~F.col("is_test")).agg(*share)).withColumn("model", F.lit("no_features"))
    for name, result in train_survival_models(spark, data).items():
        scored = scored.unionByName(result["scored"].where("is_test").select(
            F.lit(name).alias("model"), "duration", *[f"survival_{d}d" for d in SURVIVAL_DAYS]))
    return brier_scores(scored, "no_features", SURVIVAL_DAYS)


def curves_by_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of predicted survival at fixed days by actual outcome."""
    data = survival_dataset(spark, data_dir)
    model = _chosen(train_survival_models(spark, data))
    return curves_by_outcome(score_cohort(model, data), "curve", CURVE_DAYS, "actual_event")


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the better tree model, reload it and score the cohort with both copies."""
    data = survival_dataset(spark, data_dir)
    model = _chosen(train_survival_models(spark, data))
    path = output_dir(spark, "roundtrip_model", data_dir)
    model.save(spark, path)
    reloaded = type(model).load(spark, path)
    a = model.transform(data, SURVIVAL_DAYS).select("user_id", F.col("risk_score").alias("risk_score_original"))
    b = reloaded.transform(data, SURVIVAL_DAYS).select("user_id", F.col("risk_score").alias("risk_score_reloaded"))
    return a.join(b, "user_id")
