"""Report tables for the retention dashboard.

They join the per-user scores (risk, survival, value, uplift) with the
campaign decision and condense them into headline figures.  Per-user tables
stay distributed; only the small summaries are written as single files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.operators.campaign import BY_RISK, BY_UPLIFT, RANDOM
from retainlab.operators.ranking import equal_width_bins, exact_quantiles, with_scalars
from retainlab.sources.sinks import read_csv, write_csv


def user_scores(survival: DataFrame, ltv: DataFrame, candidates: DataFrame,
                recommendations: DataFrame, targeted_strategy: str = BY_UPLIFT) -> DataFrame:
    """One row per scored user: risk, survival, value, uplift quadrant and whether targeted.

    ``candidates`` carries ``quadrant, campaign_type, best_uplift``; users who
    are not candidates get NULL there.
    """
    targeted = (recommendations.where(F.col("strategy") == targeted_strategy).select("user_id").distinct()
                .withColumn("_t", F.lit(1)))
    out = (survival.select("user_id", "risk_score", "risk_tier", "survival_30d", "survival_60d")
           .join(ltv.select("user_id", "ltv_12m", "ltv_24m", "ltv_tier_12m"), "user_id", "left")
           .join(candidates.select("user_id", "quadrant", "campaign_type",
                                   F.col("best_uplift").alias("best_uplift_score")), "user_id", "left")
           .join(targeted, "user_id", "left"))
    return out.select("user_id", "risk_score", "risk_tier", "survival_30d", "survival_60d", "ltv_12m", "ltv_24m",
                      "ltv_tier_12m", "quadrant", "campaign_type", "best_uplift_score",
                      F.coalesce(F.col("_t"), F.lit(0)).cast("int").alias("is_targeted"))


def best_strategy(roi: DataFrame, score_column: str) -> DataFrame:
    """The strategy with the highest net return (ties by name), with the uplift score used."""
    best = roi.agg(F.min_by(F.struct("strategy", "users_targeted", "net_roi_usd", "avg_expected_uplift"),
                            F.struct((-F.col("net_roi_usd")).alias("k"), F.col("strategy"))).alias("b"))
    return best.select("b.strategy", "b.users_targeted", "b.net_roi_usd", "b.avg_expected_uplift",
                       F.lit(score_column).alias("score_column"))


def executive_kpis(survival: DataFrame, candidates: DataFrame, ltv: DataFrame, roi: DataFrame) -> DataFrame:
    """Five headline figures, numbers in ``value_num`` and text in ``value_text``."""
    a = survival.agg(F.count(F.lit(1)).cast("double").alias("surv"))
    b = candidates.agg(F.count(F.lit(1)).cast("double").alias("upl"))
    c = ltv.agg(F.avg("ltv_12m").alias("ltv"))
    best = best_strategy(roi, "")
    one = a.crossJoin(b).crossJoin(c).crossJoin(best)  # single-row aggregates side by side
    null_txt, null_num = F.lit(None).cast("string"), F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("users_scored_survival").alias("metric"), F.col("surv").alias("value_num"), null_txt.alias("value_text")),
        F.struct(F.lit("users_scored_uplift").alias("metric"), F.col("upl").alias("value_num"), null_txt.alias("value_text")),
        F.struct(F.lit("avg_ltv_12m").alias("metric"), F.col("ltv").alias("value_num"), null_txt.alias("value_text")),
        F.struct(F.lit("best_strategy").alias("metric"), null_num.alias("value_num"), F.col("strategy").alias("value_text")),
        F.struct(F.lit("best_strategy_net_roi").alias("metric"), F.col("net_roi_usd").alias("value_num"),
                 null_txt.alias("value_text")),
    )
    return one.select(F.inline(rows))


def dashboard_measures(scores: DataFrame, roi: DataFrame) -> DataFrame:
    """Distinct users, mean value, mean uplift, targeted users and summed net return."""
    s = scores.agg(F.count_distinct("user_id").alias("distinct_users"), F.avg("ltv_12m").alias("avg_ltv_12m"),
                   F.avg("best_uplift_score").alias("avg_uplift"),
                   F.count(F.when(F.col("is_targeted") == 1, 1)).alias("targeted_users"))
    r = roi.agg(F.sum("net_roi_usd").alias("total_net_roi"))
    return s.crossJoin(r)  # two single-row aggregates


def risk_value_matrix(scores: DataFrame) -> DataFrame:
    """Users and mean 12-month value per (risk tier, value tier) present."""
    return scores.groupBy("risk_tier", "ltv_tier_12m").agg(F.count(F.lit(1)).alias("n_users"),
                                                           F.avg("ltv_12m").alias("avg_ltv_12m"))


def risk_distribution(scores: DataFrame, risk: str = "risk_score", n_bins: int = 20) -> DataFrame:
    """Histogram (equal-width, right-closed) and box statistics of risk."""
    rows = scores.select(F.col(risk).alias("r"), F.col("user_id")).where(F.col("r").isNotNull())
    binned = equal_width_bins(rows, "r", n_bins, "bin")
    stats = rows.agg(F.min("r").alias("_lo"), F.max("r").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_users"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    spark = scores.sparkSession
    all_bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    present = with_scalars(all_bins, stats).where((F.col("_hi") > F.col("_lo")) | (F.col("bin") == 0))
    hist = present.join(counts, "bin", "left").select(
        F.lit("bin").alias("kind"), "bin",
        F.when(F.col("_hi") > F.col("_lo"), F.col("_lo") + F.col("bin") * step).otherwise(F.col("_lo")).alias("lower"),
        F.when(F.col("_hi") > F.col("_lo"), F.col("_lo") + (F.col("bin") + 1) * step).otherwise(F.col("_hi")).alias("upper"),
        F.coalesce(F.col("n_users"), F.lit(0)).cast("bigint").alias("n_users"),
        *[F.lit(None).cast("double").alias(c) for c in ("q1", "median", "q3")])
    q = exact_quantiles(rows, ["r"], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("feature")
    box = stats.crossJoin(q).select(  # one-row statistics
        F.lit("box").alias("kind"), F.lit(None).cast("int").alias("bin"), F.col("_lo").alias("lower"),
        F.col("_hi").alias("upper"), F.col("_n").alias("n_users"), "q1", "median", "q3")
    return hist.unionByName(box)


def top_recommendations(recommendations: DataFrame, top: int = 100,
                        ranked_strategies: tuple[str, ...] = (BY_RISK, BY_UPLIFT)) -> DataFrame:
    """The first ``top`` rows of each ranked strategy and the campaign-type mix of all recommendations."""
    head = recommendations.where(F.col("strategy").isin(list(ranked_strategies)) & (F.col("target_rank") <= top))
    head = head.select(F.lit("top").alias("section"), "strategy", "target_rank", "user_id", "campaign_type",
                       "expected_value_per_user", F.lit(None).cast("bigint").alias("n_users"))
    mix = recommendations.groupBy("strategy", "campaign_type").agg(F.count(F.lit(1)).alias("n_users")).select(
        F.lit("mix").alias("section"), "strategy", F.lit(None).cast("int").alias("target_rank"),
        F.lit(None).cast("bigint").alias("user_id"), "campaign_type",
        F.lit(None).cast("double").alias("expected_value_per_user"), "n_users")
    return head.unionByName(mix)


SMALL_TABLES = ("strategy_roi", "budget_sensitivity", "executive_kpis")


def export_report_tables(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a headed CSV folder (small summaries as one file) and verify it.

    Each folder is read back with the table's schema; the returned rows give
    the table name, the rows written and the folder.
    """
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path, single_file=name in SMALL_TABLES)
        back = read_csv(spark, path, df.schema)
        written.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written", F.lit(path).alias("path")))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


__all__ = ["user_scores", "best_strategy", "executive_kpis", "dashboard_measures", "risk_value_matrix",
           "risk_distribution", "top_recommendations", "export_report_tables", "RANDOM"]
