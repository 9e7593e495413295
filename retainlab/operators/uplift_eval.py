"""Evaluating uplift scores against an experiment.

Inputs are rows of ``(user_id, score, treatment, outcome)`` where the outcome
is churn, so positive uplift means treatment lowers churn.  Curves are prefix
statistics in descending score order (ties by ``user_id``); they come from
one global ranking with running totals instead of recomputing each prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import ratio
from retainlab.models.common import feature_array
from retainlab.operators.ranking import global_rank, quantile_bins, with_scalars

QUADRANTS = ["Persuadable", "Sure Thing", "Sleeping Dog", "Lost Cause"]


def _prefix_curve(rows: DataFrame, score: str, treatment: str, outcome: str) -> DataFrame:
    t = F.col(treatment).cast("long")
    y = F.col(outcome).cast("long")
    return global_rank(rows.select("user_id", score, treatment, outcome),
                       [F.col(score).desc(), F.col("user_id")], "k",
                       running={"t_k": t, "c_k": 1 - t, "yt_k": t * y, "yc_k": (1 - t) * y})


def qini_coefficient(rows: DataFrame, score: str = "score", treatment: str = "treatment",
                     outcome: str = "outcome") -> DataFrame:
    """One row: n, n_treated, n_control and the Qini coefficient.

    ``q_k = (yc_k / N_c - yt_k / N_t) * k`` (0 while the prefix lacks an
    arm) and the coefficient is ``(sum q_k - q_n / 2) / n - q_n / 2``.
    """
    curve = _prefix_curve(rows, score, treatment, outcome)
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(treatment).cast("long")).alias("n_treated"))
    totals = totals.withColumn("n_control", F.col("n") - F.col("n_treated"))
    c = with_scalars(curve, totals)
    both = (F.col("t_k") > 0) & (F.col("c_k") > 0)
    q = F.when(both, (F.col("yc_k") / F.col("n_control") - F.col("yt_k") / F.col("n_treated")) * F.col("k")) \
        .otherwise(F.lit(0.0))
    agg = c.select(q.alias("q"), (F.col("k") == F.col("n")).alias("last")).agg(
        F.sum("q").alias("sum_q"), F.max(F.when(F.col("last"), F.col("q"))).alias("q_n"))
    return with_scalars(totals, agg).select(
        "n", "n_treated", "n_control",
        F.when(F.col("n") > 0, (F.col("sum_q") - F.col("q_n") / 2) / F.col("n") - F.col("q_n") / 2).alias("qini"))


def auuc(rows: DataFrame, score: str = "score", treatment: str = "treatment",
         outcome: str = "outcome") -> DataFrame:
    """One row: n and the area under the uplift curve.

    ``u_k = (yc_k / c_k - yt_k / t_k) * k / n`` (0 while the prefix lacks an
    arm); area ``= (sum u_k - u_n / 2) / n``.
    """
    curve = _prefix_curve(rows, score, treatment, outcome)
    totals = rows.agg(F.count(F.lit(1)).alias("n"))
    c = with_scalars(curve, totals)
    both = (F.col("t_k") > 0) & (F.col("c_k") > 0)
    u = F.when(both, (F.col("yc_k") / F.col("c_k") - F.col("yt_k") / F.col("t_k")) * F.col("k") / F.col("n")) \
        .otherwise(F.lit(0.0))
    agg = c.select(u.alias("u"), (F.col("k") == F.col("n")).alias("last")).agg(
        F.sum("u").alias("sum_u"), F.max(F.when(F.col("last"), F.col("u"))).alias("u_n"))
    return with_scalars(totals, agg).select(
        "n", F.when(F.col("n") > 0, (F.col("sum_u") - F.col("u_n") / 2) / F.col("n")).alias("auuc"))


def _arm_rates(binned: DataFrame, bin_col: str, score: str, treatment: str, outcome: str) -> DataFrame:
    t, y = F.col(treatment), F.col(outcome)
    return binned.groupBy(bin_col).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(score).alias("mean_score"),
        F.count(F.when(t == 1, 1)).alias("n_t"),
        F.count(F.when(t == 0, 1)).alias("n_c"),
        F.avg(F.when(t == 1, y)).alias("rate_t"),
        F.avg(F.when(t == 0, y)).alias("rate_c"),
    )


def uplift_by_decile(rows: DataFrame, score: str = "score", treatment: str = "treatment",
                     outcome: str = "outcome", n_bins: int = 10, min_arm_rows: int = 10) -> DataFrame:
    """Per quantile bin: users, mean score, each arm's churn rate and their difference.

    A rate needs more than ``min_arm_rows`` rows of its arm, else it is NULL
    and the difference is 0.
    """
    g = _arm_rates(quantile_bins(rows, score, n_bins, "decile"), "decile", score, treatment, outcome)
    rt = F.when(F.col("n_t") > min_arm_rows, F.col("rate_t"))
    rc = F.when(F.col("n_c") > min_arm_rows, F.col("rate_c"))
    return g.select("decile", "n_users", F.col("mean_score").alias("mean_pred_uplift"),
                    rt.alias("churn_rate_treated"), rc.alias("churn_rate_control"),
                    F.coalesce(rc - rt, F.lit(0.0)).alias("actual_uplift"))


def uplift_calibration(rows: DataFrame, score: str = "score", treatment: str = "treatment",
                       outcome: str = "outcome", n_bins: int = 10, min_arm_rows: int = 10) -> DataFrame:
    """Predicted (mean score) against observed uplift per bin with enough rows in both arms."""
    g = _arm_rates(quantile_bins(rows, score, n_bins, "bin"), "bin", score, treatment, outcome)
    return (g.where((F.col("n_t") >= min_arm_rows) & (F.col("n_c") >= min_arm_rows))
            .select("bin", "n_users", F.col("mean_score").alias("predicted_uplift"),
                    (F.col("rate_c") - F.col("rate_t")).alias("observed_uplift")))


def quadrants(scored: DataFrame, p_control: str = "p_control", p_treated: str = "p_treated",
              uplift: str = "uplift", threshold: float = 0.05, margin: float = 0.01) -> F.Column:
    """Quadrant from the two arm probabilities; the first matching rule wins."""
    pc, pt, u = F.col(p_control), F.col(p_treated), F.col(uplift)
    return (F.when((pc > threshold) & (u > margin), "Persuadable")
            .when((pc <= threshold) & (pt <= threshold), "Sure Thing")
            .when(u < -margin, "Sleeping Dog")
            .otherwise("Lost Cause"))


def quadrants_by_score(uplift: str = "uplift", outcome: str = "outcome", persuadable_above: float = 0.02,
                       sleeping_below: float = -0.01) -> F.Column:
    """Quadrant from one uplift score and the observed outcome (first match wins)."""
    u = F.col(uplift)
    return (F.when(u > persuadable_above, "Persuadable")
            .when(u < sleeping_below, "Sleeping Dog")
            .when(F.col(outcome) == 0, "Sure Thing")
            .otherwise("Lost Cause"))


def churn_by_quadrant_arm(rows: DataFrame, quadrant: str = "quadrant", treatment: str = "treatment",
                          outcome: str = "outcome") -> DataFrame:
    """Per quadrant present: arm sizes and churn rates (NULL for an empty arm)."""
    t, y = F.col(treatment), F.col(outcome)
    return rows.groupBy(quadrant).agg(
        F.count(F.when(t == 1, 1)).alias("n_treated"),
        F.count(F.when(t == 0, 1)).alias("n_control"),
        F.avg(F.when(t == 1, y).cast("double")).alias("churn_rate_treated"),
        F.avg(F.when(t == 0, y).cast("double")).alias("churn_rate_control"),
    )


def arm_balance(rows: DataFrame, features: Sequence[str], limit: float = 0.1, treatment: str = "treatment") -> DataFrame:
    """Whether treated and control users were alike, one row per feature.

    ``std_difference`` is the difference of the arms' means in units of their
    pooled deviation, NULL if an arm has fewer than two users or the feature is
    constant in both.  NULL features count as 0.
    """
    parts = F.struct("s.count", vector_to_array("s.mean").alias("mean"), vector_to_array("s.variance").alias("variance"))
    arms = (rows.select(treatment, array_to_vector(feature_array(features)).alias("v")).groupBy(treatment)
            .agg(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s")))
    both = arms.agg(F.max(F.when(F.col(treatment) == 1, parts)).alias("t"), F.max(F.when(F.col(treatment) == 0, parts)).alias("c"))
    listed = both.select("t", "c", F.posexplode(F.array(*map(F.lit, features))).alias("i", "feature"))
    of = lambda arm, part: F.col(f"{arm}.{part}")[F.col("i")]
    table = listed.select(
        "feature", F.coalesce("t.count", F.lit(0)).cast("bigint").alias("n_treated"), F.coalesce("c.count", F.lit(0)).cast("bigint").alias("n_control"),
        of("t", "mean").alias("mean_treated"), of("c", "mean").alias("mean_control"),
        F.sqrt((of("t", "variance") + of("c", "variance")) / 2).alias("deviation"))
    apart = F.when((F.col("n_treated") > 1) & (F.col("n_control") > 1),
                   F.try_divide(F.col("mean_treated") - F.col("mean_control"), F.col("deviation")))
    return table.withColumn("std_difference", apart).withColumn("is_balanced", F.abs("std_difference") <= limit).drop("deviation")


def average_treatment_effect(rows: DataFrame, treatment: str = "treatment", outcome: str = "outcome") -> DataFrame:
    """Arm sizes, churn rates (0 for an empty arm) and control minus treated rate."""
    t, y = F.col(treatment), F.col(outcome).cast("double")
    agg = rows.agg(F.count(F.when(t == 1, 1)).alias("n_treated"), F.count(F.when(t == 0, 1)).alias("n_control"),
                   F.sum(F.when(t == 1, y)).alias("_yt"), F.sum(F.when(t == 0, y)).alias("_yc"))
    rt = ratio(F.col("_yt"), F.col("n_treated"))
    rc = ratio(F.col("_yc"), F.col("n_control"))
    return agg.select("n_treated", "n_control", rt.alias("churn_rate_treated"), rc.alias("churn_rate_control"),
                      (rc - rt).alias("ate"))


def uplift_vs_truth(scored: DataFrame, score_cols: Sequence[str], truth: str = "true_persuadability") -> DataFrame:
    """Per score column: n, Pearson r and the least-squares line of score on truth."""
    parts = F.array(*[F.struct(F.lit(c).alias("model"), F.col(c).cast("double").alias("u")) for c in score_cols])
    long = scored.select(F.col(truth).alias("x"), F.inline(parts)).where(F.col("x").isNotNull() & F.col("u").isNotNull())
    agg = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("u").alias("mu"),
        F.var_pop("x").alias("vx"), F.var_pop("u").alias("vu"), F.covar_pop("x", "u").alias("cxu"))
    slope = F.try_divide(F.col("cxu"), F.col("vx"))
    r = F.when((F.col("vx") > 0) & (F.col("vu") > 0), F.col("cxu") / F.sqrt(F.col("vx") * F.col("vu")))
    return agg.select("model", "n", r.alias("pearson_r"), slope.alias("slope"),
                      (F.col("mu") - slope * F.col("mx")).alias("intercept"))


def best_uplift_column(scored: DataFrame, prefix: str = "uplift_") -> DataFrame:
    """The ``uplift_*`` column with the highest mean (first wins a tie); error if none."""
    cols = [c for c in scored.columns if c.startswith(prefix)]
    if not cols:
        raise ValueError(f"no column starting with {prefix!r}")
    means = scored.agg(*[F.avg(c).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("mean_uplift"))
                      for i, c in enumerate(cols)])
    long = means.select(F.inline(pairs))
    best = long.agg(F.max_by(F.struct("column_name", "mean_uplift"),
                             F.struct(F.coalesce(F.col("mean_uplift"), F.lit(float("-inf"))), -F.col("pos"))).alias("b"))
    return best.select("b.column_name", "b.mean_uplift")
