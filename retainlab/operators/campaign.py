"""Choosing retention-campaign targets under a budget and valuing the choice.

Three strategies pick ``k = floor(budget / cost)`` candidates each: a seeded
random draw, the highest churn risk, and the highest uplift score.  Each
strategy's order is ranked once with running totals, so every budget is a
prefix of that order and a budget sweep reads one row per (budget, strategy)
instead of re-running the selection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.operators.ranking import global_rank, hash_uniform, rank_within, with_quantiles, with_scalars
from retainlab.operators.uplift_eval import average_treatment_effect

RANDOM = "Random Targeting"
BY_RISK = "Churn-Targeted"
BY_UPLIFT = "Uplift x LTV Targeted"
STRATEGIES = [RANDOM, BY_RISK, BY_UPLIFT]
DEFAULT_BUDGETS = (25_000, 50_000, 100_000, 150_000, 250_000, 350_000, 500_000)


def targets_per_budget(budget: float, cost: float) -> int:
    if cost <= 0 or budget <= 0:
        raise ValueError("budget and cost must be positive")
    k = math.floor(budget / cost)
    if k <= 0:
        raise ValueError("the budget buys no target")
    return k


def campaign_candidates(ltv: DataFrame, uplift: DataFrame, risk: DataFrame | None,
                        experiment: DataFrame) -> DataFrame:
    """The candidate table for targeting, one row per experiment user with value and uplift.

    ``ltv``: user_id, ltv_12m; ``uplift``: user_id, best_uplift; ``risk``:
    user_id, risk_score, risk_tier (optional); ``experiment``: user_id,
    treatment, outcome, campaign_type.  A missing risk score takes the
    candidates' median (exact, from the global rank); a missing tier is
    ``Unknown``.
    """
    base = (ltv.select("user_id", "ltv_12m").join(uplift.select("user_id", "best_uplift"), "user_id")
            .join(experiment.select("user_id", "treatment", "outcome", "campaign_type"), "user_id"))
    if risk is not None:
        base = base.join(risk.select("user_id", "risk_score", "risk_tier"), "user_id", "left")
    else:
        base = base.withColumns({"risk_score": F.lit(None).cast("double"), "risk_tier": F.lit(None).cast("string")})
    cols = ["user_id", "ltv_12m", "best_uplift", "risk_score", "risk_tier", "treatment", "outcome", "campaign_type"]
    base = base.select(*cols)
    if risk is None:
        filled = base.withColumn("risk_score", F.lit(None).cast("double"))
    else:
        filled = with_quantiles(base, "risk_score", [0.5], "_median").withColumn(
            "risk_score", F.coalesce(F.col("risk_score"), F.col("_median")[0])).drop("_median")
    return filled.withColumn("risk_tier", F.coalesce(F.col("risk_tier"), F.lit("Unknown"))).select(*cols)


def baseline_effect(candidates: DataFrame) -> DataFrame:
    """One row: control minus treated churn rate over the candidates (0 if an arm is empty)."""
    return average_treatment_effect(candidates).select(F.col("ate").alias("baseline"))


def strategy_orders(candidates: DataFrame, cost: float, seed: int = 42,
                    rank_uplift_by: str = "uplift") -> DataFrame:
    """Every candidate under every strategy with its selection rank and expected uplift.

    Random order is a seeded hash of ``user_id``; risk order is risk
    descending; uplift order is ``best_uplift`` descending (or expected value
    with ``rank_uplift_by="value"``).  Ties go by ``user_id``.  Running totals
    of expected uplift and of uplift times value are attached for budgets.
    """
    scalars = baseline_effect(candidates).crossJoin(  # two single-row aggregates
        candidates.agg(F.avg("risk_score").alias("_mean_risk")))
    c = with_scalars(candidates, scalars)
    base = F.col("baseline")
    scale = F.least(F.greatest(F.col("risk_score") / F.greatest(F.col("_mean_risk"), F.lit(1e-9)), F.lit(0.5)),
                    F.lit(2.0))
    up = F.greatest(F.col("best_uplift"), F.lit(0.0))
    value_key = up * F.col("ltv_12m") if rank_uplift_by == "value" else F.col("best_uplift")
    strategies = F.array(
        F.struct(F.lit(RANDOM).alias("strategy"), base.alias("expected_uplift"),
                 hash_uniform(seed, "user_id", salt="random-targets").alias("_key")),
        F.struct(F.lit(BY_RISK).alias("strategy"), (base * scale).alias("expected_uplift"),
                 (-F.col("risk_score")).alias("_key")),
        F.struct(F.lit(BY_UPLIFT).alias("strategy"), up.alias("expected_uplift"), (-value_key).alias("_key")),
    )
    long = c.select(*candidates.columns, F.inline(strategies))
    long = long.withColumn("expected_value_per_user", F.col("expected_uplift") * F.col("ltv_12m") - F.lit(float(cost)))
    return rank_within(long, "strategy", [F.col("_key"), F.col("user_id")], "selection_rank")


def campaign_recommendations(candidates: DataFrame, budget: float = 250_000, cost: float = 15,
                             seed: int = 42, rank_uplift_by: str = "uplift") -> DataFrame:
    """Up to ``k`` users per strategy, ranked by expected value per user (ties by user_id).

    Users of negative expected value stay in the list.
    """
    k = targets_per_budget(budget, cost)
    chosen = strategy_orders(candidates, cost, seed, rank_uplift_by).where(F.col("selection_rank") <= k)
    ranked = rank_within(chosen, "strategy", [F.col("expected_value_per_user").desc(), F.col("user_id")],
                         "target_rank")
    return ranked.select("strategy", F.col("target_rank").cast("int").alias("target_rank"), "user_id",
                         "risk_tier", "risk_score", "ltv_12m", "best_uplift", "expected_uplift",
                         "expected_value_per_user", "campaign_type", "treatment", "outcome")


def _roi(users: F.Column, uplift_sum: F.Column, revenue: F.Column, cost: float) -> list[F.Column]:
    spend = users * F.lit(float(cost))
    return [users.cast("bigint").alias("users_targeted"),
            F.try_divide(uplift_sum, users.cast("double")).alias("avg_expected_uplift"),
            F.round(revenue, 2).alias("revenue_saved_usd"),
            F.round(spend.cast("double"), 2).alias("campaign_cost_usd"),
            F.round(revenue - spend, 2).alias("net_roi_usd"),
            F.round(F.try_divide(revenue, spend.cast("double")), 4).alias("roi_ratio")]


def strategy_roi(recommendations: DataFrame, cost: float = 15) -> DataFrame:
    """Return on investment per strategy, highest net first."""
    agg = recommendations.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("expected_uplift").alias("_u"),
        F.sum(F.col("expected_uplift") * F.col("ltv_12m")).alias("_rev"))
    return agg.select("strategy", *_roi(F.col("_n"), F.col("_u"), F.col("_rev"), cost)).orderBy(
        F.col("net_roi_usd").desc(), "strategy")


def budget_sensitivity(candidates: DataFrame, budgets: Sequence[float] = DEFAULT_BUDGETS, cost: float = 15,
                       seed: int = 42, rank_uplift_by: str = "uplift") -> DataFrame:
    """Strategy ROI at each budget, read from the prefix totals of each strategy's order.

    A larger budget only extends each strategy's prefix, so it never removes
    a user.
    """
    ks = {float(b): targets_per_budget(b, cost) for b in budgets}
    orders = strategy_orders(candidates, cost, seed, rank_uplift_by)
    sizes = candidates.agg(F.count(F.lit(1)).alias("_n"))
    spark = candidates.sparkSession
    budget_rows = spark.createDataFrame([(b, k) for b, k in ks.items()], "budget_usd double, _k long")
    wanted = with_scalars(budget_rows, sizes).select("budget_usd", F.least("_k", "_n").alias("_take"))
    ranked = global_rank(orders.select("strategy", "selection_rank", "user_id", "expected_uplift", "ltv_12m"),
                         [F.col("strategy"), F.col("selection_rank")], "_g",
                         running={"_cum_u": F.col("expected_uplift"),
                                  "_cum_rev": F.col("expected_uplift") * F.col("ltv_12m")})
    starts = ranked.groupBy("strategy").agg(F.min("_g").alias("_g0"))
    base = ranked.join(F.broadcast(starts), "strategy")
    # Prefix totals at a rank are running totals minus those before the strategy's first row.
    first = base.where(F.col("_g") == F.col("_g0")).select(
        "strategy", (F.col("_cum_u") - F.col("expected_uplift")).alias("_u0"),
        (F.col("_cum_rev") - F.col("expected_uplift") * F.col("ltv_12m")).alias("_rev0"))
    at = base.join(F.broadcast(wanted), F.col("selection_rank") == F.col("_take")).join(F.broadcast(first), "strategy")
    out = at.select("budget_usd", "strategy", *_roi(F.col("_take"), F.col("_cum_u") - F.col("_u0"),
                                                     F.col("_cum_rev") - F.col("_rev0"), cost))
    return out.orderBy("budget_usd", F.col("net_roi_usd").desc(), "strategy")


def break_even_depth(candidates: DataFrame, costs: Sequence[float] = (1, 5, 15)) -> DataFrame:
    """How deep to target at each cost per user: where net return peaks and where it is used up.

    Targeting a user returns their positive uplift times their value.  Each
    policy orders all candidates by one score, highest first, ties by
    ``user_id``; a depth of 0 targets nobody and nets 0.
    """
    worth = F.greatest(F.coalesce("best_uplift", F.lit(0.0)), F.lit(0.0)) * F.coalesce("ltv_12m", F.lit(0.0))
    scores = {"by_risk": F.col("risk_score"), "by_uplift": F.col("best_uplift"), "by_value": worth}
    orders = None
    for policy, score in scores.items():
        rows = candidates.select("user_id", score.alias("score"), worth.alias("worth"))
        ranked = global_rank(rows, [F.desc_nulls_last("score"), F.col("user_id")], "depth", {"returned": F.col("worth")})
        rows = ranked.select(F.lit(policy).alias("policy"), "depth", "score", "returned")
        orders = rows if orders is None else orders.unionByName(rows)
    cost, net = F.explode(F.array(*[F.lit(float(c)) for c in costs])).alias("cost_usd"), F.col("returned") - F.col("cost_usd") * F.col("depth")
    found = orders.select("*", cost).withColumn("net", net).groupBy("cost_usd", "policy").agg(
        F.max(F.struct("net", (-F.col("depth")).alias("shallow"), "score")).alias("best"),
        F.max(F.when(F.col("net") >= 0, F.col("depth"))).alias("even"))
    totals = candidates.agg(F.count(F.lit(1)).alias("n_candidates"), F.coalesce(F.sum(worth), F.lit(0.0)).alias("total"))
    every = totals.select("*", cost).withColumn("policy", F.explode(F.array(*map(F.lit, scores))))
    pays = F.coalesce(F.col("best.net") > 0, F.lit(False))
    return every.join(found, ["cost_usd", "policy"], "left").select(
        "cost_usd", "policy", "n_candidates", F.when(pays, -F.col("best.shallow")).otherwise(0).alias("best_depth"),
        F.when(pays, F.col("best.net")).otherwise(0.0).alias("best_net_usd"), F.when(pays, F.col("best.score")).alias("threshold_score"),
        F.coalesce("even", F.lit(0)).cast("bigint").alias("break_even_depth"),
        (F.col("total") - F.col("cost_usd") * F.col("n_candidates")).alias("full_net_usd"))


def blanket_vs_targeted(experiment: DataFrame, candidates: DataFrame, flat_ltv: float = 120.0, cost: float = 15.0,
                        persuadable_above: float = 0.02) -> DataFrame:
    """Treat everyone at the average effect, or only Persuadables at their mean uplift."""
    ate = average_treatment_effect(experiment).select(
        F.lit("blanket").alias("approach"), (F.col("n_treated") + F.col("n_control")).alias("users"),
        F.col("ate").alias("uplift"))
    per = candidates.where(F.col("best_uplift") > persuadable_above).agg(
        F.count(F.lit(1)).alias("users"), F.avg("best_uplift").alias("uplift"))
    per = per.select(F.lit("targeted").alias("approach"), "users",
                     F.when(F.col("users") > 0, F.col("uplift")).otherwise(F.lit(0.0)).alias("uplift"))
    both = ate.unionByName(per)
    prevented = F.floor(F.col("users") * F.col("uplift")).cast("bigint")
    return both.select("approach", F.col("users").cast("bigint").alias("users"), F.col("uplift").cast("double"),
                       prevented.alias("churns_prevented"),
                       (prevented * F.lit(flat_ltv)).cast("double").alias("revenue_usd"),
                       (F.col("users") * F.lit(cost)).cast("double").alias("cost_usd"),
                       (prevented * F.lit(flat_ltv) - F.col("users") * F.lit(cost)).cast("double").alias("net_usd"))
