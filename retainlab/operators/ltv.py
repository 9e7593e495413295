"""Discounted lifetime value from survival probabilities and price.

Monthly survival uses 30-day months: months 1 and 2 are the modelled
probabilities at 30 and 60 days; later months extend the 45-to-60-day decay
geometrically.  Everything is a higher-order array expression per row, so it
stays in whole-stage codegen with no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import clip
from retainlab.operators.ranking import exact_quantiles, global_rank, with_scalars

LTV_TIERS = ["Very Low", "Low", "Medium", "High", "Very High"]
DEFAULT_HORIZONS = (6, 12, 24)
FLOOR = 1e-6


def monthly_survival(m: Column, s30: Column, s45: Column, s60: Column) -> Column:
    """Survival through month ``m`` (1-based) from the 30, 45 and 60-day points, in [0, 1]."""
    decay = F.pow(F.greatest(s60, F.lit(FLOOR)) / F.greatest(s45, F.lit(FLOOR)), F.lit(1.0 / 15.0))
    later = s60 * F.pow(decay, (m * 30 - 60).cast("double"))
    return clip(F.when(m == 1, s30).when(m == 2, s60).otherwise(later), 0.0, 1.0)


def _discounted_sum(h: int, price: Column, s30: Column, s45: Column, s60: Column, rate: float) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(h)), F.lit(0.0),
                       lambda acc, m: acc + monthly_survival(m, s30, s45, s60) * price
                       * F.pow(F.lit(1.0 + rate), -m.cast("double") / 12.0))


def estimate_ltv(survival: DataFrame, prices: DataFrame, discount_rate_annual: float = 0.10,
                 horizons_months: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Lifetime value per user over each horizon, plus expected active months.

    ``survival`` needs ``user_id, survival_30d, survival_45d, survival_60d``
    and may carry ``risk_score`` and ``risk_tier`` (NULL / ``Unknown`` when
    absent).  ``prices`` holds ``user_id, monthly_price``; a missing price is 0.
    The 12-month value is always computed because tiers are cut on it.
    """
    hs = sorted(set(int(h) for h in horizons_months) | {12})
    rows = survival.join(prices.select("user_id", "monthly_price"), "user_id", "left")
    price = F.coalesce(F.col("monthly_price"), F.lit(0.0))
    s30, s45, s60 = F.col("survival_30d"), F.col("survival_45d"), F.col("survival_60d")
    cols = [F.col("user_id")]
    cols += [_discounted_sum(h, price, s30, s45, s60, discount_rate_annual).alias(f"ltv_{h}m") for h in hs]
    cols.append(F.aggregate(F.sequence(F.lit(1), F.lit(12)), F.lit(0.0),
                            lambda acc, m: acc + monthly_survival(m, s30, s45, s60)).alias("expected_active_months_12m"))
    cols.append(price.alias("monthly_price"))
    cols.append((F.col("risk_score") if "risk_score" in survival.columns else F.lit(None).cast("double")).alias("risk_score"))
    cols.append((F.col("risk_tier") if "risk_tier" in survival.columns else F.lit("Unknown")).alias("risk_tier"))
    return rows.select(*cols)


def ltv_tiers(ltv: DataFrame, value: str = "ltv_12m", tier_col: str = "ltv_tier_12m",
              rank_col: str = "ltv_rank") -> DataFrame:
    """Five value tiers from the unique ascending rank of ``value`` (ties by user_id).

    Ranks are cut into quintiles with interpolated, right-closed edges, so
    seven rows get tiers 1, 1, 2, 3, 4, 5, 5 and a single row is the lowest
    tier.  Equal values can fall in different tiers.
    """
    ranked = global_rank(ltv, [F.col(value), F.col("user_id")], rank_col)
    n = ltv.agg(F.count(F.lit(1)).alias("_n"))
    r, nn = F.col(rank_col), F.col("_n")
    # ceil(5 (rank - 1) / (n - 1)) in integer arithmetic, at least 1.
    tier = F.when(nn <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(((r - 1) * 5 + nn - 2) / (nn - 1))))
    labels = F.array(*[F.lit(t) for t in LTV_TIERS])
    return with_scalars(ranked, n).select(*ltv.columns, r.alias(rank_col),
                                          F.element_at(labels, tier.cast("int")).alias(tier_col))


def ltv_summary(ltv: DataFrame, columns: Sequence[str] = ("ltv_6m", "ltv_12m", "ltv_24m", "expected_active_months_12m"),
                tier_col: str = "ltv_tier_12m", value: str = "ltv_12m") -> DataFrame:
    """Descriptive statistics per value column and mean value per tier, to two places."""
    stats = ltv.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v"))
                                          for c in columns]))).groupBy("name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    med = exact_quantiles(ltv, list(columns), [0.5], ["median"]).withColumnRenamed("feature", "name")
    col_rows = stats.join(med, "name", "left").select(
        F.lit("column").alias("stat_group"), "name", "count", *[F.round(c, 2).alias(c) for c in
                                                                 ("mean", "std", "min", "median", "max")])
    tier_rows = ltv.groupBy(F.col(tier_col).alias("name")).agg(F.count(F.lit(1)).alias("count"),
                                                                F.round(F.avg(value), 2).alias("mean"))
    tier_rows = tier_rows.select(F.lit("tier").alias("stat_group"), "name", "count", "mean",
                                 *[F.lit(None).cast("double").alias(c) for c in ("std", "min", "median", "max")])
    return col_rows.unionByName(tier_rows)
