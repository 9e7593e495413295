"""Evaluating churn-risk scores against censored churn times."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.operators.ranking import exact_quantiles, quantile_bins, with_quantiles, with_scalars
from retainlab.session import checkpoint_dir, ship_library

RISK_TIERS = ["Low", "Moderate", "Elevated", "High", "Critical"]
CURVE_DAYS = [1, 3, 7, 14, 21, 30, 45, 60, 65]


def concordance_index(rows: DataFrame, risk: str = "risk_score", duration: str = "duration",
                      event: str = "event", partitions: int | None = None) -> DataFrame:
    """Harrell's C: one row with n, comparable_pairs and c_index.

    An event row pairs with every row of longer duration and with censored
    rows of equal duration; it is concordant when its risk is higher, and a
    tied risk counts one half.

    No pair is ever formed.  Rows are counted per risk and outlast key (twice the
    duration, plus one if censored: an event pairs with all larger keys) and cut
    into ranges of risk.  Pairs within a range are counted there.  For the others
    only the range matters, so the counts per range and key are cut into ranges
    of the key and counted likewise; what is left are pairs that differ in both
    ranges, and a small table of range totals gives those.
    """
    spark = rows.sparkSession
    keys = (2 * F.col(duration).cast("long") + F.when(F.col(event).cast("boolean"), 0).otherwise(1)).alias("k")
    base = rows.select(F.col(risk).cast("double").alias("x"), keys).where("x is not null and k is not null")
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ship_library(spark)

    def ranges(table: DataFrame, by: str, name: str) -> DataFrame:
        return table.repartitionByRange(n_parts, by).checkpoint(eager=True).withColumn(name, F.spark_partition_id())

    by_risk = ranges(base.groupBy("x", "k").agg(F.count(F.lit(1)).cast("double").alias("w")), "x", "p")
    by_key = ranges(by_risk.groupBy(F.col("p").cast("double").alias("x"), "k").agg(F.sum("w").alias("w")), "k", "q")
    within = by_risk.select("x", "k", "w").mapInPandas(_count_pairs, "below double, tied double, total double").agg(
        F.sum(F.col("below") + F.col("tied") / 2)).first()[0] or 0.0
    across = by_key.select("x", "k", "w").mapInPandas(_count_pairs, "below double, tied double, total double").agg(
        F.sum("below"), F.sum("total")).first()
    all_w, event_w = np.zeros((n_parts, n_parts)), np.zeros((n_parts, n_parts))
    for p, q, w, e in by_key.groupBy("x", "q").agg(F.sum("w"), F.sum(F.when(F.col("k") % 2 == 0, F.col("w")).otherwise(0.0))).collect():
        all_w[int(p), q], event_w[int(p), q] = w, e
    longer = np.cumsum(all_w[:, ::-1], axis=1)[:, ::-1] - all_w
    concordant = within + (across[0] or 0.0) + float((event_w * (np.cumsum(longer, axis=0) - longer)).sum())
    comparable = (across[1] or 0.0) + float((event_w.sum(axis=0) * longer.sum(axis=0)).sum())
    return rows.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.lit(int(comparable)).cast("bigint").alias("comparable_pairs"),
        F.lit(concordant / comparable if comparable else None).cast("double").alias("c_index"))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of an event and a row with a larger key in one partition: of lower x, of equal x, and in all."""
    frames = [b for b in batches if len(b)]
    if frames:
        rows = pd.concat(frames).sort_values(["x", "k"])
        x, k, w = (rows[c].to_numpy() for c in ("x", "k", "w"))
        event = np.where(k % 2 == 0, w, 0.0)
        group = np.cumsum(np.r_[True, x[1:] != x[:-1]])
        yield pd.DataFrame({"below": [_inversions(k, w, event)], "tied": [_larger_after(group, k, w, event)],
                            "total": [_larger_after(np.zeros(len(k)), np.sort(k), w[np.argsort(k)], event[np.argsort(k)])]})


def _larger_after(group: np.ndarray, k: np.ndarray, w: np.ndarray, event: np.ndarray) -> float:
    """Weight of pairs (event, row of a larger key) inside each group; rows are sorted by group and key."""
    upto = np.r_[0.0, np.cumsum(w)]
    group_end = np.searchsorted(group, group, side="right")
    run = np.cumsum(np.r_[True, (k[1:] != k[:-1]) | (group[1:] != group[:-1])])
    return float((event * (upto[group_end] - upto[np.searchsorted(run, run, side="right")])).sum())


def _inversions(k: np.ndarray, w: np.ndarray, event: np.ndarray) -> float:
    """Weight of pairs (event, earlier row of a larger key), found at the highest bit in which the keys' ranks differ."""
    code, total = np.unique(k, return_inverse=True)[1], 0.0
    for bit in reversed(range(int(code.max()).bit_length())):
        high, one = code >> (bit + 1), (code >> bit) & 1
        earlier = np.r_[0.0, np.cumsum(w * one)]
        total += float((event * (1 - one) * (earlier[:-1] - earlier[np.searchsorted(high, high)])).sum())
        order = np.argsort(code >> bit, kind="stable")
        code, w, event = code[order], w[order], event[order]
    return total


def tier_edges(scored: DataFrame, risk: str = "risk_score") -> DataFrame:
    """One row with the interpolated 20th, 40th, 60th and 80th percentiles of risk."""
    q = exact_quantiles(scored, [risk], [0.2, 0.4, 0.6, 0.8], ["p20", "p40", "p60", "p80"])
    return q.drop("feature")


def tier_of(risk: F.Column) -> F.Column:
    """Tier from a risk value and the edge columns p20..p80 on the same row."""
    return (F.when(risk <= F.col("p20"), "Low").when(risk <= F.col("p40"), "Moderate")
            .when(risk <= F.col("p60"), "Elevated").when(risk <= F.col("p80"), "High")
            .otherwise("Critical"))


def risk_tiers(scored: DataFrame, risk: str = "risk_score", tier_col: str = "risk_tier",
               edges: DataFrame | None = None) -> DataFrame:
    """Add the risk tier by percentile edges of the scored rows; equal scores share a tier."""
    if edges is None:
        found = with_quantiles(scored, risk, [0.2, 0.4, 0.6, 0.8], "_edges")
        rows = found.withColumns({f"p{20 * (i + 1)}": F.col("_edges")[i] for i in range(4)})
    else:
        rows = with_scalars(scored, edges)
    return rows.select(*scored.columns, tier_of(F.col(risk)).alias(tier_col))


def approx_tier_edges(scored: DataFrame, risk: str = "risk_score", accuracy: int = 10000) -> DataFrame:
    """Approximate tier edges, one row per percentile, for very large scored tables.

    ``percentile_approx`` keeps a bounded sketch per task; with the default
    accuracy the rank error is at most n / 10000.
    """
    probs = [0.2, 0.4, 0.6, 0.8]
    q = scored.agg(F.percentile_approx(risk, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "edge")).select(
        ((F.col("i") + 1) * 20).cast("int").alias("percentile"), "edge")


def churn_by_risk_tier(rows: DataFrame, tier: str = "risk_tier", event: str = "event") -> DataFrame:
    """Users and observed event rate per tier present."""
    return rows.groupBy(tier).agg(F.count(F.lit(1)).alias("n_users"),
                                  F.avg(F.col(event).cast("double")).alias("event_rate"))


def calibration(scored: DataFrame, days: int = 30, n_bins: int = 10) -> DataFrame:
    """Predicted against observed churn per quantile bin of survival, those most likely to churn first.

    ``scored`` has ``survival_<days>d``, ``duration`` and ``event``.
    """
    survival = f"survival_{days}d"
    churned = (F.col("event").cast("boolean") & (F.col("duration") <= days)).cast("double")
    return quantile_bins(scored, survival, n_bins, "decile").groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_users"), (1 - F.avg(survival)).alias("predicted_churn"), F.avg(churned).alias("observed_churn"))


def brier_scores(scored: DataFrame, baseline: str, days: Sequence[int] = (7, 14, 30, 45, 60)) -> DataFrame:
    """How far each model's survival probabilities are from what happened: 0 is perfect, 0.25 is a coin toss.

    ``scored`` has ``model``, ``duration`` and ``survival_<d>d``, and no user censored before the last day.
    ``integrated_brier`` is the mean height of straight lines that join the days' scores; ``skill`` is the
    share by which it is lower than that of the model named ``baseline``, NULL if that is 0 or missing.
    """
    miss = lambda d: F.col(f"survival_{d}d") - (F.col("duration") > d).cast("double")
    table = scored.groupBy("model").agg(F.count("*").alias("n_test"), *[F.avg(miss(d) * miss(d)).alias(f"brier_{d}d") for d in days])
    area = sum((b - a) * (F.col(f"brier_{a}d") + F.col(f"brier_{b}d")) / 2 for a, b in zip(days, days[1:]))
    table = table.withColumn("integrated_brier", area / (days[-1] - days[0]))
    models = Window.partitionBy()  # one row per model
    reference = F.max(F.when(F.col("model") == baseline, F.col("integrated_brier"))).over(models)
    return table.withColumn("skill", 1 - F.try_divide("integrated_brier", reference))


def curves_by_outcome(scored: DataFrame, curve: str = "curve", days: Sequence[int] = CURVE_DAYS,
                      event: str = "actual_event") -> DataFrame:
    """Mean and population deviation of predicted survival per day and actual outcome.

    ``curve`` is an array of survival probabilities at ``days``.
    """
    exploded = scored.select(F.col(event).alias("actual_event"), F.posexplode(curve).alias("i", "s"))
    day = F.element_at(F.array(*[F.lit(int(x)) for x in days]), F.col("i") + 1)
    return exploded.groupBy(day.alias("day"), "actual_event").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("s").alias("mean_survival"),
        F.stddev_pop("s").alias("sd_survival"))
