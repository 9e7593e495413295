"""Snapshot cohorts, labels and censored outcomes.

A snapshot date ``S`` splits time: features look back from ``S`` and labels
look forward.  A subscriber belongs to the cohort at ``S`` when signed up by
``S`` and not yet churned on or before ``S``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date, days_before, to_date
from retainlab.operators.ranking import global_rank, hash_uniform, with_scalars

DEFAULT_SNAPSHOT = "2024-10-27"
UPLIFT_SNAPSHOT = "2024-06-24"
OBSERVATION_END = "2024-12-31"

# Plan codes of the churn features: free 0, basic 1, premium 2 (anything else 0).
PLAN_CODES = {"free": 0, "basic": 1, "premium": 2}
# Platform indicator columns, always all three.
PLATFORMS = ["android", "ios", "web"]

ATTRIBUTE_COLUMNS = ["user_id", "signup_date", "plan", "monthly_price", "platform",
                     "country", "age_bucket", "segment"]


def in_cohort(snapshot: str | dt.date) -> F.Column:
    s = as_date(snapshot)
    return (F.col("signup_date") <= s) & (F.col("churn_date").isNull() | (F.col("churn_date") > s))


def cohort(current: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Current users active at the snapshot (the filter only, all columns kept)."""
    return current.where(in_cohort(snapshot))


def eligible_users(current: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                   window_days: int = 30) -> DataFrame:
    """The labelled cohort at ``snapshot``.

    ``churned_target`` is 1 when the churn falls in ``(S, S + window]``;
    ``tenure_at_snapshot`` counts days since signup; ``plan_encoded`` and the
    platform indicators are the model-ready encodings of the two labels.
    """
    s = as_date(snapshot)
    plan_code = F.lit(0)
    for name, code in reversed(list(PLAN_CODES.items())):
        plan_code = F.when(F.col("plan") == name, F.lit(code)).otherwise(plan_code)
    cols = [F.col(c) for c in ATTRIBUTE_COLUMNS]
    cols += [
        days_before(snapshot, "signup_date").alias("tenure_at_snapshot"),
        F.when((F.col("churn_date") > s) & (F.col("churn_date") <= F.date_add(s, window_days)), 1)
        .otherwise(0).alias("churned_target"),
        plan_code.alias("plan_encoded"),
    ]
    cols += [F.coalesce((F.col("platform") == p).cast("int"), F.lit(0)).alias(f"platform_{p}")
             for p in PLATFORMS]
    return cohort(current, snapshot).select(*cols)


def survival_target(current: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                    end: str | dt.date = OBSERVATION_END, keep: Sequence[str] = ()) -> DataFrame:
    """Censored outcome per cohort user.

    ``duration = max(1, days from S to min(churn_date, E))`` with a missing
    churn read as ``E``; ``event`` is true when ``S < churn_date <= E``.
    """
    s, e = as_date(snapshot), as_date(end)
    stop = F.least(F.coalesce(F.col("churn_date"), e), e)
    return cohort(current, snapshot).select(
        "user_id", *keep,
        F.greatest(F.datediff(stop, s), F.lit(1)).alias("duration"),
        F.coalesce((F.col("churn_date") > s) & (F.col("churn_date") <= e), F.lit(False)).alias("event"),
    )


def observed_lifetime(current: DataFrame, end: str | dt.date = OBSERVATION_END) -> DataFrame:
    """Churn flag and tenure as seen at ``end``; later churn is hidden."""
    e = as_date(end)
    observed = F.when(F.col("churn_date") <= e, F.col("churn_date"))
    return current.select(
        "user_id",
        observed.alias("churn_date_observed"),
        observed.isNotNull().cast("int").alias("churned_observed"),
        F.greatest(F.datediff(F.coalesce(observed, e), F.col("signup_date")), F.lit(1)).alias("tenure_observed"),
    )


def billing_periods(current: DataFrame, end: str | dt.date = OBSERVATION_END,
                    paid_plans: Sequence[str] = ("basic", "premium")) -> DataFrame:
    """The 30-day billing calendar of each paid subscriber.

    ``max(1, tenure // 30)`` periods from signup; ``renewed`` is 0 only in the
    last period of a subscriber who churned by ``end``.
    """
    life = observed_lifetime(current, end)
    paid = current.where(F.col("plan").isin(list(paid_plans))).select(
        "user_id", "signup_date", "plan", "monthly_price").join(life, "user_id")
    n = F.greatest(F.floor(F.col("tenure_observed") / 30).cast("int"), F.lit(1))
    exploded = paid.select("*", F.explode(F.sequence(F.lit(0), n - 1)).alias("j"), n.alias("_n"))
    return exploded.select(
        "user_id",
        F.date_add("signup_date", F.col("j") * 30).alias("period_start"),
        F.date_add("signup_date", F.col("j") * 30 + 30).alias("period_end"),
        "plan", "monthly_price",
        F.when((F.col("churned_observed") == 1) & (F.col("j") == F.col("_n") - 1), 0).otherwise(1).alias("renewed"),
    )


def month_starts(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    d, stop = to_date(first).replace(day=1), to_date(last)
    out = []
    while d <= stop:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def snapshot_backfill(current: DataFrame, snapshots: Sequence[str | dt.date],
                      window_days: int = 30) -> DataFrame:
    """The labelled cohort at many snapshot dates in one pass.

    The snapshot list is a small literal table; users are expanded against it
    with a range condition, so each user row is read once for all snapshots.
    """
    spark = current.sparkSession
    snaps = spark.createDataFrame([(to_date(s),) for s in snapshots], "snapshot_date date")
    s = F.col("snapshot_date")
    joined = current.select("user_id", "signup_date", "churn_date").join(
        F.broadcast(snaps), (F.col("signup_date") <= s) & (F.col("churn_date").isNull() | (F.col("churn_date") > s)))
    return joined.select(
        "snapshot_date", "user_id",
        F.datediff(s, F.col("signup_date")).alias("tenure_at_snapshot"),
        F.when((F.col("churn_date") > s) & (F.col("churn_date") <= F.date_add(s, window_days)), 1)
        .otherwise(0).alias("churned_target"),
    )


def uplift_dataset(current: DataFrame, campaigns_first: DataFrame, ground_truth: DataFrame,
                   snapshot: str | dt.date = UPLIFT_SNAPSHOT) -> DataFrame:
    """Experiment users in the cohort at ``snapshot`` with treatment, outcome and truth."""
    coh = cohort(current, snapshot).select(
        "user_id", days_before(snapshot, "signup_date").alias("tenure_at_snapshot"))
    camp = campaigns_first.where(F.col("churned_within_30d").isNotNull()).select(
        "user_id", "treatment", F.col("churned_within_30d").alias("outcome"), "campaign_type", "campaign_date")
    truth = ground_truth.select("user_id", F.col("persuadability").alias("true_persuadability"))
    return (camp.join(coh, "user_id").join(truth, "user_id", "left")
            .select("user_id", "treatment", "outcome", "campaign_type", "campaign_date",
                    "true_persuadability", "tenure_at_snapshot"))


# Campaign types and their shares in a new experiment, in assignment order.
CAMPAIGN_TYPE_SHARES = [("email", 0.35), ("push_notification", 0.25), ("discount_offer", 0.25),
                        ("upgrade_offer", 0.15)]


def assign_experiment(current: DataFrame, day: str | dt.date = "2024-07-01", seed: int = 42,
                      share: float = 0.3, cap: int = 60_000, end: str | dt.date = OBSERVATION_END) -> DataFrame:
    """Draw an experiment cohort from users active on ``day`` and assign arms and campaign types.

    Eligible users signed up before ``day`` and end (churn or ``end``) after
    it.  Exactly ``min(floor(share * n), cap)`` of them are drawn uniformly
    without replacement; arms are 50/50 and campaign types follow
    :data:`CAMPAIGN_TYPE_SHARES`.  Every draw is a seeded hash of ``user_id``,
    so the same seed gives the same rows on any partitioning.
    """
    d, e = as_date(day), as_date(end)
    stop = F.coalesce(F.col("churn_date"), e)
    eligible = current.where((F.col("signup_date") < d) & (d < stop)).select("user_id")
    n = eligible.agg(F.count(F.lit(1)).alias("_n"))
    take = F.least(F.floor(F.col("_n") * F.lit(share)), F.lit(cap))
    ranked = global_rank(eligible.withColumn("_u", hash_uniform(seed, "user_id", salt="experiment")),
                         [F.col("_u"), F.col("user_id")], "_r")
    drawn = with_scalars(ranked, n).where(F.col("_r") <= take)
    arm = (hash_uniform(seed, "user_id", salt="arm") < 0.5).cast("int")
    u = hash_uniform(seed, "user_id", salt="campaign-type")
    ctype = None
    cum = 0.0
    for name, p in CAMPAIGN_TYPE_SHARES:
        cum += p
        ctype = (F.when(u < cum, name) if ctype is None else ctype.when(u < cum, name))
    ctype = ctype.otherwise(CAMPAIGN_TYPE_SHARES[-1][0])
    return drawn.select("user_id", arm.alias("treatment"), ctype.alias("campaign_type"))


def cohort_retention(current: DataFrame, subscriptions: DataFrame, end: str | dt.date = OBSERVATION_END,
                     days: int = 30) -> DataFrame:
    """The share of subscribers and of their revenue that remains, per signup month and month since signup.

    A user's month ``k`` is the ``days`` days from ``signup_date + k * days``
    on, and counts if it ends by ``end``.  Revenue compares the users of a month
    with what the same users were billed in their month 0.  Users are counted
    per signup month, observed months and active months first, so only these
    few counts are spread over the months.
    """
    months = lambda day: F.datediff(day, F.col("signup_date")) / days
    users = current.select("user_id", "signup_date", F.trunc("signup_date", "month").alias("signup_month"),
                           F.ceil(months(F.col("churn_date"))).alias("active"),
                           (F.floor(months(as_date(end))) - 1).alias("last")).where(F.col("last") >= 0)
    month = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month_number")
    stays = F.col("active").isNull() | (F.col("active") > F.col("month_number"))
    heads = (users.groupBy("signup_month", "last", "active").agg(F.count(F.lit(1)).alias("n")).select("*", month)
             .groupBy("signup_month", "month_number")
             .agg(F.sum("n").alias("n_observed"), F.coalesce(F.sum(F.when(stays, F.col("n"))), F.lit(0)).alias("n_active")))

    bills = subscriptions.groupBy("user_id", "period_start").agg(F.max("monthly_price").alias("price"))
    paid = (bills.join(users.select("user_id", "signup_date", "signup_month", "last"), "user_id")
            .withColumn("k", F.floor(months(F.col("period_start")))).where("k between 0 and last")
            .groupBy("signup_month", "last", "k").agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("usd")))
    first = paid.where("k = 0").select("signup_month", month, F.lit(0.0).alias("usd"), F.col("usd").alias("first_usd"))
    money = (paid.select("signup_month", F.col("k").alias("month_number"), "usd", F.lit(0.0).alias("first_usd")).unionByName(first)
             .groupBy("signup_month", "month_number").agg(F.sum("usd").alias("billed_usd"), F.sum("first_usd").alias("first_usd")))
    table = heads.join(money, ["signup_month", "month_number"], "left").fillna(0.0, ["billed_usd", "first_usd"])
    return table.select("signup_month", F.col("month_number").cast("int").alias("month_number"), "n_observed", "n_active",
                        (F.col("n_active") / F.col("n_observed")).alias("retention"), "billed_usd",
                        F.try_divide("billed_usd", "first_usd").alias("revenue_retention"))
