"""Point-in-time churn features.

Every feature looks back from a snapshot date ``S``; ``ago`` is the number of
days from a fact's date to ``S``, and facts after ``S`` never count.

Plan shape: the activity table is scanned once with the lookback range pushed
into the Parquet reader, rolled up to one row per user and day (a partial
aggregate, so a user with thousands of uploads per day is reduced inside each
task), then reduced to one row per user with conditional sums.  Billing and
ticket facts get one aggregate each.  Only then are the per-user aggregates
left-joined to the cohort, so users without facts keep a row and every join
input is at most one row per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date, clip, count_where, days_before, label, ratio, sum_where
from retainlab.operators.cohort import DEFAULT_SNAPSHOT, eligible_users

# Trailing activity windows in days; the w-day window holds ago 0..w, except
# the longest, which holds ago 0..59.
WINDOWS = (3, 7, 14, 30, 60)
LOOKBACK_DAYS = 60
RECENCY_DEFAULT = 999
SATISFACTION_DEFAULT = 3.0

ENGAGEMENT_WINDOW_COLUMNS = [f"{m}_{w}d" for w in WINDOWS
                             for m in ("active_days", "total_sessions", "total_duration")]
ENGAGEMENT_AVERAGE_COLUMNS = ["avg_session_duration_30d", "avg_sessions_per_day_30d",
                              "avg_content_items_30d", "avg_categories_30d",
                              "avg_features_used_30d", "avg_searches_30d",
                              "total_shares_30d", "total_pages_30d"]
TREND_COLUMNS = ["days_since_last_activity", "engagement_trend_ratio", "duration_trend_ratio"]
TEMPORAL_COLUMNS = ["weekend_ratio", "engagement_cv"]
BILLING_COLUMNS = ["n_renewals", "n_total_periods", "n_payment_failures", "n_plan_changes",
                   "total_revenue", "has_payment_failure", "payment_failure_rate"]
SUPPORT_COLUMNS = ["total_tickets", "avg_satisfaction", "avg_resolution_hours", "tickets_last_30d",
                   "tickets_last_7d", "n_cancel_requests", "n_billing_tickets",
                   "has_cancel_request", "has_billing_issue"]
DERIVED_COLUMNS = ["sessions_per_dollar", "ticket_rate_monthly", "activity_acceleration",
                   "tenure_x_engagement", "support_escalation"]


def _window_upper(w: int) -> int:
    return LOOKBACK_DAYS - 1 if w == LOOKBACK_DAYS else w


def activity_days(activity: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Activity inside the lookback, rolled up to one row per user and day.

    Sums keep every input row, repeated uploads included; ``n_rows`` counts
    them so per-row means can be formed later.
    """
    s = as_date(snapshot)
    rows = activity.where((F.col("activity_date") <= s) &
                          (F.col("activity_date") > F.date_sub(s, lookback_days)))
    return rows.groupBy("user_id", "activity_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_sessions").alias("sessions"),
        F.sum("total_duration_min").alias("minutes"),
        F.sum("n_content_items").alias("content_items"),
        F.sum("n_distinct_categories").alias("categories"),
        F.sum("n_features_used").alias("features_used"),
        F.sum("n_searches").alias("searches"),
        F.count("n_searches").alias("searches_rows"),
        F.sum("n_shares").alias("shares"),
        F.sum("pages_viewed").alias("pages"),
    ).withColumn("ago", days_before(snapshot, "activity_date"))


def activity_features(activity: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """All activity-based features per user that has activity in the lookback.

    One pass over the user-day rollup produces the window counts, the 31-day
    averages, recency, trends, weekend share and day-to-day variation.
    Users without activity are absent; :func:`fill_activity_defaults` gives
    them their values after the cohort join.
    """
    days = activity_days(activity, snapshot)
    ago = F.col("ago")
    aggs = []
    for w in WINDOWS:
        inside = ago <= _window_upper(w)
        aggs += [count_where(inside).alias(f"active_days_{w}d"),
                 sum_where(inside, F.col("sessions")).alias(f"total_sessions_{w}d"),
                 sum_where(inside, F.col("minutes")).alias(f"total_duration_{w}d")]
    in30 = ago <= 30
    recent, older = ago <= 7, (ago >= 8) & (ago <= 30)
    in29 = ago <= 29
    weekend = F.weekday("activity_date") >= 5
    aggs += [
        sum_where(in30, F.col("n_rows")).alias("_rows30"),
        sum_where(in30, F.col("minutes")).alias("_minutes30"),
        sum_where(in30, F.col("content_items")).alias("_content30"),
        sum_where(in30, F.col("categories")).alias("_categories30"),
        sum_where(in30, F.col("features_used")).alias("_features30"),
        sum_where(in30, F.col("searches")).alias("_searches30"),
        sum_where(in30, F.col("searches_rows")).alias("_search_rows30"),
        sum_where(in30, F.col("shares")).alias("total_shares_30d"),
        sum_where(in30, F.col("pages")).alias("total_pages_30d"),
        F.min("ago").alias("_recency"),
        sum_where(recent, F.col("sessions")).alias("_s_recent"),
        sum_where(older, F.col("sessions")).alias("_s_older"),
        sum_where(recent, F.col("minutes")).alias("_m_recent"),
        sum_where(recent, F.col("n_rows")).alias("_r_recent"),
        sum_where(older, F.col("minutes")).alias("_m_older"),
        sum_where(older, F.col("n_rows")).alias("_r_older"),
        sum_where(in29 & weekend, F.col("sessions")).alias("_s_weekend"),
        sum_where(in29, F.col("sessions")).alias("_s29"),
        F.stddev_samp(F.when(in29, F.col("sessions"))).alias("_day_sd"),
        F.avg(F.when(in29, F.col("sessions"))).alias("_day_mean"),
    ]
    per_user = days.groupBy("user_id").agg(*aggs)

    rows30 = F.col("_rows30")
    s_old_norm = F.col("_s_older") / F.lit(23.0 / 7.0)
    mean_recent = ratio(F.col("_m_recent"), F.col("_r_recent"), 0.0)
    mean_older = F.try_divide(F.col("_m_older").cast("double"), F.col("_r_older").cast("double"))
    derived = {
        "avg_session_duration_30d": ratio(F.col("_minutes30"), rows30),
        "avg_sessions_per_day_30d": ratio(F.col("total_sessions_30d"), rows30),
        "avg_content_items_30d": ratio(F.col("_content30"), rows30),
        "avg_categories_30d": ratio(F.col("_categories30"), rows30),
        "avg_features_used_30d": ratio(F.col("_features30"), rows30),
        "avg_searches_30d": ratio(F.col("_searches30"), F.col("_search_rows30")),
        "days_since_last_activity": F.col("_recency").cast("int"),
        "engagement_trend_ratio": F.when(F.col("_s_older") > 0,
                                         clip(F.col("_s_recent") / s_old_norm, 0.0, 5.0))
        .when(F.col("_s_recent") > 0, F.lit(2.0)).otherwise(F.lit(0.0)),
        "duration_trend_ratio": F.when(rows30 == 0, F.lit(0.0))
        .when(mean_older.isNull() | (mean_older == 0), F.lit(1.0))
        .otherwise(clip(mean_recent / mean_older, 0.0, 5.0)),
        "weekend_ratio": ratio(F.col("_s_weekend"), F.col("_s29")),
        "engagement_cv": F.coalesce(F.try_divide(F.col("_day_sd"), F.col("_day_mean")), F.lit(0.0)),
    }
    keep = ["user_id"] + ENGAGEMENT_WINDOW_COLUMNS + ["total_shares_30d", "total_pages_30d"]
    return per_user.select(*keep, *[v.alias(k) for k, v in derived.items()])


def fill_activity_defaults(df: DataFrame) -> DataFrame:
    """Values for users without activity: recency 999, everything else 0."""
    fills = {c: 0 for c in ENGAGEMENT_WINDOW_COLUMNS + ["total_shares_30d", "total_pages_30d"]}
    fills.update({c: 0.0 for c in ENGAGEMENT_AVERAGE_COLUMNS[:6] + TREND_COLUMNS[1:] + TEMPORAL_COLUMNS})
    fills["days_since_last_activity"] = RECENCY_DEFAULT
    present = {k: v for k, v in fills.items() if k in df.columns}
    return df.fillna(present)


def billing_aggregates(subscriptions: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                       closed_periods_only: bool = False) -> DataFrame:
    """Billing history per user from periods started by the snapshot.

    ``closed_periods_only`` keeps only periods that ended by the snapshot, so
    ``renewed`` cannot reveal a churn that happens after it.
    """
    s = as_date(snapshot)
    rows = subscriptions.where(F.col("period_start") <= s)
    if closed_periods_only:
        rows = rows.where(F.col("period_end") <= s)
    agg = rows.groupBy("user_id").agg(
        F.coalesce(F.sum("renewed"), F.lit(0)).cast("bigint").alias("n_renewals"),
        F.count("renewed").alias("n_total_periods"),
        F.coalesce(F.sum("payment_failed"), F.lit(0)).cast("bigint").alias("n_payment_failures"),
        (F.size(F.collect_set(label("plan"))) - 1).cast("bigint").alias("n_plan_changes"),
        F.coalesce(F.sum("monthly_price"), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("_n_rows"),
    )
    return agg.select(
        "user_id", "n_renewals", "n_total_periods", "n_payment_failures",
        F.greatest(F.col("n_plan_changes"), F.lit(0)).cast("bigint").alias("n_plan_changes"),
        "total_revenue",
        (F.col("n_payment_failures") > 0).cast("int").alias("has_payment_failure"),
        ratio(F.col("n_payment_failures"), F.col("_n_rows")).alias("payment_failure_rate"),
    )


def support_aggregates(tickets: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Ticket history per user up to the snapshot."""
    s = as_date(snapshot)
    ago = days_before(snapshot, "created_date")
    category = label("category")
    agg = tickets.where(F.col("created_date") <= s).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.avg("satisfaction_score").alias("_sat"),
        F.avg("resolution_hours").alias("_res"),
        count_where(ago <= 30).alias("tickets_last_30d"),
        count_where(ago <= 7).alias("tickets_last_7d"),
        count_where(category == "cancellation_request").alias("n_cancel_requests"),
        count_where(category == "billing").alias("n_billing_tickets"),
    )
    return agg.select(
        "user_id", "total_tickets",
        F.when(F.col("_sat").isNull() | (F.col("_sat") == 0), F.lit(SATISFACTION_DEFAULT))
        .otherwise(F.col("_sat")).alias("avg_satisfaction"),
        F.coalesce(F.col("_res"), F.lit(0.0)).alias("avg_resolution_hours"),
        "tickets_last_30d", "tickets_last_7d", "n_cancel_requests", "n_billing_tickets",
        (F.col("n_cancel_requests") > 0).cast("int").alias("has_cancel_request"),
        (F.col("n_billing_tickets") > 0).cast("int").alias("has_billing_issue"),
    )


def fill_support_defaults(df: DataFrame) -> DataFrame:
    fills = {c: 0 for c in SUPPORT_COLUMNS}
    fills["avg_satisfaction"] = SATISFACTION_DEFAULT
    fills["avg_resolution_hours"] = 0.0
    return df.fillna({k: v for k, v in fills.items() if k in df.columns})


def fill_billing_defaults(df: DataFrame) -> DataFrame:
    fills = {c: 0 for c in BILLING_COLUMNS}
    fills["total_revenue"] = 0.0
    fills["payment_failure_rate"] = 0.0
    return df.fillna({k: v for k, v in fills.items() if k in df.columns})


def derived_expressions() -> dict[str, F.Column]:
    """The five combined features, over columns already on the row.

    Needs ``monthly_price``, ``tenure_at_snapshot``, ``total_sessions_30d``,
    ``total_sessions_7d``, ``total_tickets`` and ``tickets_last_7d``, with
    missing counts already filled with 0.
    """
    price = F.coalesce(F.col("monthly_price"), F.lit(0.0))
    s30 = F.col("total_sessions_30d").cast("double")
    s7 = F.col("total_sessions_7d").cast("double")
    tenure = F.col("tenure_at_snapshot").cast("double")
    tickets = F.col("total_tickets").cast("double")
    return {
        "sessions_per_dollar": F.when(price == 0, s30).otherwise(s30 / price),
        "ticket_rate_monthly": tickets / F.greatest(tenure / 30.0, F.lit(1.0)),
        "activity_acceleration": F.when(s30 > 0, clip((s7 * 30.0 / 7.0) / s30, 0.0, 5.0)).otherwise(F.lit(0.0)),
        "tenure_x_engagement": F.log1p(tenure) * F.log1p(s30),
        "support_escalation": ratio(F.col("tickets_last_7d"), F.col("total_tickets")),
    }


def engagement_windows(cohort_users: DataFrame, activity: DataFrame,
                       snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Active days, sessions and minutes per cohort user in each trailing window."""
    feats = activity_features(activity, snapshot).select("user_id", *ENGAGEMENT_WINDOW_COLUMNS)
    out = cohort_users.select("user_id").join(feats, "user_id", "left")
    return fill_activity_defaults(out)


def engagement_averages(cohort_users: DataFrame, activity: DataFrame,
                        snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Per-row means and sums of the activity counters over ago 0..30."""
    feats = activity_features(activity, snapshot).select("user_id", *ENGAGEMENT_AVERAGE_COLUMNS)
    out = cohort_users.select("user_id").join(feats, "user_id", "left")
    return fill_activity_defaults(out)


def activity_trends(cohort_users: DataFrame, activity: DataFrame,
                    snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Recency and the recent-versus-older trends of sessions and minutes."""
    feats = activity_features(activity, snapshot).select("user_id", *TREND_COLUMNS)
    out = cohort_users.select("user_id").join(feats, "user_id", "left")
    return fill_activity_defaults(out)


def temporal_features(cohort_users: DataFrame, activity: DataFrame,
                      snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Weekend share of sessions and variation of daily sessions over ago 0..29."""
    feats = activity_features(activity, snapshot).select("user_id", *TEMPORAL_COLUMNS)
    out = cohort_users.select("user_id").join(feats, "user_id", "left")
    return fill_activity_defaults(out)


def billing_features(cohort_users: DataFrame, subscriptions: DataFrame,
                     snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                     closed_periods_only: bool = False) -> DataFrame:
    """Billing features per cohort user; zeros without billing rows."""
    agg = billing_aggregates(subscriptions, snapshot, closed_periods_only)
    return fill_billing_defaults(cohort_users.select("user_id").join(agg, "user_id", "left"))


def support_features(cohort_users: DataFrame, tickets: DataFrame,
                     snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Support features per cohort user; zeros and satisfaction 3.0 without tickets."""
    agg = support_aggregates(tickets, snapshot)
    return fill_support_defaults(cohort_users.select("user_id").join(agg, "user_id", "left"))


def derived_features(labelled: DataFrame, activity: DataFrame, tickets: DataFrame,
                     snapshot: str | dt.date = DEFAULT_SNAPSHOT) -> DataFrame:
    """The five derived features per cohort user (``labelled`` is eligible_users output)."""
    act = activity_features(activity, snapshot).select("user_id", "total_sessions_30d", "total_sessions_7d")
    sup = support_aggregates(tickets, snapshot).select("user_id", "total_tickets", "tickets_last_7d")
    base = (labelled.select("user_id", "monthly_price", "tenure_at_snapshot")
            .join(act, "user_id", "left").join(sup, "user_id", "left")
            .fillna(0, ["total_sessions_30d", "total_sessions_7d", "total_tickets", "tickets_last_7d"]))
    return base.select("user_id", *[v.alias(k) for k, v in derived_expressions().items()])


def churn_features(current: DataFrame, activity: DataFrame, subscriptions: DataFrame,
                   tickets: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
                   window_days: int = 30, closed_periods_only: bool = False) -> DataFrame:
    """The point-in-time feature table: cohort, label, five feature groups, derived features.

    One row per cohort user.  Users without facts keep their row with the
    documented defaults (recency 999, satisfaction 3.0, everything else 0).
    """
    base = eligible_users(current, snapshot, window_days)
    act = activity_features(activity, snapshot)
    bill = billing_aggregates(subscriptions, snapshot, closed_periods_only)
    sup = support_aggregates(tickets, snapshot)
    joined = base.join(act, "user_id", "left").join(bill, "user_id", "left").join(sup, "user_id", "left")
    filled = fill_support_defaults(fill_billing_defaults(fill_activity_defaults(joined)))
    ordered = (base.columns + ENGAGEMENT_WINDOW_COLUMNS + ENGAGEMENT_AVERAGE_COLUMNS + TREND_COLUMNS
               + TEMPORAL_COLUMNS + BILLING_COLUMNS + SUPPORT_COLUMNS)
    return filled.select(*ordered).withColumns(derived_expressions())


def key_union(activity: DataFrame, tickets: DataFrame, snapshot: str | dt.date = DEFAULT_SNAPSHOT,
              days: int = 30) -> DataFrame:
    """Users with recent sessions or with tickets, both values attached (NULL when absent)."""
    s = as_date(snapshot)
    a = (activity.where((F.col("activity_date") >= F.date_sub(s, days)) & (F.col("activity_date") <= s))
         .groupBy("user_id").agg(F.sum("n_sessions").alias("sessions_30d")))
    b = tickets.where(F.col("created_date") <= s).groupBy("user_id").agg(F.count(F.lit(1)).alias("tickets"))
    return a.join(b, "user_id", "full").select("user_id", "sessions_30d", "tickets")
