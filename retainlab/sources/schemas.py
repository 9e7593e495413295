"""Declared schemas of the six raw retention tables.

Reading with a declared schema means a feed that drifts (a renamed column, a
string where a date was) fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("plan", T.StringType()),
    T.StructField("monthly_price", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_bucket", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("churn_date", T.DateType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("tenure_days", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DAILY_ACTIVITY = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("activity_date", T.DateType()),
    T.StructField("n_sessions", T.IntegerType()),
    T.StructField("total_duration_min", T.IntegerType()),
    T.StructField("n_content_items", T.IntegerType()),
    T.StructField("n_distinct_categories", T.IntegerType()),
    T.StructField("n_features_used", T.IntegerType()),
    T.StructField("n_searches", T.IntegerType()),
    T.StructField("n_shares", T.IntegerType()),
    T.StructField("pages_viewed", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("plan", T.StringType()),
    T.StructField("monthly_price", T.DoubleType()),
    T.StructField("payment_failed", T.IntegerType()),
    T.StructField("renewed", T.IntegerType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("campaign_date", T.DateType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("treatment", T.IntegerType()),
    T.StructField("converted", T.IntegerType()),
    T.StructField("churned_within_30d", T.IntegerType()),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("resolution_hours", T.DoubleType()),
    T.StructField("satisfaction_score", T.IntegerType()),
])

GROUND_TRUTH = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("persuadability", T.DoubleType()),
    T.StructField("true_segment", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "daily_activity": DAILY_ACTIVITY,
    "subscriptions": SUBSCRIPTIONS,
    "campaigns": CAMPAIGNS,
    "support_tickets": SUPPORT_TICKETS,
    "ground_truth": GROUND_TRUTH,
}

# Text label columns that raw feeds send in mixed case or padded with spaces.
LABEL_COLUMNS: dict[str, list[str]] = {
    "users": ["plan", "platform"],
    "daily_activity": [],
    "subscriptions": ["plan"],
    "campaigns": ["campaign_type"],
    "support_tickets": ["category", "priority"],
    "ground_truth": [],
}
