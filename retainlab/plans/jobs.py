"""Ready-to-run retention jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables and
returns a lazy DataFrame.  Jobs that persist results take their output folder
from :func:`retainlab.session.output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions import standardize as Std
from retainlab.operators import cohort as C
from retainlab.operators import features as FE
from retainlab.operators import profiling as P
from retainlab.operators import quality as Q
from retainlab.operators import ranking as R
from retainlab.operators import uplift_eval as U
from retainlab.operators.current import campaign_per_user, current_users
from retainlab.session import output_dir
from retainlab.sources import ingest, sinks
from retainlab.sources.schemas import RAW_TABLES
from retainlab.sources.sinks import write_parquet
from retainlab.sources.tables import read_table, table_path


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_users(read_table(spark, data_dir, "users"))


def _cohort_ids(spark: SparkSession, data_dir: str, snapshot: str = C.DEFAULT_SNAPSHOT) -> DataFrame:
    return C.cohort(_current(spark, data_dir), snapshot).select("user_id")


def eligible_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cohort at 2024-10-27 with a 30-day churn window."""
    return C.eligible_users(_current(spark, data_dir))


def survival_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censored outcome (duration, event) per cohort user at 2024-10-27."""
    return C.survival_target(_current(spark, data_dir))


def observed_lifetime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn flag and tenure as observed at 2024-12-31."""
    return C.observed_lifetime(_current(spark, data_dir))


def billing_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30-day billing calendar of every paid subscriber."""
    return C.billing_periods(_current(spark, data_dir))


def engagement_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days, sessions and minutes in trailing windows before 2024-10-27."""
    return FE.engagement_windows(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "daily_activity"))


def engagement_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """31-day per-row activity averages and sums."""
    return FE.engagement_averages(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "daily_activity"))


def activity_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency and session / minute trends."""
    return FE.activity_trends(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "daily_activity"))


def temporal_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend share and day-to-day variation of sessions."""
    return FE.temporal_features(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "daily_activity"))


def billing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing history features per cohort user."""
    return FE.billing_features(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "subscriptions"))


def support_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support ticket features per cohort user."""
    return FE.support_features(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "support_tickets"))


def derived_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five derived churn features per cohort user."""
    return FE.derived_features(C.eligible_users(_current(spark, data_dir)),
                               read_table(spark, data_dir, "daily_activity"),
                               read_table(spark, data_dir, "support_tickets"))


def churn_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full point-in-time churn feature table at 2024-10-27."""
    return FE.churn_features(_current(spark, data_dir), read_table(spark, data_dir, "daily_activity"),
                             read_table(spark, data_dir, "subscriptions"),
                             read_table(spark, data_dir, "support_tickets"))


def key_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with recent sessions or tickets, both values attached."""
    return FE.key_union(read_table(spark, data_dir, "daily_activity"),
                        read_table(spark, data_dir, "support_tickets"))


# ---------------------------------------------------------------- data quality

def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in RAW_TABLES}


def _raw_schemas_only(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raw tables with the schema found in the files (not the declared one), for column checks."""
    return {t: spark.read.parquet(table_path(data_dir, t)) for t in RAW_TABLES}


def check_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw table carries its declared columns."""
    return Q.check_columns(spark, _raw_schemas_only(spark, data_dir))


def check_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of users, activity and truth against the production bounds."""
    t = _raw(spark, data_dir)
    return Q.check_row_count(t["users"], t["daily_activity"], t["ground_truth"])


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id unique in users and in ground_truth."""
    t = _raw(spark, data_dir)
    return Q.check_unique({"users": t["users"], "ground_truth": t["ground_truth"]})


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required users columns hold no NULL."""
    return Q.check_not_null(read_table(spark, data_dir, "users"), "users",
                            ["user_id", "signup_date", "plan", "platform", "churned"])


def check_value_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns against their expected value sets."""
    return Q.check_value_set(_raw(spark, data_dir))


def check_row_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row rules on prices, counters, scores and probabilities."""
    return Q.check_row_rules(_raw(spark, data_dir))


def check_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup and activity dates within bounds."""
    t = _raw(spark, data_dir)
    return Q.check_date_range(t["users"], t["daily_activity"])


def check_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn, payment failure, treated and persuadable rates inside their bands."""
    return Q.check_rates(_raw(spark, data_dir))


def check_duplicate_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated user-day activity rows under one percent."""
    return Q.check_duplicate_rate(read_table(spark, data_dir, "daily_activity"))


def orphan_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-table user ids missing from users."""
    t = _raw(spark, data_dir)
    return Q.orphan_keys(t["users"], {k: t[k] for k in ("daily_activity", "campaigns", "support_tickets")})


def paid_without_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current free-plan users with billing periods."""
    t = _raw(spark, data_dir)
    return Q.paid_without_plan(t["users"], t["subscriptions"])


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default suite of quality checks, one row per check; totals per table are written beside it."""
    path = output_dir(spark, "quality_report", data_dir)
    write_parquet(Q.quality_report(spark, _raw(spark, data_dir), _raw_schemas_only(spark, data_dir)), path)
    report = spark.read.parquet(path)
    write_parquet(Q.quality_totals(report), output_dir(spark, "quality_totals", data_dir))
    return report


def data_quality_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks passed and failed per raw table and overall, to decide whether features may be built."""
    data_quality_report_job(spark, data_dir)
    return spark.read.parquet(output_dir(spark, "quality_totals", data_dir))


# ---------------------------------------------------------------- ingest and current-state tables

def raw_ingest_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and land the six raw tables; returns the row accounting per table."""
    return ingest.validate_raw_tables(spark, data_dir, output_dir(spark, "validated", data_dir))


def users_current_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the versioned users feed into the current users table."""
    root = output_dir(spark, "users_current", data_dir)
    table = ingest.upsert_current_users(spark, read_table(spark, data_dir, "users"), root)
    return table.withColumn("updated_at", F.col("updated_at").cast("timestamp"))


def activity_user_day_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge activity uploads into the user-day table, latest upload winning."""
    out = output_dir(spark, "activity_user_day", data_dir)
    merged = ingest.merge_user_days(spark, read_table(spark, data_dir, "daily_activity"), out)
    return merged.select(*USER_DAY_COLUMNS)


USER_DAY_COLUMNS = ["user_id", "activity_date", "n_sessions", "total_duration_min", "n_content_items",
                    "n_distinct_categories", "n_features_used", "n_searches", "n_shares", "pages_viewed",
                    "ingested_at", "n_uploads"]


def snapshot_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cohorts at every month start from 2024-02-01 to 2024-11-01, written by snapshot."""
    out = output_dir(spark, "snapshot_backfill", data_dir)
    snaps = C.month_starts("2024-02-01", "2024-11-01")
    rows = C.snapshot_backfill(_current(spark, data_dir), snaps).hint("rebalance", "snapshot_date")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(out))
    return spark.read.parquet(out).select("snapshot_date", "user_id", "tenure_at_snapshot", "churned_target")


def results_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled cohort as Parquet and CSV, read both back with its schema, compare."""
    return sinks.results_roundtrip(C.eligible_users(_current(spark, data_dir)), output_dir(spark, "roundtrip", data_dir))


# ---------------------------------------------------------------- profiles

def _labelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = C.eligible_users(_current(spark, data_dir))
    windows = FE.engagement_windows(labelled.select("user_id"), read_table(spark, data_dir, "daily_activity"))
    return labelled.select("user_id", "churned_target").join(windows, "user_id")


def feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the engagement window features over the cohort."""
    return P.feature_summary(_labelled_windows(spark, data_dir), FE.ENGAGEMENT_WINDOW_COLUMNS)


def approx_feature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each engagement window feature."""
    return P.approx_quantiles(_labelled_windows(spark, data_dir), FE.ENGAGEMENT_WINDOW_COLUMNS)


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, churners and churn rate of the labelled cohort."""
    return P.label_distribution(C.eligible_users(_current(spark, data_dir)))


def null_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of every raw table."""
    return P.null_audit(_raw(spark, data_dir))


def means_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement feature means of churned and retained users."""
    return P.means_by_label(_labelled_windows(spark, data_dir), FE.ENGAGEMENT_WINDOW_COLUMNS)


def churn_by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by segment, plan and platform."""
    return P.churn_by_dimension(_current(spark, data_dir))


def category_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and segment mix of current users."""
    cur = _current(spark, data_dir)
    return P.category_mix(cur, "plan", ["free", "basic", "premium"]).unionByName(
        P.category_mix(cur, "segment", ["power", "regular", "casual", "at_risk"]))


def density_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of 30-day sessions for churned and retained users."""
    return P.density_by_label(_labelled_windows(spark, data_dir), "total_sessions_30d")


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among engagement features and the churn label."""
    return P.correlation_matrix(_labelled_windows(spark, data_dir), FE.ENGAGEMENT_WINDOW_COLUMNS + ["churned_target"])


def dataset_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw table, churn share and mean sessions and minutes per active day."""
    raw = _raw(spark, data_dir)
    return P.dataset_overview(raw, current_users(raw["users"]), raw["daily_activity"])


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return P.approx_daily_active_users(read_table(spark, data_dir, "daily_activity"))


def average_treatment_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm sizes, churn rates and effect of the retention experiment."""
    exp = campaign_per_user(read_table(spark, data_dir, "campaigns"))
    return U.average_treatment_effect(exp.withColumnRenamed("churned_within_30d", "outcome"))


def uplift_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment users in the 2024-06-24 cohort with treatment, outcome and truth."""
    return C.uplift_dataset(_current(spark, data_dir), campaign_per_user(read_table(spark, data_dir, "campaigns")),
                            read_table(spark, data_dir, "ground_truth"))


def global_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique rank of cohort users by tenure (longest first, ties by user_id)."""
    labelled = C.eligible_users(_current(spark, data_dir)).select("user_id", "tenure_at_snapshot")
    return R.global_rank(labelled, [F.col("tenure_at_snapshot").desc(), F.col("user_id")], "rank")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 cohort users with the most sessions in the last 30 days."""
    windows = FE.engagement_windows(_cohort_ids(spark, data_dir), read_table(spark, data_dir, "daily_activity"))
    top = R.top_k(windows.select("user_id", "total_sessions_30d"), 100,
                  [F.col("total_sessions_30d").desc(), F.col("user_id")], "rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "user_id", "total_sessions_30d")


def sample_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(30000, rows) survival-target rows drawn reproducibly."""
    return R.sample_exact(C.survival_target(_current(spark, data_dir)), 30_000, "user_id", seed=42)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the uplift rows (30% by treatment) and survival rows (20% by event)."""
    cur = _current(spark, data_dir)
    up = C.uplift_dataset(cur, campaign_per_user(read_table(spark, data_dir, "campaigns")),
                          read_table(spark, data_dir, "ground_truth"))
    split_u = R.stratified_split(up.select("user_id", F.col("treatment").cast("int").alias("stratum")),
                                 "stratum", 0.3, seed=42)
    return split_u.select("user_id", "stratum", "is_test")


def survival_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the survival rows, a fifth held out inside each event stratum."""
    st = C.survival_target(_current(spark, data_dir)).select("user_id", F.col("event").cast("int").alias("stratum"))
    return R.stratified_split(st, "stratum", 0.2, seed=42).select("user_id", "stratum", "is_test")


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining subscribers and revenue per signup month and month since signup."""
    return C.cohort_retention(_current(spark, data_dir), read_table(spark, data_dir, "subscriptions"))


def assign_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the experiment cohort active on 2024-07-01 and assign arms and campaign types."""
    return C.assign_experiment(_current(spark, data_dir), "2024-07-01", seed=42)


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize tenure, price and plan code with statistics of the training split."""
    labelled = C.eligible_users(_current(spark, data_dir)).withColumn(
        "monthly_price", F.coalesce(F.col("monthly_price"), F.lit(0.0)))
    split = R.stratified_split(labelled, "churned_target", 0.2, seed=42).withColumn("train", ~F.col("is_test"))
    feats = ["tenure_at_snapshot", "monthly_price", "plan_encoded"]
    model = Std.fit_standardizer(split.where(F.col("train")), feats)
    return Std.apply_standardizer(split, model, feats, prefix="z_").select(
        "user_id", "train", *[f"z_{c}" for c in feats])
