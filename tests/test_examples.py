"""Hand-worked examples for the features, labels, metrics, value and targeting operators.

All rows below are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retainlab.operators import campaign as CP
from retainlab.operators import cohort as C
from retainlab.operators import features as FE
from retainlab.operators import ltv as L
from retainlab.operators import ranking as R
from retainlab.operators import survival_eval as SV
from retainlab.operators import uplift_eval as U
from retainlab.operators.current import activity_user_day, current_users
from retainlab.sources.schemas import DAILY_ACTIVITY, SUPPORT_TICKETS, USERS

S = dt.date(2024, 10, 27)  # a Sunday


def users_df(spark, rows):
    base = dict(plan="basic", monthly_price=9.99, platform="ios", country="US", age_bucket="25-34",
                segment="regular", churned=0, tenure_days=100, updated_at=dt.datetime(2024, 12, 30))
    data = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(d.get(f) for f in USERS.fieldNames()) for d in data], USERS)


def activity_df(spark, rows):
    out = []
    for uid, ago, sessions, minutes in rows:
        out.append(dict(user_id=uid, activity_date=S - dt.timedelta(days=ago), n_sessions=sessions,
                        total_duration_min=minutes, n_content_items=1, n_distinct_categories=1, n_features_used=1,
                        n_searches=None, n_shares=0, pages_viewed=1, ingested_at=dt.datetime(2024, 12, 1)))
    return spark.createDataFrame(out, DAILY_ACTIVITY)


def test_window_edges(spark):
    users = users_df(spark, [dict(user_id=1, signup_date=dt.date(2024, 1, 1), churn_date=None)])
    act = activity_df(spark, [(1, -1, 9, 99), (1, 0, 2, 20), (1, 7, 1, 10), (1, 8, 3, 30), (1, 30, 4, 60),
                              (1, 60, 9, 99)])
    cohort = C.cohort(current_users(users)).select("user_id")
    w = FE.engagement_windows(cohort, act).first()
    assert [w[f"active_days_{d}d"] for d in (3, 7, 14, 30, 60)] == [1, 2, 3, 4, 4]
    assert [w[f"total_sessions_{d}d"] for d in (3, 7, 14, 30, 60)] == [2, 3, 6, 10, 10]
    t = FE.activity_trends(cohort, act).first()
    assert t.engagement_trend_ratio == pytest.approx(69 / 49)
    assert t.duration_trend_ratio == pytest.approx(1 / 3)
    tf = FE.temporal_features(cohort, act).first()
    assert tf.weekend_ratio == pytest.approx(1.0) and tf.engagement_cv == pytest.approx(0.5)
    d = FE.derived_features(C.eligible_users(current_users(users)), act,
                            spark.createDataFrame([], SUPPORT_TICKETS)).first()
    assert d.activity_acceleration == pytest.approx(9 / 7)


def test_repeated_uploads_count_in_sums_not_in_days(spark):
    users = users_df(spark, [dict(user_id=1, signup_date=dt.date(2024, 1, 1), churn_date=None)])
    act = activity_df(spark, [(1, 0, 2, 20), (1, 0, 2, 20), (1, 1, 5, 5)])
    w = FE.engagement_windows(C.cohort(current_users(users)).select("user_id"), act).first()
    assert w.active_days_3d == 2 and w.total_sessions_3d == 9


def test_users_without_facts_get_defaults(spark):
    users = users_df(spark, [dict(user_id=7, signup_date=dt.date(2024, 1, 1), churn_date=None)])
    empty = spark.createDataFrame([], DAILY_ACTIVITY)
    from retainlab.sources.schemas import SUBSCRIPTIONS
    feats = FE.churn_features(current_users(users), empty, spark.createDataFrame([], SUBSCRIPTIONS),
                              spark.createDataFrame([], SUPPORT_TICKETS)).first().asDict()
    assert feats["days_since_last_activity"] == 999 and feats["avg_satisfaction"] == 3.0
    zero = [k for k in FE.ENGAGEMENT_WINDOW_COLUMNS + FE.BILLING_COLUMNS + FE.DERIVED_COLUMNS
            + ["weekend_ratio", "engagement_cv", "duration_trend_ratio", "engagement_trend_ratio"]
            if k != "sessions_per_dollar"]
    assert all(feats[k] == 0 for k in zero)


def test_labels_and_survival_target(spark):
    rows = [dict(user_id=1, signup_date=dt.date(2024, 1, 1), churn_date=S),
            dict(user_id=2, signup_date=dt.date(2024, 1, 1), churn_date=S + dt.timedelta(days=30)),
            dict(user_id=3, signup_date=dt.date(2024, 1, 1), churn_date=S + dt.timedelta(days=31)),
            dict(user_id=4, signup_date=dt.date(2024, 1, 1), churn_date=None),
            # an older version of user 4 that had churned: the latest version wins
            dict(user_id=4, signup_date=dt.date(2024, 1, 1), churn_date=S, updated_at=dt.datetime(2024, 1, 5))]
    cur = current_users(users_df(spark, rows))
    labels = {r.user_id: r.churned_target for r in C.eligible_users(cur).collect()}
    assert labels == {2: 1, 3: 0, 4: 0}
    target = {r.user_id: (r.duration, r.event) for r in C.survival_target(cur).collect()}
    assert target[3] == (31, True) and target[4] == (65, False)


def test_qini_and_auuc_example(spark):
    order = [(0, 1), (1, 0), (0, 1), (1, 0), (0, 0), (1, 1)]
    rows = spark.createDataFrame([(i, 1.0 - i / 10, t, y) for i, (t, y) in enumerate(order)],
                                 "user_id long, score double, treatment int, outcome int")
    assert U.qini_coefficient(rows).first().qini == pytest.approx(11 / 18)
    assert U.auuc(rows).first().auuc == pytest.approx(10 / 27)


def test_concordance_example_and_brute_force(spark):
    ex = spark.createDataFrame([(2, True, .9), (2, False, .5), (4, True, .5), (6, False, .5), (6, True, .1)],
                               "duration long, event boolean, risk_score double")
    r = SV.concordance_index(ex).first()
    assert r.comparable_pairs == 7 and r.c_index == pytest.approx(11 / 14)
    rng = np.random.default_rng(5)
    d, e, s = rng.integers(1, 6, 120), rng.random(120) < 0.5, np.round(rng.random(120), 1)
    num = den = 0.0
    for i in range(120):
        if e[i]:
            for j in range(120):
                if d[j] > d[i] or (d[j] == d[i] and not e[j]):
                    den += 1
                    num += 1.0 if s[i] > s[j] else (0.5 if s[i] == s[j] else 0.0)
    pdf = pd.DataFrame({"duration": d, "event": e, "risk_score": s})
    got = SV.concordance_index(spark.createDataFrame(pdf).repartition(4)).first()
    assert got.comparable_pairs == den and got.c_index == pytest.approx(num / den)


def test_ltv_examples(spark):
    surv = spark.createDataFrame([(1, 1.0, 1.0, 1.0), (2, 0.9, 0.85, 0.8), (3, 0.0, 0.0, 0.0)],
                                 "user_id long, survival_30d double, survival_45d double, survival_60d double")
    prices = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 10.0)], "user_id long, monthly_price double")
    got = {r.user_id: r for r in L.estimate_ltv(surv, prices).collect()}
    assert (got[1].ltv_6m, got[1].ltv_12m, got[1].ltv_24m) == pytest.approx((58.360410, 114.004878, 217.645677), abs=1e-5)
    assert got[1].expected_active_months_12m == pytest.approx(12)
    assert (got[2].ltv_6m, got[2].ltv_12m, got[2].ltv_24m) == pytest.approx((39.843799, 58.211506, 70.569638), abs=1e-5)
    assert got[2].expected_active_months_12m == pytest.approx(6.060037, abs=1e-5)
    assert got[3].ltv_12m == 0


def test_tiers_and_bins(spark):
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 1, 3, 3, 9, 7, 2])],
                                 "user_id long, ltv_12m double")
    tiers = [r.ltv_tier_12m for r in L.ltv_tiers(rows).orderBy("ltv_rank").collect()]
    assert tiers == ["Very Low", "Very Low", "Low", "Medium", "High", "Very High", "Very High"]
    one = L.ltv_tiers(rows.limit(1)).first()
    assert one.ltv_tier_12m == "Very Low"
    scores = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 0, 0, 1, 2, 3, 4])],
                                   "user_id long, s double")
    assert [r.bin for r in R.quantile_bins(scores, "s").orderBy("user_id").collect()] == [0] * 6 + [1, 2, 3, 4]
    const = spark.createDataFrame([(i, 2.0) for i in range(5)], "user_id long, s double")
    assert {r.bin for r in R.quantile_bins(const, "s").collect()} == {0}
    assert {r.bin for r in R.equal_width_bins(const, "s").collect()} == {0}


def test_global_rank_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"user_id": np.arange(3000), "a": rng.integers(0, 20, 3000).astype(float),
                        "b": rng.normal(size=3000)})
    pdf.loc[::7, "b"] = np.nan
    rows = [(int(u), float(a), None if np.isnan(b) else float(b)) for u, a, b in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "user_id long, a double, b double").repartition(5)
    got = R.global_rank(df, [F.col("a").desc(), F.col("user_id")], running={"cum": F.col("a")}).toPandas()
    got = got.sort_values("rank")
    want = pdf.sort_values(["a", "user_id"], ascending=[False, True])
    assert (got.user_id.values == want.user_id.values).all()
    assert np.allclose(got.cum.values, want.a.cumsum().values)
    q = R.exact_quantiles(df, ["a", "b"], [0.2, 0.5, 0.9], ["p20", "p50", "p90"]).toPandas().set_index("feature")
    for c in ("a", "b"):
        assert np.allclose(q.loc[c].values.astype(float), np.percentile(pdf[c].dropna(), [20, 50, 90]))
    sample = R.sample_exact(df, 100).toPandas()
    assert len(sample) == 100 and sample.user_id.is_unique


def test_targeting_example(spark):
    cands = spark.createDataFrame(
        [(1, 10.0, .3, 1.0, "Low", 1, 0, "email"), (2, 200.0, .2, 2.0, "Low", 0, 1, "email"),
         (3, 100.0, -.1, 6.0, "Low", 0, 0, "email")],
        "user_id long, ltv_12m double, best_uplift double, risk_score double, risk_tier string, treatment int, "
        "outcome int, campaign_type string")
    recs = {r.strategy: r for r in CP.campaign_recommendations(cands, 15, 15).collect()}
    assert recs[CP.BY_RISK].user_id == 3 and recs[CP.BY_RISK].expected_value_per_user == pytest.approx(85)
    assert recs[CP.BY_UPLIFT].user_id == 1 and recs[CP.BY_UPLIFT].expected_value_per_user == pytest.approx(-12)
    by_value = {r.strategy: r for r in CP.campaign_recommendations(cands, 15, 15, rank_uplift_by="value").collect()}
    assert by_value[CP.BY_UPLIFT].user_id == 2 and by_value[CP.BY_UPLIFT].expected_value_per_user == pytest.approx(25)
    sweep = CP.budget_sensitivity(cands, [15, 30, 60], 15).collect()
    assert {(r.budget_usd, r.strategy): r.users_targeted for r in sweep}[(60.0, CP.BY_RISK)] == 3


def test_user_day_merge_keeps_latest_upload_and_counts_all(spark):
    base = dict(user_id=5, activity_date=S, n_content_items=1, n_distinct_categories=1, n_features_used=1,
                n_searches=None, n_shares=0, pages_viewed=3)
    rows = [dict(base, n_sessions=2, total_duration_min=10, ingested_at=dt.datetime(2024, 10, 28)),
            dict(base, n_sessions=9, total_duration_min=90, ingested_at=dt.datetime(2024, 11, 3)),
            dict(base, n_sessions=9, total_duration_min=90, ingested_at=dt.datetime(2024, 11, 3))]
    out = activity_user_day(spark.createDataFrame(rows, DAILY_ACTIVITY)).collect()
    assert len(out) == 1 and out[0].n_sessions == 9 and out[0].n_uploads == 3


def test_campaign_type_shares_sum_to_one():
    assert math.isclose(sum(v for _, v in C.CAMPAIGN_TYPE_SHARES), 1.0)
