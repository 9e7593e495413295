"""Feature jobs against independent DuckDB SQL over the same tables."""

import os

import pytest

from compare import duck, same_rows, spark_rows
from retainlab.plans import jobs, reference_sql

CASES = [
    ("eligible_users", jobs.eligible_users_job, ["user_id"]),
    ("engagement_windows", jobs.engagement_windows_job, ["user_id"]),
    ("engagement_averages", jobs.engagement_averages_job, ["user_id"]),
    ("activity_trends", jobs.activity_trends_job, ["user_id"]),
    ("temporal_features", jobs.temporal_features_job, ["user_id"]),
    ("billing_features", jobs.billing_features_job, ["user_id"]),
    ("support_features", jobs.support_features_job, ["user_id"]),
    ("derived_features", jobs.derived_features_job, ["user_id"]),
    ("survival_target", jobs.survival_target_job, ["user_id"]),
    ("observed_lifetime", jobs.observed_lifetime_job, ["user_id"]),
    ("billing_periods", jobs.billing_periods_job, ["user_id", "period_start"]),
    ("key_union", jobs.key_union_job, ["user_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, key):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(job(spark, data_dir))
    want = duck(reference_sql(name), data_dir)
    ok, why = same_rows(got, want, key=key)
    assert ok, why
