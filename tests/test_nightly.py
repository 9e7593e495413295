"""Nightly features equal a full computation over what each run knew, however the runs are made."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retainlab.operators.cohort import cohort
from retainlab.operators.current import current_users
from retainlab.operators.features import activity_features, fill_activity_defaults
from retainlab.plans.nightly import FEATURES, run_night
from retainlab.sources.tables import read_table


def table(spark, root):
    return {tuple(r) for r in spark.read.parquet(root).select("snapshot_date", "user_id", *FEATURES).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_order_of_runs_equals_full_computation(spark, sf0001, odd_dir, tmp_path, folder):
    data = odd_dir if folder == "odd" else sf0001
    users, uploads = current_users(read_table(spark, data, "users")), read_table(spark, data, "daily_activity")
    runs = ["2024-10-22", "2024-10-23", "2024-10-25"]

    def after(name, order, rows=uploads):
        for run in order:
            run_night(spark, users, rows, run, str(tmp_path / name / "state"), str(tmp_path / name / "table"))
        return table(spark, str(tmp_path / name / "table"))

    nightly = after("nightly", runs)
    expected = set()
    for run in runs:
        day = dt.date.fromisoformat(run) - dt.timedelta(days=1)
        known = uploads.where(F.to_date("ingested_at") <= F.lit(run).cast("date"))
        full = cohort(users, day).select("user_id").join(activity_features(known, day).select("user_id", *FEATURES), "user_id", "left")
        expected |= {(day, *r) for r in fill_activity_defaults(full).select("user_id", *FEATURES).collect()}
    assert nightly == expected and len(nightly) > 0
    assert after("nightly", [runs[1]]) == expected
    assert after("mixed", [runs[0], runs[2], runs[1]], uploads.where("ingested_at < '2024-10-26'")) == expected
