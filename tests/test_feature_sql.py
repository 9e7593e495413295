"""The SQL feature table against the DataFrame job, and outputs of different data folders."""

import pytest
from pyspark.sql import functions as F

from retainlab.operators.comparison import column_differences
from retainlab.operators.profiling import correlation_matrix
from retainlab.plans import jobs
from retainlab.session import output_dir

EQUAL = ["churned_target", "plan_encoded", "n_payment_failures", "total_tickets", "has_cancel_request", "days_since_last_activity"]


def test_column_differences(spark):
    a = spark.createDataFrame([(1, "X ", 1.0, None), (2, "y", 2.0, 5), (3, None, None, 6), (4, "z", 1.0, 7)], "k int, t string, v double, only_a int")
    b = spark.createDataFrame([(1, "x", 1.0000000001), (2, "n", 2.5), (3, "q", None), (5, "z", 1.0)], "k long, t string, v double")
    found = {r.column_name: tuple(r)[1:] for r in column_differences(a, b, "k").collect()}
    assert found == {"k": (True, True, 3, 2, 0, 0.0), "t": (True, True, 3, 2, 1, None), "v": (True, True, 3, 1, 0, 0.5),
                     "only_a": (True, False, 3, None, None, None)}


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.range(9).select(F.col("id").cast("double").alias("x"), F.lit(2.0).alias("c"))
    found = {(r.var_a, r.var_b): r.pearson_r for r in correlation_matrix(rows, ["x", "c"]).collect()}
    assert found == {("x", "x"): 1.0, ("x", "c"): None, ("c", "x"): None, ("c", "c"): None}


def test_each_data_folder_has_outputs_of_its_own(spark):
    assert output_dir(spark, "job", "/data/a") == output_dir(spark, "job", "/data/a/") != output_dir(spark, "job", "/data/b")


def test_current_users_follow_their_own_folder(spark, sf0001, odd_dir):
    first = jobs.users_current_upsert_job(spark, sf0001).count()
    jobs.users_current_upsert_job(spark, odd_dir).count()
    assert jobs.users_current_upsert_job(spark, sf0001).count() == first
