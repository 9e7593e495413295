"""Histograms of the tree models: whole sums from few rows at a time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retainlab.models.trees import bin_values, binned_table, histogram_pass, with_values


def test_tasks_take_few_rows_at_a_time_and_count_them_all(spark):
    rows = spark.range(1000).select(F.col("id").alias("user_id"), F.array((F.col("id") % 3).cast("int"), F.lit(1)).alias("bins"))

    def cells(pdf, bins):
        assert len(pdf) <= 7 and bins.shape == (len(pdf), 2)
        yield bins[:, 0], [np.ones(len(pdf)), pdf["user_id"].to_numpy().astype(float)]

    found = histogram_pass(rows, cells, 4, 2, together=7)
    assert found.tolist() == [[334, sum(range(0, 1000, 3))], [333, sum(range(1, 1000, 3))], [333, sum(range(2, 1000, 3))], [0, 0]]


def test_blocks_keep_bins_and_changed_values(spark):
    rows = spark.range(100).select(F.col("id").alias("user_id"), F.when(F.col("id") % 2 == 1, F.col("id")).alias("x"), F.lit(0.0).alias("score"))
    table = binned_table(rows, ["x"], [[0.0, 49.0]], ["score"])
    scored = with_values(table, "score", lambda pdf, bins: pdf["user_id"].to_numpy() * 1.0)
    found = histogram_pass(scored, lambda pdf, bins: iter([(bins[:, 0], [np.ones(len(pdf)), pdf["score"].to_numpy()])]), 3, 2, together=7)
    assert found.tolist() == [[50, sum(range(0, 100, 2))], [25, sum(range(1, 50, 2))], [25, sum(range(51, 100, 2))]]


def test_small_histograms_need_no_shuffle(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.col("id").alias("user_id"), F.array((F.col("id") % 3).cast("int")).alias("bins"))
    context = spark.sparkContext
    context.setJobGroup("one small histogram", "")
    found = histogram_pass(rows, lambda pdf, bins: iter([(bins[:, 0], [np.ones(len(pdf))])]), 3, 1)
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("one small histogram")]
    assert found[:, 0].tolist() == [334, 333, 333] and sum(len(job.stageIds) for job in jobs) == 1


def test_large_histograms_are_added_up_by_cell(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.col("id").alias("user_id"), F.array((F.col("id") % 3).cast("int")).alias("bins"))
    found = histogram_pass(rows, lambda pdf, bins: iter([(bins[:, 0] * 10_000, [np.ones(len(pdf)), pdf["user_id"].to_numpy() * 1.0])]), 20_001, 2)
    assert found[::10_000].tolist() == [[334, sum(range(0, 1000, 3))], [333, sum(range(1, 1000, 3))], [333, sum(range(2, 1000, 3))]]
    assert found.sum() == 1000 + sum(range(1000))


def test_a_bin_takes_one_byte_unless_there_are_too_many():
    values = pa.array([[0.5, 2.0], [300.0, 1.0]])
    few, many = bin_values(values, [[0.0, 1.0], [1.0]]), bin_values(values, [list(range(300)), [1.0]])
    assert few.tolist() == [[1, 1], [2, 0]] and few.itemsize == 1
    assert many.tolist() == [[1, 1], [300, 0]]
