"""Shared pieces of the survival and uplift models: feature lists, datasets, persistence."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retainlab.session import checkpoint_dir

# Columns of the churn feature table that never enter a model: keys, labels and raw text attributes.
NON_FEATURES = {"user_id", "churned_target", "signup_date", "plan", "platform", "country", "age_bucket",
                "segment", "duration", "event", "treatment", "outcome", "is_test", "campaign_type",
                "campaign_date", "true_persuadability"}

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def model_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns usable as model inputs, in table order."""
    skip = NON_FEATURES | set(exclude)
    return [f.name for f in df.schema.fields if f.name not in skip and isinstance(f.dataType, _NUMERIC)]


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so iterative fits reread a fixed table."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def feature_array(features: Sequence[str], means: Sequence[float] | None = None,
                  scales: Sequence[float] | None = None) -> F.Column:
    """The feature columns as one array<double>, optionally standardised, NULL read as 0."""
    cols = []
    for i, f in enumerate(features):
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        if means is not None:
            x = (x - F.lit(float(means[i]))) / F.lit(float(scales[i]))
        cols.append(x)
    return F.array(*cols)


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small model description as a one-row JSON text dataset (overwrite)."""
    spark.createDataFrame([(json.dumps(payload),)], "model string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
