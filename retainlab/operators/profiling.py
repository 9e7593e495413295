"""Profiles of the cohort and the raw tables.

Each profile is one aggregate (or a few) over the data; wide-to-long
reshaping happens after aggregation, on rows whose count is the number of
features, not the number of users.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainlab.functions.columns import label, ratio
from retainlab.models.common import materialise
from retainlab.operators.ranking import exact_quantiles, with_scalars


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def feature_summary(df: DataFrame, features: Sequence[str], places: int = 3) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles, max, null fraction and type per feature.

    Quartiles are exact and interpolated; numbers are rounded half away from
    zero.  Boolean columns are left out.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    feats = [c for c in features if types.get(c) != "boolean"]
    df = materialise(df.select(*feats))
    long = _long(df, feats)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        (F.count(F.lit(1)) - F.count("value")).alias("_nulls"), F.count(F.lit(1)).alias("_rows"))
    q = exact_quantiles(df, feats, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    dtypes = df.sparkSession.createDataFrame([(c, types[c]) for c in feats], "feature string, dtype string")
    out = stats.join(q, "feature", "left").join(F.broadcast(dtypes), "feature")  # one row per feature
    rounded = [F.round(F.col(c), places).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]
    return out.select("feature", "count", *rounded,
                      F.round(ratio(F.col("_nulls"), F.col("_rows")), places).alias("null_fraction"), "dtype")


def approx_quantiles(df: DataFrame, features: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     names: Sequence[str] = ("p25", "p50", "p75"), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per feature with a bounded sketch per task (rank error <= n / accuracy)."""
    long = _long(df, features)
    agg = long.groupBy("feature").agg(F.percentile_approx("value", list(probs), accuracy).alias("_q"))
    return agg.select("feature", *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(names)])


def label_distribution(labelled: DataFrame, target: str = "churned_target") -> DataFrame:
    """Users, churners, retained users and churn rate (0 when empty)."""
    agg = labelled.agg(F.count(F.lit(1)).alias("n_users"), F.count(F.when(F.col(target) == 1, 1)).alias("n_churned"))
    return agg.select("n_users", "n_churned", (F.col("n_users") - F.col("n_churned")).alias("n_retained"),
                      ratio(F.col("n_churned"), F.col("n_users")).alias("churn_rate"))


def null_audit(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and NULL count per column of each table (NaN and empty text are not NULL)."""
    parts = []
    for table, df in frames.items():
        agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in df.columns])
        long = agg.select(F.lit(table).alias("table_name"), F.col("_n").alias("n_rows"), F.inline(pairs))
        parts.append(long.select("table_name", "column_name", "n_rows", "n_null",
                                 ratio(F.col("n_null"), F.col("n_rows")).alias("null_fraction")))
    return _union(parts)


def means_by_label(labelled: DataFrame, features: Sequence[str], target: str = "churned_target") -> DataFrame:
    """Feature means of retained (0) and churned (1) users side by side, one row per feature."""
    t = F.col(target)
    aggs = [F.count(F.when(t == 0, 1)).alias("n_retained"), F.count(F.when(t == 1, 1)).alias("n_churned")]
    for c in features:
        aggs += [F.avg(F.when(t == 0, F.col(c))).alias(f"r_{c}"), F.avg(F.when(t == 1, F.col(c))).alias(f"c_{c}")]
    agg = labelled.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"r_{c}").cast("double").alias("mean_retained"),
                               F.col(f"c_{c}").cast("double").alias("mean_churned")) for c in features])
    return agg.select("n_retained", "n_churned", F.inline(pairs)).select(
        "feature", "n_retained", "n_churned", "mean_retained", "mean_churned")


def churn_by_dimension(users: DataFrame, dimensions: Sequence[str] = ("segment", "plan", "platform"),
                       churned: str = "churned") -> DataFrame:
    """Churn rate per value of each dimension (labels normalised, NULL its own value), ranked."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), label(d).alias("value")) for d in dimensions])
    long = users.select(F.col(churned).cast("double").alias("_c"), F.inline(pairs))
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_users"), F.avg("_c").alias("churn_rate"))
    w = Window.partitionBy("dimension").orderBy(F.col("churn_rate").desc(), F.col("value").asc_nulls_first())
    return agg.withColumn("rank", F.row_number().over(w))


def category_mix(df: DataFrame, column: str, order: Sequence[str] = (), normalise: bool = True) -> DataFrame:
    """Count and share of each value; listed values appear even when absent (count 0)."""
    spark = df.sparkSession
    value = label(column) if normalise else F.col(column)
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    listed = spark.createDataFrame([(v, i) for i, v in enumerate(order)], "value string, _pos int")
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    full = listed.join(counts, "value", "full").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return with_scalars(full, total).select(
        F.lit(column).alias("column_name"), "value", "count", ratio(F.col("count"), F.col("_rows")).alias("share"))


def density_by_label(labelled: DataFrame, feature: str, target: str = "churned_target",
                     grid_points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``feature`` per label group on a shared grid.

    Bandwidth follows Scott's rule, ``sd * n^(-1/5)``.  Values are first
    counted per distinct value, so the grid expansion is distinct values
    times grid points.  A group with under two values or zero deviation has
    no rows.
    """
    v = F.col(feature).cast("double")
    base = materialise(labelled.select(F.col(target).alias("g"), v.alias("v")).where(F.col("v").isNotNull()))
    rng = base.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    groups = base.groupBy("g").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_sd"))
    groups = groups.where((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn(
        "_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    values = base.groupBy("g", "v").agg(F.count(F.lit(1)).alias("_w"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(grid_points - 1))
    grid = with_scalars(values.join(F.broadcast(groups), "g"), rng).select(
        "g", "v", "_w", "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("i"),
        "_lo", step.alias("_step"))
    x = F.col("_lo") + F.col("i") * F.col("_step")
    z = (x - F.col("v")) / F.col("_h")
    k = F.col("_w") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = grid.groupBy("g", "i").agg(F.first(x).alias("x"), (F.sum(k) / F.first(F.col("_n") * F.col("_h"))).alias("density"))
    return dens.select(F.col("g").cast("int").alias(target), "x", "density")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (NULL when either side is constant).

    Rows with a NULL in one of the columns are left out.  The columns are saved
    as one vector, whose products are summed on the executors.
    """
    cols = list(columns)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    vectors = materialise(rows.select(array_to_vector(F.array(*cols)).alias("v")))
    spread = vectors.select(Summarizer.metrics("count", "variance").summary(F.col("v")).alias("s")).select("s.*").first()
    entries = [(a, b, None) for a in cols for b in cols]
    if spread["count"] > 1:
        r, varies = Correlation.corr(vectors, "v").first()[0].toArray(), spread["variance"].toArray() > 0
        entries = [(a, b, float(min(max(r[i, j], -1.0), 1.0)) if varies[i] and varies[j] else None)
                   for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(entries, "var_a string, var_b string, pearson_r double")


def dataset_overview(frames: Mapping[str, DataFrame], current: DataFrame, activity: DataFrame) -> DataFrame:
    """Rows per raw table plus churn share and mean sessions and minutes per active day."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows",
                                                             F.lit(None).cast("double").alias("value"))
             for t, df in frames.items()]
    metrics = current.agg(F.avg(F.col("churned").cast("double")).alias("churn")).crossJoin(  # two one-row aggregates
        activity.agg(F.avg("n_sessions").alias("s"), F.avg("total_duration_min").alias("m")))
    pairs = F.array(F.struct(F.lit("metric:churn_rate").alias("table_name"), F.col("churn").alias("value")),
                    F.struct(F.lit("metric:sessions_per_day").alias("table_name"), F.col("s").alias("value")),
                    F.struct(F.lit("metric:minutes_per_day").alias("table_name"), F.col("m").alias("value")))
    parts.append(metrics.select(F.inline(pairs)).select("table_name", F.lit(None).cast("bigint").alias("n_rows"),
                                                         "value"))
    return _union(parts)


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per activity day (relative error about ``rsd``)."""
    return activity.groupBy("activity_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_active_users"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
