"""Global order, exact quantiles, bins, samples and splits.

A unique rank over a whole table is the base of LTV tiers, Qini curves,
budgets and exact percentiles.  A window without ``partitionBy`` would move
every row into one task, so ranks are built in three steps instead:

1. sort the table with a range-partitioned ``orderBy`` and tag each row with
   ``monotonically_increasing_id`` (partition number in the high bits, position
   inside the partition in the low bits), then materialise it once with a
   reliable checkpoint so both later branches see the same partitioning;
2. count rows (and sum any running-total columns) per partition, a table with
   one row per partition, and turn it into offsets;
3. add each row's offset to its position inside its partition.

Heavy ties cannot pile up in one task because the sort key always ends with
a unique column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retainlab.models.common import materialise

_LOW_BITS = (1 << 33) - 1


def hash_uniform(seed: int, *cols: str | Column, salt: str = "") -> Column:
    """A reproducible number in [0, 1) from a seed and key columns.

    It depends only on the key values, never on row order or partitioning.
    """
    parts = [F.lit(int(seed)), F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                running: Mapping[str, Column] | None = None) -> DataFrame:
    """Add a 1-based unique rank in ``order`` and optional running totals.

    ``order`` must end with a unique key so the rank is deterministic.
    ``running`` maps output names to numeric columns whose inclusive prefix
    sums in rank order are added.
    """
    running = dict(running or {})
    tagged = df.select("*", *[c.alias(f"_run_{k}") for k, c in running.items()])
    tagged = tagged.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialise(tagged)
    pid = F.shiftright(F.col("_mid"), 33)
    idx = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    tagged = tagged.withColumns({"_pid": pid, "_idx": idx})

    # One row per partition: how many rows and how much of each running column it holds.
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          *[F.sum(f"_run_{k}").alias(f"_tot_{k}") for k in running])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # table of partitions only
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                              *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0)).alias(f"_off_{k}")
                                for k in running])
    out = tagged.join(F.broadcast(offsets), "_pid")
    cols = [F.col(c) for c in df.columns]
    cols.append((F.col("_off") + F.col("_idx") + 1).alias(rank_col))
    if running:
        w = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols += [(F.col(f"_off_{k}") + F.sum(f"_run_{k}").over(w)).alias(k) for k in running]
    return out.select(*cols)


def rank_within(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Unique 1-based rank inside each value of ``group`` (groups of any number and size).

    The whole table is ranked once by ``(group, order)`` and each group's
    starting rank is subtracted.
    """
    ranked = global_rank(df, [F.col(group)] + list(order), "_grank")
    starts = ranked.groupBy(group).agg(F.min("_grank").alias("_start"))
    return ranked.join(starts, group).select(
        *df.columns, (F.col("_grank") - F.col("_start") + 1).alias(rank_col))


def exact_quantiles(df: DataFrame, value_cols: Sequence[str], probs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles of each column over non-NULL values.

    Returns one row per column (``feature``) with one column per probability
    (named by ``names`` or ``q<index>``), equal to NumPy's default
    ``percentile`` on the non-NULL values.  Values are ranked inside each
    column by the global rank; only the two neighbouring order statistics of
    each probability are read.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    stacked = _stack(df, value_cols).where(F.col("value").isNotNull())
    # Row id makes the sort key unique among equal values of one feature.
    stacked = stacked.withColumn("_rid", F.monotonically_increasing_id())
    ranked = rank_within(stacked, "feature", [F.col("value"), F.col("_rid")], "r")
    counts = ranked.groupBy("feature").agg(F.max("r").alias("n"))
    targets = []
    for name, p in zip(names, probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        targets.append(F.struct(F.lit(name).alias("q"), h.alias("h"),
                                (F.floor(h) + 1).cast("bigint").alias("lo"),
                                (F.ceil(h) + 1).cast("bigint").alias("hi")))
    want = counts.select("feature", "n", F.explode(F.array(*targets)).alias("t")).select("feature", "n", "t.*")
    need = want.select("feature", F.explode(F.array("lo", "hi")).alias("r")).distinct()
    picked = ranked.join(need, ["feature", "r"], "left_semi").select("feature", "r", "value")
    lo = picked.withColumnRenamed("r", "lo").withColumnRenamed("value", "v_lo")
    hi = picked.withColumnRenamed("r", "hi").withColumnRenamed("value", "v_hi")
    vals = (want.join(lo, ["feature", "lo"]).join(hi, ["feature", "hi"])
            .select("feature", "q", (F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo")))
                    .alias("qv")))
    return vals.groupBy("feature").pivot("q", names).agg(F.first("qv"))


def _stack(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in value_cols])
    return df.select(F.inline(pairs))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k (``k`` is the report size)."""
    top = df.orderBy(*order).limit(k)
    return global_rank(top, order, rank_col)


def sample_exact(df: DataFrame, n: int, key: str = "user_id", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, reproducible.

    Rows are ordered by a seeded hash of the key (ties by the key) and the
    first ``n`` kept, so the draw ignores partitioning and input order.
    """
    u = hash_uniform(seed, key, salt="sample")
    ranked = global_rank(df.withColumn("_u", u), [F.col("_u"), F.col(key)], "_r")
    return ranked.where(F.col("_r") <= n).select(*df.columns)


def stratified_split(df: DataFrame, stratum: str, test_share: float, key: str = "user_id",
                     seed: int = 42) -> DataFrame:
    """Add ``is_test``: each row is drawn into test with probability ``test_share``.

    The draw is a seeded hash of the key salted with the stratum, so each
    stratum gets a binomial share and membership depends only on the key.
    """
    u = hash_uniform(seed, key, F.col(stratum).cast("string"), salt="split")
    return df.withColumn("is_test", u < F.lit(float(test_share)))


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast)."""
    return df.crossJoin(F.broadcast(scalars))


def with_quantiles(df: DataFrame, value: str, probs: Sequence[float], name: str) -> DataFrame:
    """Every row with the interpolated quantiles of ``value`` over all rows, as the array ``name``.

    The rows are computed once: they are saved in the order of ``value``, and
    the few order statistics are read from there.  NULL values don't count; the
    quantiles are NULL if there is no other.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_rank(tagged, [F.col(value).asc_nulls_last(), F.col("_tie")], "_r").drop("_tie")
    depth = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p: p * (F.col("_n") - 1))
    below, above = lambda h: F.floor(h) + 1, lambda h: F.ceil(h) + 1
    wanted = F.flatten(F.transform(depth, lambda h: F.array(below(h), above(h))))
    picked = (with_scalars(ranked, ranked.agg(F.count(value).alias("_n"))).where(F.array_contains(wanted, F.col("_r")))
              .agg(F.first("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_r", F.col(value).cast("double")))).alias("_at")))
    at = lambda r: F.element_at("_at", r)
    quantiles = F.transform(depth, lambda h: at(below(h)) + (h - F.floor(h)) * (at(above(h)) - at(below(h))))
    return with_scalars(ranked, picked.select(quantiles.alias(name))).drop("_r")


def _inner_edges_below(value: Column, edges: Column) -> Column:
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.aggregate(inner, F.lit(0), lambda acc, e: acc + (e < value).cast("int"))


def quantile_bins(df: DataFrame, score: str, n_bins: int = 10, bin_col: str = "bin") -> DataFrame:
    """Right-closed bins between distinct quantile edges, numbered from 0.

    The lowest bin includes the minimum; repeated edges are dropped, and a
    constant score gives the single bin 0.
    """
    out = with_quantiles(df, score, [i / n_bins for i in range(n_bins + 1)], "_edges")
    return out.select(*df.columns, _inner_edges_below(F.col(score), F.array_distinct("_edges")).alias(bin_col))


def equal_width_bins(df: DataFrame, score: str, n_bins: int = 10, bin_col: str = "bin") -> DataFrame:
    """Right-closed equal-width bins over [min, max], numbered 0..n_bins-1.

    Edges are ``min + i * (max - min) / n_bins``; a constant score gives bin 0.
    """
    stats = df.agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    edges = F.transform(F.sequence(F.lit(0), F.lit(n_bins)), lambda i: F.col("_lo") + i * step)
    out = with_scalars(df, stats).withColumn("_edges", F.when(F.col("_hi") > F.col("_lo"), edges)
                                             .otherwise(F.array(F.col("_lo"))))
    return out.select(*df.columns, _inner_edges_below(F.col(score), F.col("_edges")).alias(bin_col))
