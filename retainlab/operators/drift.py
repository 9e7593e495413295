"""How far later populations have moved from the one that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date
from retainlab.models.common import feature_array, materialise
from retainlab.operators.ranking import global_rank

SMALLEST_SHARE = 0.0001
CLASSES = 10


def _values(rows: DataFrame, features: Sequence[str], places: int) -> DataFrame:
    """One row per snapshot, feature (by its position ``i``) and distinct value, with the number of users."""
    long = rows.select("snapshot_date", F.posexplode(feature_array(features)).alias("i", "value"))
    return long.groupBy("snapshot_date", "i", F.round("value", places).alias("value")).agg(F.count("*").alias("n"))


def class_edges(reference: DataFrame, n_users: int, classes: int = CLASSES) -> list[list[float]]:
    """Per feature, the distinct values that cut the reference users into ``classes`` parts of equal size.

    ``reference`` has ``i``, ``value`` and ``n``, and every feature has ``n_users`` users.  Edge ``k`` is the smallest
    value that at least ``k / classes`` of them don't exceed, so at most ``classes - 1`` numbers per feature are collected.
    """
    counted = global_rank(reference.select("i", "value", "n"), [F.col("i"), F.col("value")], running={"upto": F.col("n")})
    upto = F.col("upto") - F.col("i") * F.lit(n_users)
    reached = lambda users: F.least(F.floor(users * classes / n_users), F.lit(classes - 1))
    found = counted.where(reached(upto) > reached(upto - F.col("n"))).groupBy("i").agg(F.array_sort(F.collect_list("value")).alias("edges"))
    return [edges for _, edges in sorted(found.collect())]


def population_drift(reference: DataFrame, current: DataFrame, dates: Sequence[str], features: Sequence[str],
                     limit: float = 0.2, places: int = 6) -> DataFrame:
    """Population stability index of each feature on each of ``dates`` against the reference users.

    ``current`` has a ``snapshot_date``.  Values are rounded and cut at the tenths of the reference users; the index
    sums (q - p) * ln(q / p) over the classes, p and q being their shares of reference and current users, at least
    0.0001 each.  A feature is stable below ``limit``.  Where either group is empty, the index is NULL, as is the
    mean of the empty one.  Missing values count as 0.
    """
    # Counts per distinct value are all that means, edges and classes need.
    users = reference.select(F.lit(None).cast("date").alias("snapshot_date"), *features).unionByName(current.select("snapshot_date", *features))
    values = materialise(_values(users, features, places))
    before = values.where("snapshot_date is null")
    n_users = before.where("i = 0").agg(F.sum("n")).first()[0]
    edges = class_edges(before, n_users) if n_users else [[] for _ in features]

    cuts = F.array(*[F.array(*map(F.lit, e)).cast("array<double>") for e in edges])
    below = F.size(F.filter(F.element_at(cuts, F.col("i") + 1), lambda edge: edge < F.col("value")))
    classes = values.groupBy("snapshot_date", "i", below.alias("class")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("total"))
    groups = materialise(classes.groupBy("snapshot_date", "i").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"), F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("counts")))

    of = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("n", "mean", "counts")]
    listed = (reference.sparkSession.range(1).select(F.explode(F.array(*map(as_date, dates))).alias("snapshot_date"))
              .select("snapshot_date", F.posexplode(F.array(*map(F.lit, features))).alias("i", "feature")))
    both = (listed.join(groups.where("snapshot_date is null").select("i", *of("reference")), "i", "left")
            .join(groups.select("snapshot_date", "i", *of("current")), ["snapshot_date", "i"], "left"))
    share = lambda name, c: F.greatest(F.coalesce(F.element_at(f"counts_{name}", c) / F.col(f"n_{name}"), F.lit(0.0)), F.lit(SMALLEST_SHARE))
    moved = lambda c: (share("current", c) - share("reference", c)) * F.log(share("current", c) / share("reference", c))
    index = F.aggregate(F.sequence(F.lit(0), F.lit(CLASSES - 1)), F.lit(0.0), lambda total, c: total + moved(c))
    index = F.when(F.col("n_reference").isNotNull() & F.col("n_current").isNotNull(), index)
    return both.withColumn("psi", index).select(
        "snapshot_date", "feature", *[F.coalesce(f"n_{g}", F.lit(0)).cast("bigint").alias(f"n_{g}") for g in ("reference", "current")],
        "mean_reference", "mean_current", "psi", (F.col("psi") < limit).alias("is_stable"))
