"""Latest-version and first-row selection per key.

Raw feeds carry several versions of a subscriber, re-sent activity uploads and
repeated campaign rows.  Each "one row per key" choice here is a single
aggregate of ``max``/``min`` over a struct whose leading fields are the
ordering keys.  Such aggregates combine partially on the map side, so a key
holding a third of all rows (a load-test account uploading per session) is
reduced inside every task before the shuffle and never gathered whole into one
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.columns import label


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 largest: bool = True, count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest (or smallest) ``order`` tuple.

    Every column of the chosen row passes unchanged.  With ``count_as`` the
    number of input rows per key is added under that name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_row")
    agg = F.max(packed) if largest else F.min(packed)
    aggs = [agg.alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    ordered = [c for c in df.columns] + ([count_as] if count_as else [])
    return out.select(*cols).select(*ordered)


def current_users(users: DataFrame, normalize: bool = True,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The current state of each subscriber: its row with the latest ``updated_at``.

    Rows equal in ``user_id`` and ``updated_at`` are identical, so the choice
    is deterministic.  With ``normalize`` the plan and platform labels are
    trimmed and lower-cased.  ``columns`` limits the carried columns, so the
    scan reads only those (plus the key and version stamp).
    """
    if columns is not None:
        keep = ["user_id", "updated_at"] + [c for c in columns if c not in ("user_id", "updated_at")]
        users = users.select(*keep)
    cur = pick_per_key(users, ["user_id"], ["updated_at"], largest=True)
    if normalize:
        cur = cur.withColumns({c: label(c) for c in ("plan", "platform") if c in cur.columns})
    return cur


def campaign_per_user(campaigns: DataFrame, drop_missing_outcome: bool = True) -> DataFrame:
    """One experiment row per user: the smallest ``campaign_id``.

    Exact copies collapse with it.  By default a user whose chosen row has no
    observed outcome (``churned_within_30d`` NULL) is left out.
    ``campaign_type`` is trimmed and lower-cased.
    """
    first = pick_per_key(campaigns, ["user_id"], ["campaign_id"], largest=False)
    if drop_missing_outcome:
        first = first.where(F.col("churned_within_30d").isNotNull())
    return first.withColumn("campaign_type", label("campaign_type"))


def activity_user_day(activity: DataFrame) -> DataFrame:
    """Merge activity uploads into one row per user and day.

    The latest ``ingested_at`` wins; ties keep the largest ``n_sessions``, then
    ``total_duration_min``, then ``pages_viewed``.  ``n_uploads`` counts every
    input row of the user-day, so the sum of ``n_uploads`` equals the input
    row count.
    """
    order = ["ingested_at", "n_sessions", "total_duration_min", "pages_viewed"]
    return pick_per_key(activity, ["user_id", "activity_date"], order, largest=True,
                        count_as="n_uploads")
