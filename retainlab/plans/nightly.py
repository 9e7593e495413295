"""Activity features kept current night by night, from new uploads and a small state.

The run of a day knows every upload up to the end of that day and describes the
subscribers of the day before.  Each run leaves the sessions and minutes per user
and day of its 60-day window, as known to it, in a folder of its own.  The next run
adds the uploads since then to the latest earlier state, so its work follows the
window and the new rows, not the age of the table.  No run changes another's state:
runs may be repeated, skipped or caught up in any order.  Only the latest state is
needed to go on; older ones serve repeated runs.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.functions.columns import as_date, to_date
from retainlab.operators import cohort as C
from retainlab.operators import features as FE
from retainlab.operators.current import current_users
from retainlab.session import output_dir
from retainlab.sources.ingest import finished_parts
from retainlab.sources.sinks import write_parquet
from retainlab.sources.tables import read_table

RUNS = tuple(f"2024-10-{day}" for day in range(22, 29))
COUNTERS = ("n_sessions", "total_duration_min")
FEATURES = [*FE.ENGAGEMENT_WINDOW_COLUMNS, "days_since_last_activity"]


def uploaded(uploads: DataFrame, last: str | dt.date, after: str | dt.date | None = None) -> DataFrame:
    """The uploads that arrived by the end of the day ``last``, and after the day ``after`` if there is one.

    The bounds are plain timestamps, so that the scan can skip files and row groups by them.
    """
    midnight_after = lambda day: F.lit((to_date(day) + dt.timedelta(days=1)).isoformat()).cast(uploads.schema["ingested_at"].dataType)
    rows = uploads.where(F.col("ingested_at") < midnight_after(last))
    return rows if after is None else rows.where(F.col("ingested_at") >= midnight_after(after))


def window_state(rows: DataFrame, snapshot: dt.date) -> DataFrame:
    """Sessions and minutes per user and day; days that have left the window of ``snapshot`` go."""
    recent = rows.where(F.col("activity_date") > F.date_sub(as_date(snapshot), FE.LOOKBACK_DAYS))
    return recent.groupBy("user_id", "activity_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def run_night(spark: SparkSession, users: DataFrame, uploads: DataFrame, run: str, state_root: str, table_root: str) -> None:
    """Write the state of ``run`` and the features of the subscribers of the day before it."""
    snapshot = to_date(run) - dt.timedelta(days=1)
    earlier = [day for day in finished_parts(spark, state_root, "run") if day < run]
    columns = ["user_id", "activity_date", *COUNTERS]
    rows = uploaded(uploads, run, earlier[-1] if earlier else None).select(*columns)
    if earlier:
        rows = spark.read.parquet(os.path.join(state_root, f"run={earlier[-1]}")).select(*columns).unionByName(rows)
    path = os.path.join(state_root, f"run={run}")
    write_parquet(window_state(rows, snapshot), path)

    # The counters that these features don't use are not kept.
    unused = {f.name: F.lit(None).cast(f.dataType) for f in uploads.schema.fields if f.name not in columns}
    found = FE.activity_features(spark.read.parquet(path).withColumns(unused), snapshot).select("user_id", *FEATURES)
    subscribers = C.cohort(users, snapshot).select("user_id")
    write_parquet(FE.fill_activity_defaults(subscribers.join(found, "user_id", "left")), os.path.join(table_root, f"snapshot_date={snapshot}"))


def activity_features_nightly_job(spark: SparkSession, data_dir: str, runs: Sequence[str] = RUNS) -> DataFrame:
    """Bring the activity features up to date for each of ``runs``, and return their snapshots.

    A repeated run replaces only its own snapshot.
    """
    table = output_dir(spark, "activity_features", data_dir)
    users = current_users(read_table(spark, data_dir, "users"))
    for run in sorted(runs):
        run_night(spark, users, read_table(spark, data_dir, "daily_activity"), run, output_dir(spark, "activity_state", data_dir), table)
    snapshots = [to_date(run) - dt.timedelta(days=1) for run in runs]
    return spark.read.parquet(table).where(F.col("snapshot_date").isin(snapshots)).select("snapshot_date", "user_id", *FEATURES)
