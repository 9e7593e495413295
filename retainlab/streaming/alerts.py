"""Cancellation alerts from the support-ticket stream.

Each cancellation request from a paying subscriber raises one alert.  Alerts go
to a file sink, which commits each micro-batch exactly once, so a restart
raises no duplicates.  How many requests the subscriber made before is counted
when the alerts are read: a ticket that arrives late also corrects the counts
of the alerts after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retainlab.functions.columns import label
from retainlab.operators.ranking import rank_within
from retainlab.sources.schemas import SUPPORT_TICKETS
from retainlab.sources.tables import stream_table


def read_tickets(spark: SparkSession, landing_dir: str, file_glob: str = "support_tickets*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    return stream_table(spark, SUPPORT_TICKETS, landing_dir, file_glob, files_per_batch)


def cancel_requests(tickets: DataFrame, current_users: DataFrame) -> DataFrame:
    """Cancellation requests of basic and premium subscribers.

    ``current_users`` is a static table (one row per user, labels normalised),
    joined to the stream.
    """
    paying = current_users.where(F.col("plan").isin("basic", "premium")).select("user_id", "plan", "monthly_price")
    requests = tickets.where(label("category") == "cancellation_request").select("ticket_id", "user_id", "created_date")
    return requests.join(paying, "user_id").select("ticket_id", "user_id", "created_date", "plan", "monthly_price")


def start_cancel_alerts(tickets: DataFrame, current_users: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    return (cancel_requests(tickets, current_users).writeStream.outputMode("append").format("parquet")
            .option("path", out_dir).option("checkpointLocation", checkpoint).start())


def cancel_alerts(requests: DataFrame) -> DataFrame:
    """One alert per ticket with ``prior_requests``, the user's requests before it by date and ticket."""
    ranked = rank_within(requests.dropDuplicates(["ticket_id"]), "user_id", [F.col("created_date"), F.col("ticket_id")])
    return ranked.select(*requests.columns, (F.col("rank") - 1).cast("long").alias("prior_requests"))
