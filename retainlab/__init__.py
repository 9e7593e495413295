"""Subscriber-retention analytics on Spark.

From raw subscriber tables (users, daily activity, billing periods, support
tickets, campaign experiments) the package checks data quality, builds
point-in-time churn features, fits survival and uplift models, values each
subscriber over time and picks campaign targets under a budget.  Every stage is
a lazy Spark DataFrame plan; model training reduces rows to fixed-size
statistics on the executors.
"""

from retainlab.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
