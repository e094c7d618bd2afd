"""footfall: user-activity warehouse jobs for e-commerce click events, on Spark.

The library loads raw CSV event exports into a typed event table partitioned by
calendar year and US week, keeps one row per (event_time, user_id) through keyed
upserts, and publishes exact and approximate distinct-user counts per hour, day,
week and month, plus engagement, data-quality and streaming views of the same
events. Every job is a DataFrame plan; the caller owns the SparkSession.
"""

from footfall.session import prepare_session, work_path

__all__ = ["prepare_session", "work_path"]
