"""Engagement views of the event table: rolling actives, stickiness, new and returning
users, weekly cohorts, per-user profiles, sessions and the purchase funnel.

All start from the de-duplicated (user, date) pairs, which Spark builds with a
map-side partial aggregation; per-user steps then see at most one row per
active date of a user, so even the heaviest user is a bounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timekeys import event_date, week_start
from footfall.operators.activity import activity, distinct_user_days

USER = "user_id"


def calendar(user_days: DataFrame) -> DataFrame:
    """Every date from the first to the last active date, one row each (no collect)."""
    bounds = user_days.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("event_date")
    )


def fill_calendar(per_date: DataFrame, trailing: int = 0) -> DataFrame:
    """Rows of a small per-date table ordered by date, with every missing date in between added.

    ``per_date`` has ``event_date`` and numeric columns; added dates carry
    nulls. The result runs from the first date to ``trailing`` days before
    the last one. It is one ordered pass over the small table (one row per
    date), so no second scan computes the bounds.
    """
    ordered = Window.orderBy("event_date")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nxt = F.lead("event_date").over(ordered)
    spans = per_date.select(
        "*",
        F.sequence("event_date", F.coalesce(F.date_sub(nxt, 1), F.col("event_date"))).alias("_dates"),
        F.date_sub(F.max("event_date").over(whole), trailing).alias("_last"),
    )
    filled = spans.select("*", F.posexplode("_dates").alias("_i", "_date"))
    return filled.where(F.col("_date") <= F.col("_last")).select(
        F.col("_date").alias("event_date"),
        *[F.when(F.col("_i") == 0, F.col(c)).alias(c) for c in per_date.columns if c != "event_date"],
    )


def user_day_changes(events: DataFrame, days: int) -> DataFrame:
    """Per date: new users, active users, and the change in users active in the trailing ``days`` dates.

    One window per user over the de-duplicated (user, date) pairs gives each
    active date its previous and next active date. A user active on date d
    counts on dates d .. d + days - 1; the user's active dates merge into runs
    whose coverage intervals touch (next active date at most ``days`` later).
    A run adds +1 on its first date and -1 on ``days`` after its last date;
    the running sum of these changes is the trailing count. The first active
    date of a user makes them new that date. Work is linear in the (user,
    date) pairs with no expansion by the window length.
    """
    ud = distinct_user_days(events)
    per_user = Window.partitionBy(USER).orderBy("event_date")
    edges = ud.select(
        "event_date",
        F.lag("event_date").over(per_user).alias("prev"),
        F.lead("event_date").over(per_user).alias("next"),
    )
    starts = F.col("prev").isNull() | (F.datediff("event_date", "prev") > days)
    ends = F.col("next").isNull() | (F.datediff("next", "event_date") > days)
    rows = edges.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("event_date").alias("event_date"),
                    starts.cast("int").alias("delta"),
                    F.lit(1).alias("active"),
                    F.col("prev").isNull().cast("int").alias("new"),
                ),
                F.when(
                    ends,
                    F.struct(
                        F.date_add("event_date", days).alias("event_date"),
                        F.lit(-1).alias("delta"),
                        F.lit(0).alias("active"),
                        F.lit(0).alias("new"),
                    ),
                ),
            )
        ).alias("c")
    ).where(F.col("c").isNotNull())
    return rows.groupBy(F.col("c.event_date").alias("event_date")).agg(
        F.sum("c.delta").alias("delta"), F.sum("c.active").alias("active"), F.sum("c.new").alias("new")
    )


def rolling_and_daily(events: DataFrame, days: int) -> DataFrame:
    """Every date from the first to the last active date: daily, new and trailing-``days`` users."""
    changes = user_day_changes(events, days)
    # The last change lies ``days`` after the last active date.
    filled = fill_calendar(changes, trailing=days)
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "event_date",
        F.coalesce("active", F.lit(0)).cast("long").alias("daily_users"),
        F.coalesce("new", F.lit(0)).cast("long").alias("new_users"),
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("rolling_users"),
    )


def rolling_user_count(events: DataFrame, days: int) -> DataFrame:
    """Distinct users active in the trailing ``days`` dates ending on each date, every date listed."""
    return rolling_and_daily(events, days).select(
        "event_date", F.col("rolling_users").alias("user_count")
    )


def daily_stickiness(events: DataFrame, days: int = 30) -> DataFrame:
    """Per date with events: daily users, users of the trailing ``days`` dates, and their ratio."""
    both = rolling_and_daily(events, days).where(F.col("daily_users") > 0)
    return both.select(
        "event_date",
        "daily_users",
        F.col("rolling_users").alias("monthly_users"),
        (F.col("daily_users") / F.col("rolling_users")).cast("double").alias("stickiness"),
    )


def new_and_returning_users(events: DataFrame) -> DataFrame:
    """Per date with events: active users, first-time users and users seen on an earlier date."""
    both = rolling_and_daily(events, 1).where(F.col("daily_users") > 0)
    return both.select(
        "event_date",
        F.col("daily_users").alias("active_users"),
        "new_users",
        (F.col("daily_users") - F.col("new_users")).alias("returning_users"),
    )


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Users grouped by the Sunday-start week of their first event, counted in each later active week."""
    weeks = (
        distinct_user_days(events)
        .select(USER, week_start("event_date").alias("week"))
        .distinct()
    )
    per_user = Window.partitionBy(USER)
    with_cohort = weeks.select(
        USER, "week", F.min("week").over(per_user).alias("cohort_week")
    )
    counts = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count("*").alias("users"))
    # Cohort size is the week-0 count, read off the small count table in the same pass.
    per_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("users"))).over(per_cohort)
    return counts.select("cohort_week", "weeks_since", "users", size.alias("cohort_size"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One profile per user: first and last event, active days, events, sessions and purchases."""
    rows = events.where(F.col(USER).isNotNull())
    return rows.groupBy(USER).agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct(event_date("event_time")).alias("active_days"),
        F.count("*").alias("events"),
        F.count_distinct("user_session").alias("sessions"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )


def daily_session_count(events: DataFrame) -> DataFrame:
    """Per date with events: distinct sessions, distinct users and stored rows."""
    return (
        events.where(F.col("event_time").isNotNull())
        .select(event_date("event_time").alias("event_date"), "user_session", USER)
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_session").alias("sessions"),
            F.count_distinct(USER).alias("users"),
            F.count("*").alias("events"),
        )
    )


def daily_funnel_users(events: DataFrame) -> DataFrame:
    """Per date: users who viewed, carted, purchased, and viewed and purchased (types matched exactly)."""
    per_user = (
        events.where(F.col("event_time").isNotNull())
        .select(event_date("event_time").alias("event_date"), USER, "event_type")
        .groupBy("event_date", USER)
        .agg(
            F.max((F.col("event_type") == "view").cast("int")).alias("v"),
            F.max((F.col("event_type") == "cart").cast("int")).alias("c"),
            F.max((F.col("event_type") == "purchase").cast("int")).alias("p"),
        )
    )
    known = F.col(USER).isNotNull()

    def users_with(flag):
        return F.count(F.when(known & flag, 1))

    return per_user.groupBy("event_date").agg(
        users_with(F.col("v") == 1).alias("viewers"),
        users_with(F.col("c") == 1).alias("carters"),
        users_with(F.col("p") == 1).alias("buyers"),
        users_with((F.col("v") == 1) & (F.col("p") == 1)).alias("view_and_buy"),
    )


def gap_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """(user_id, session window) groups where a gap of ``gap_seconds`` or more starts a new session.

    Spark's session window joins two events exactly one gap apart, so the
    window is one microsecond shorter than the gap and the session end adds the
    microsecond back: the end is the last event plus the gap.
    """
    window = F.session_window("event_time", f"{gap_seconds * 1_000_000 - 1} microseconds")
    return events.groupBy(USER, window.alias("s"))


def session_columns() -> list:
    """session_start, session_end (last event + gap) and events of :func:`gap_sessions` groups."""
    return [
        USER,
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "events",
    ]


def user_sessions(events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each user's events grouped into sessions split by at least ``gap_seconds`` of inactivity.

    Built on Spark's session windows. Sessions are merged per map partition
    before the shuffle on the user (see ``prepare_session``), so a very active
    user does not arrive whole in one task.
    """
    sessions = gap_sessions(activity(events), gap_seconds).agg(F.count("*").alias("events"))
    return sessions.select(*session_columns())
