"""Weekly cohort retention.

Users are grouped by the Monday of their signup week and labelled with a
Sunday-first week number (``%U``), which is not the ISO week. Activity weeks
are counted from the cohort's Monday, not from each user's signup; week 0 is
the cohort size by definition; weeks that have not happened yet are 0.

Events are reduced to distinct ``(user, day)`` pairs before the join with the
cohorts, so the join and the week arithmetic see at most one row per user and
active day, however many events a user sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plateflow.functions import idiv, monday_on_or_before, pct, sunday_week_label

WEEKS = range(1, 9)


def signup_day(clean_users: DataFrame) -> DataFrame:
    """``user_id`` and the signup day: date of ``signup_datetime``, else ``signup_date``."""
    day = F.coalesce(F.to_date(F.col("signup_datetime")), F.col("signup_date"))
    return clean_users.select("user_id", day.alias("signup_day"))


def assign_cohorts(clean_users: DataFrame) -> DataFrame:
    """Per user with a signup day: the cohort Monday and its week label."""
    days = signup_day(clean_users).filter(F.col("signup_day").isNotNull())
    monday = monday_on_or_before(F.col("signup_day"))
    return days.select(
        "user_id",
        monday.alias("cohort_start_date"),
        sunday_week_label(monday).alias("cohort_week"),
    )


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Users per cohort, active or not."""
    return cohorts.groupBy("cohort_start_date", "cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    ).select("cohort_week", "cohort_start_date", "cohort_size")


def active_days(timed_events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, activity_date)`` pairs of timed events."""
    return timed_events.select(
        "user_id", F.to_date("event_datetime").alias("activity_date")
    ).distinct()


def user_weeks(cohorts: DataFrame, days: DataFrame, weeks=WEEKS) -> DataFrame:
    """Distinct ``(user, cohort, week_index)`` with week_index in ``weeks``."""
    week_index = idiv(F.datediff(F.col("activity_date"), F.col("cohort_start_date")), 7)
    # datediff is negative before the cohort start; floor and truncation agree
    # on every kept value because only indexes 1..8 survive the filter.
    return (
        days.join(cohorts, on="user_id", how="inner")
        .filter(F.col("activity_date") >= F.col("cohort_start_date"))
        .select("user_id", "cohort_week", "cohort_start_date", week_index.cast("int").alias("week_index"))
        .filter(F.col("week_index").between(min(weeks), max(weeks)))
        .distinct()
    )


def cohort_activity(cohorts: DataFrame, timed_events: DataFrame) -> DataFrame:
    """Distinct active users per cohort and week index 1-8 (weeks from the cohort Monday)."""
    uw = user_weeks(cohorts, active_days(timed_events))
    return uw.groupBy("cohort_week", "cohort_start_date", "week_index").agg(
        F.count(F.lit(1)).alias("users_active")
    )


def retention_matrix(sizes: DataFrame, activity: DataFrame, with_week_zero: bool = True) -> DataFrame:
    """Pivot of active users per week onto the cohort sizes, with retention percentages."""
    wide = (
        activity.groupBy("cohort_start_date")
        .pivot("week_index", list(WEEKS))
        .agg(F.first("users_active"))
    )
    out = sizes.join(wide, on="cohort_start_date", how="left")
    active = [F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"week_{k}_active") for k in WEEKS]
    cols = ["cohort_week", "cohort_start_date", "cohort_size"]
    if with_week_zero:
        cols.append(F.col("cohort_size").alias("week_0_active"))
    out = out.select(*cols, *active)
    rates = [
        pct(F.col(f"week_{k}_active"), F.col("cohort_size")).cast(DecimalType(18, 2)).alias(
            f"week_{k}_retention_pct"
        )
        for k in WEEKS
    ]
    return out.select("*", *rates)


def cohort_retention(clean_users: DataFrame, timed_events: DataFrame) -> DataFrame:
    """The weekly retention matrix: size, active users for weeks 0-8 and percentages 1-8."""
    cohorts = assign_cohorts(clean_users)
    return retention_matrix(cohort_sizes(cohorts), cohort_activity(cohorts, timed_events))


def latest_cohorts(retention: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent cohorts (cohort start dates are unique)."""
    return retention.orderBy(F.col("cohort_start_date").desc()).limit(n)


def order_retention_cohorts(clean_orders: DataFrame) -> DataFrame:
    """Repeat-order retention: buyers by the week of their first successful order.

    A buyer is active in week k when they have a successful order on a day
    ``k`` whole weeks after the cohort Monday.
    """
    paid = clean_orders.filter((F.col("success") == 1) & F.col("order_datetime").isNotNull())
    days = paid.select("user_id", F.to_date("order_datetime").alias("activity_date")).distinct()
    anchor = days.groupBy("user_id").agg(F.min("activity_date").alias("anchor_day"))
    monday = monday_on_or_before(F.col("anchor_day"))
    cohorts = anchor.select(
        "user_id", monday.alias("cohort_start_date"), sunday_week_label(monday).alias("cohort_week")
    )
    activity = user_weeks(cohorts, days).groupBy("cohort_week", "cohort_start_date", "week_index").agg(
        F.count(F.lit(1)).alias("users_active")
    )
    return retention_matrix(cohort_sizes(cohorts), activity, with_week_zero=False)
