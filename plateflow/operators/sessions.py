"""Sessionization and session reports.

A user's visit ends after more than ``gap_minutes`` whole minutes of silence:
the gap is truncated to whole minutes before the comparison, so 30:59
continues a visit and 31:00 starts a new one. Events with equal timestamps are
ordered by event id. Visits have no maximum length and are not cut at
midnight.

Scale: a plain ``Window.partitionBy(user)`` puts every event of a user in one
task, and a single automated account can hold a large share of all events.
:func:`sessionize` therefore orders events only inside ``(user, half-hour)``
chunks and numbers sessions on a small per-chunk table (one row per active
user and half hour), so a heavy user is spread over as many tasks as it has
active half hours. The result is identical to the single-window definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import idiv, mean_of_counts, seconds_between

def gap_starts_session(prev, ts, gap_minutes: int):
    """True when ``prev`` is NULL or the whole-minute gap exceeds ``gap_minutes``."""
    return prev.isNull() | (seconds_between(prev, ts) >= (gap_minutes + 1) * 60)


def sessionize(
    timed_events: DataFrame, gap_minutes: int = 30, ts: str = "event_datetime", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Adds ``prev_event_dt``, ``is_new_session``, ``session_no`` and ``session_id_generated``.

    Input: events with a non-NULL ``ts``, ``user_id`` and ``event_id``.
    ``session_no`` counts session starts per user from 1; the generated id is
    ``<user_id>_<session_no>``. One output row per input event, with the columns ``keep`` as well.

    Events are cut into wall-clock chunks shorter than the gap (half hours for
    the default 30 minutes). Two events of one chunk are always closer than
    the gap, so a session can only start at the first event of a chunk. A
    small table with one row per (user, chunk) decides which chunks start a
    session and numbers them with a running sum; the events only need a
    window inside their own chunk for the previous timestamp.
    """
    t = F.col(ts)
    events = timed_events.withColumn("_chunk", wall_clock_chunk(t, gap_minutes))

    chunks = events.groupBy("user_id", "_chunk").agg(
        F.min(t).alias("_first_ts"), F.max(t).alias("_last_ts")
    )
    chunks = numbered_chunks(chunks, gap_minutes)

    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(ts, "event_id")
    events = events.withColumn("_local_prev", F.lag(t).over(in_chunk))
    joined = events.join(chunks, on=["user_id", "_chunk"], how="inner")
    first_in_chunk = F.col("_local_prev").isNull()
    session_no = F.col("_session_no").cast("long")
    return joined.select(
        *keep,
        "event_id",
        "user_id",
        "event_type",
        t.alias("event_datetime"),
        F.when(first_in_chunk, F.col("_prev_last")).otherwise(F.col("_local_prev")).alias("prev_event_dt"),
        F.when(first_in_chunk, F.col("_starts")).otherwise(F.lit(0)).cast("int").alias("is_new_session"),
        session_no.alias("session_no"),
        session_id(F.col("user_id"), session_no).alias("session_id_generated"),
    )


def numbered_chunks(chunks: DataFrame, gap_minutes: int) -> DataFrame:
    """Chunks of users' events with the number of the session that each belongs to.

    ``chunks`` have ``user_id``, ``_chunk``, ``_first_ts`` and ``_last_ts``. Adds
    ``_prev_last``, the time of the user's last event before, and ``_starts``, 1 where a session starts.
    """
    by_user = Window.partitionBy("user_id").orderBy("_chunk")
    return (
        chunks.withColumn("_prev_last", F.lag("_last_ts").over(by_user))
        .withColumn(
            "_starts",
            gap_starts_session(F.col("_prev_last"), F.col("_first_ts"), gap_minutes).cast("int"),
        )
        .withColumn(
            "_session_no",
            F.sum("_starts").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .select("user_id", "_chunk", "_prev_last", "_starts", "_session_no")
    )


def session_id(user_id: Column, session_no: Column) -> Column:
    return F.concat(user_id.cast("string"), F.lit("_"), session_no.cast("string"))


def chunk_minutes(gap_minutes: int) -> int:
    """Largest divisor of a day (in minutes) not above ``gap_minutes``, so chunks never span a gap."""
    for m in range(max(1, min(gap_minutes, 1440)), 0, -1):
        if 1440 % m == 0:
            return m
    return 1


def wall_clock_chunk(t: Column, gap_minutes: int) -> Column:
    """Number of the chunk that holds ``t``, counted since 1970 on the wall clock; no time zone is involved."""
    minutes = chunk_minutes(gap_minutes)
    return F.unix_date(F.to_date(t)) * (1440 // minutes) + idiv(F.hour(t) * 60 + F.minute(t), minutes)


def sessionize_by_window(timed_events: DataFrame, gap_minutes: int = 30, ts: str = "event_datetime") -> DataFrame:
    """The textbook definition with one window per user; used to check :func:`sessionize`."""
    t = F.col(ts)
    w = Window.partitionBy("user_id").orderBy(ts, "event_id")
    prev = F.lag(t).over(w)
    out = timed_events.withColumn("prev_event_dt", prev).withColumn(
        "is_new_session", gap_starts_session(F.col("prev_event_dt"), t, gap_minutes).cast("int")
    )
    out = out.withColumn(
        "session_no",
        F.sum("is_new_session").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"),
    )
    return out.select(
        "event_id", "user_id", "event_type", t.alias("event_datetime"), "prev_event_dt",
        "is_new_session", "session_no",
        F.concat(F.col("user_id").cast("string"), F.lit("_"), F.col("session_no").cast("string")).alias(
            "session_id_generated"
        ),
    )


def session_totals(clean_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row: ``events``, ``untimed_events`` (without a timestamp) and ``sessions``.

    Sessions are counted where they start, on one row per user and half hour, so
    events are neither numbered nor joined. Events without a timestamp form a row
    of their own per user, which comes first and starts nothing.
    """
    t = F.col("event_datetime")
    chunks = clean_events.groupBy("user_id", wall_clock_chunk(t, gap_minutes).alias("_chunk")).agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    before = F.lag("_last").over(Window.partitionBy("user_id").orderBy(F.col("_chunk").asc_nulls_first()))
    timed = F.col("_chunk").isNotNull()
    return chunks.withColumn("_before", before).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("events"),
        F.coalesce(F.sum(F.when(~timed, F.col("_n"))), F.lit(0)).alias("untimed_events"),
        F.count_if(timed & gap_starts_session(F.col("_before"), F.col("_first"), gap_minutes)).alias("sessions"),
    )


def session_summary(sessionized: DataFrame) -> DataFrame:
    """One row per generated session: user, number, start, end, length in seconds, events."""
    return (
        sessionized.groupBy("session_id_generated", "user_id", "session_no")
        .agg(
            F.min("event_datetime").alias("session_start"),
            F.max("event_datetime").alias("session_end"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "session_id_generated",
            "user_id",
            "session_no",
            "session_start",
            "session_end",
            seconds_between(F.col("session_start"), F.col("session_end")).cast("long").alias(
                "duration_seconds"
            ),
            "n_events",
        )
    )


def session_sizes(sessionized: DataFrame) -> DataFrame:
    """Events per generated session."""
    return (
        sessionized.filter(F.col("session_id_generated").isNotNull())
        .groupBy("user_id", "session_id_generated")
        .agg(F.count(F.lit(1)).alias("events_per_session"))
    )


def session_size_stats(sizes: DataFrame) -> DataFrame:
    """Mean (4 decimals, half away from zero) and maximum session size as metric rows."""
    agg = sizes.agg(
        F.sum("events_per_session").alias("_total"),
        F.count(F.lit(1)).alias("_n"),
        F.max("events_per_session").alias("_max"),
    )
    return agg.select(
        mean_of_counts(F.col("_total"), F.col("_n")).alias("events_per_session_avg"),
        F.col("_max").cast("decimal(24,4)").alias("events_per_session_max"),
    ).unpivot([], ["events_per_session_avg", "events_per_session_max"], "metric", "value")


def session_size_median(sizes: DataFrame) -> DataFrame:
    """Exact median session size: the mean of the two middle values for an even count.

    ``median`` keeps a value-to-count map per partition and merges them, so its
    state is bounded by the number of distinct sizes, not by the sessions.
    """
    med = sizes.agg(F.median("events_per_session").alias("_m"))
    return med.select(
        F.lit("events_per_session_median").alias("metric"),
        F.col("_m").cast("decimal(24,4)").alias("value"),
    )


def session_preview(sessionized: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` sessionized events by user, time and event id."""
    return sessionized.orderBy("user_id", "event_datetime", "event_id").limit(n).select(
        "user_id", "event_id", "event_type", "event_datetime", "prev_event_dt",
        "is_new_session", "session_no",
    )


def user_timeline(timed_events: DataFrame, user_id: int | None = None, n: int = 200) -> DataFrame:
    """One user's events with session ids in time order (default: the smallest user id), first ``n``.

    Only the chosen user's events are cut into sessions.
    """
    if user_id is None:
        chosen = timed_events.agg(F.min("user_id").alias("user_id"))
        rows = timed_events.join(chosen, on="user_id", how="left_semi")
    else:
        rows = timed_events.filter(F.col("user_id") == F.lit(user_id))
    return sessionize(rows).orderBy("event_datetime", "event_id").limit(n).select(
        "event_id", "user_id", "event_datetime", "event_type", "session_id_generated"
    )


def top_users_by_sessions(sessionized: DataFrame, k: int = 20) -> DataFrame:
    """Users with the most generated sessions; ties by user id."""
    per_user = sessionized.groupBy("user_id").agg(F.max("session_no").alias("sessions_count"))
    return per_user.orderBy(F.col("sessions_count").desc(), F.col("user_id")).limit(k).select(
        "user_id", F.col("sessions_count").cast("long").alias("sessions_count")
    )


def session_overview(totals: DataFrame) -> DataFrame:
    """Total clean events, generated sessions and events per session (4 decimals), from :func:`session_totals`."""
    return totals.select(
        F.col("events").alias("total_events"),
        F.col("sessions").alias("total_sessions"),
        mean_of_counts(F.col("events"), F.col("sessions")).alias("avg_events_per_session"),
    )


def session_gap_sensitivity(sessionized: DataFrame, gaps_minutes: tuple[int, ...] = (5, 10, 15, 20, 30, 45, 60, 90, 120)) -> DataFrame:
    """Sessions and events per session for several visit timeouts, in one pass.

    Every event's gap to the user's previous event is already known
    (``prev_event_dt``), whatever timeout cut the sessions. With a timeout of
    ``g`` minutes a session starts at each user's first event and at each gap
    of more than ``g`` whole minutes, so one aggregation over the gaps counts
    the sessions for every timeout at once.
    """
    gap = seconds_between(F.col("prev_event_dt"), F.col("event_datetime"))
    first = F.col("prev_event_dt").isNull()
    counts = sessionized.agg(
        F.count(F.lit(1)).alias("_events"),
        *[
            F.count_if(first | (gap >= (g + 1) * 60)).cast("long").alias(f"_g{g}")
            for g in gaps_minutes
        ],
    )
    rows = F.array(*[
        F.struct(F.lit(g).alias("gap_minutes"), F.col(f"_g{g}").alias("sessions")) for g in gaps_minutes
    ])
    return counts.select("_events", F.inline(rows)).select(
        "gap_minutes",
        "sessions",
        mean_of_counts(F.col("_events"), F.col("sessions")).alias("avg_events_per_session"),
    )
