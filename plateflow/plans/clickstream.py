"""The derived tables of one landing folder, built lazily as one Spark plan.

:class:`Clickstream` names every intermediate result once (clean tables,
sessions, first stages, segments, cohorts, daily series) so queries and jobs
compose them without repeating the chain. Nothing is computed until an action
runs; within one action Spark reuses identical exchanges.

Alternatively a :class:`Clickstream` can start from already written clean
tables (:meth:`from_clean`), which is how the stage jobs chain: each stage reads
the tables the previous stage wrote instead of re-deriving them from raw rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import cohorts, funnel, ingest, metrics, segments, sessions
from plateflow.sources.raw import RawTables
from plateflow.sources.store import join_path, read_table


class Clickstream:
    """Lazily derived DataFrames over the landing tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self.raw = RawTables(spark, folder) if folder is not None else None
        self._given: dict[str, DataFrame] = {}

    @classmethod
    def from_clean(cls, spark: SparkSession, clean_folder: str) -> "Clickstream":
        """Start from clean tables written by the landing job under ``clean_folder``."""
        cs = cls(spark, None)
        for name in ("clean_users", "clean_events", "clean_orders", "restaurants"):
            cs._given[name] = read_table(spark, join_path(clean_folder, name))
        return cs

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Clickstream":
        """Start from given DataFrames (clean_users, clean_events, clean_orders, restaurants...)."""
        cs = cls(spark, None)
        cs._given.update(frames)
        return cs

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Take ``df`` as the table ``name`` instead of deriving it; returns ``df``.

        Tables built before are forgotten, so what follows from ``name`` is built on ``df``.
        """
        self._given[name] = df
        for built in [k for k in self.__dict__ if isinstance(getattr(type(self), k, None), cached_property)]:
            del self.__dict__[built]
        return df

    def _get(self, name: str, build) -> DataFrame:
        return self._given[name] if name in self._given else build()

    # --- clean tables ---------------------------------------------------------------

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._get("restaurants", lambda: self.raw.restaurants)

    @cached_property
    def clean_users(self) -> DataFrame:
        return self._get("clean_users", lambda: ingest.clean_users(self.raw.users))

    @cached_property
    def clean_events(self) -> DataFrame:
        return self._get(
            "clean_events", lambda: ingest.clean_events(self.raw.events, self.clean_users, self.restaurants)
        )

    @cached_property
    def clean_orders(self) -> DataFrame:
        return self._get(
            "clean_orders", lambda: ingest.clean_orders(self.raw.orders, self.clean_users, self.restaurants)
        )

    @cached_property
    def paid_orders(self) -> DataFrame:
        """Successful orders with a known time."""
        return self.clean_orders.filter((F.col("success") == 1) & F.col("order_datetime").isNotNull())

    @cached_property
    def timed_events(self) -> DataFrame:
        return self.clean_events.filter(F.col("event_datetime").isNotNull())

    # --- sessions and funnel --------------------------------------------------------

    @cached_property
    def sessionized(self) -> DataFrame:
        return self._get("sessionized_events", lambda: sessions.sessionize(self.timed_events))

    @cached_property
    def session_totals(self) -> DataFrame:
        return sessions.session_totals(self.clean_events)

    @cached_property
    def session_sizes(self) -> DataFrame:
        return sessions.session_sizes(self.sessionized)

    @cached_property
    def first_stage_times(self) -> DataFrame:
        return funnel.first_stage_times(self.timed_events)

    @cached_property
    def first_successful_order(self) -> DataFrame:
        return funnel.first_successful_order(self.clean_orders)

    @cached_property
    def user_first_stages(self) -> DataFrame:
        return self._get(
            "user_first_stages",
            lambda: funnel.user_first_stages(
                self.clean_users, self.first_stage_times, self.first_successful_order
            ),
        )

    def funnel_summary(self, snapshot_date: Column | None = None) -> DataFrame:
        if "funnel_summary" in self._given:
            return self._given["funnel_summary"]
        return funnel.funnel_summary(
            self.user_first_stages, snapshot_date if snapshot_date is not None else self.snapshot_date()
        )

    def snapshot_date(self) -> Column:
        """Default snapshot date: the day of the latest landed row among the events.

        A scalar subquery over the data, so reruns on the same input agree and
        nothing depends on the wall clock.
        """
        if self.raw is not None:
            src = self.raw.events.select(F.to_date(F.max("loaded_at")))
        else:
            src = self.clean_events.select(F.max(F.to_date("event_datetime")))
        return src.scalar()

    def created_at(self) -> Column:
        """Default insight timestamp: the latest landed event row (data time, not wall clock)."""
        if self.raw is not None:
            return self.raw.events.select(F.max("loaded_at")).scalar()
        return self.clean_events.select(F.max("event_datetime")).scalar()

    # --- cohorts and segments -------------------------------------------------------

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.assign_cohorts(self.clean_users)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return self._get(
            "cohort_retention",
            lambda: cohorts.retention_matrix(
                cohorts.cohort_sizes(self.cohorts), cohorts.cohort_activity(self.cohorts, self.timed_events)
            ),
        )

    @cached_property
    def user_segments(self) -> DataFrame:
        return self._get(
            "user_segments", lambda: segments.user_segments(self.clean_users, self.user_first_stages)
        )

    @cached_property
    def segment_funnel(self) -> DataFrame:
        return segments.segment_funnel(self.user_segments)

    @cached_property
    def segment_revenue(self) -> DataFrame:
        return segments.segment_revenue(self.user_segments, self.clean_orders)

    @cached_property
    def device_revenue(self) -> DataFrame:
        return segments.device_revenue(self.user_segments, self.clean_orders)

    @cached_property
    def segment_daily_metrics(self) -> DataFrame:
        return self._get(
            "segment_daily_metrics", lambda: segments.segment_daily_metrics(self.user_segments, self.clean_orders)
        )

    # --- daily series ---------------------------------------------------------------

    @cached_property
    def daily_activity(self) -> DataFrame:
        return self._get("daily_activity", lambda: metrics.daily_activity(self.timed_events))

    @cached_property
    def daily_baselines(self) -> DataFrame:
        return metrics.daily_baselines(self.daily_activity)

    @cached_property
    def daily_anomaly_flags(self) -> DataFrame:
        return metrics.daily_anomaly_flags(self.daily_baselines)

    @cached_property
    def segment_baselines(self) -> DataFrame:
        return metrics.segment_baselines(self.segment_daily_metrics)

    @cached_property
    def segment_anomaly_flags(self) -> DataFrame:
        return metrics.segment_anomaly_flags(self.segment_baselines)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return metrics.daily_kpis(
            self.clean_users, self.timed_events, self.clean_orders, totals=self._given.get("day_totals")
        )

    @cached_property
    def kpi_baselines(self) -> DataFrame:
        return metrics.kpi_baselines(self.daily_kpis)

    @cached_property
    def kpi_deviations(self) -> DataFrame:
        return metrics.kpi_deviations(self.kpi_baselines)

    @cached_property
    def segment_deviations(self) -> DataFrame:
        return metrics.segment_deviations(self.user_segments, self.clean_orders)
