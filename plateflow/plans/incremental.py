"""Incremental maintenance: fold newly landed rows into the derived tables.

The streaming jobs work as follows. A batch of
newly landed raw rows (users, events, orders) is appended to a landed store.
The users those rows touch are the only ones whose clean rows, sessions and
first stages can change, so only they are recomputed, from all their landed
rows (a late event can merge or split sessions anywhere in a user's history).
Daily activity is a sum over users: it changes by what the recomputed users
count for now, less what they counted for before. What each user counts for on each
day is kept in ``user_activity``, so that no earlier event is read for it. Daily KPIs are recomputed for
every day these users touch, before or after the change. Both cover days reached by late rows.

Tables keyed by user are cut into buckets of users. A batch writes only the rows of the
users it touches, under ``<state>/<table>/v=<version>/bucket=<n>``. They replace what
earlier versions hold of these users, who are listed in ``<state>/changed_users``. A
bucket in many parts is written anew as a whole. Then the batch records its version in
``<state>/_versions``, with the parts of every table. A batch that stops midway leaves its version
unrecorded, and repeating it rewrites the same folders; a batch repeated after
it completed finds no new rows beyond what the state already holds and leaves
the results unchanged. A job never writes over a folder it reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from plateflow.operators import funnel, ingest, metrics, sessions
from plateflow.plans.clickstream import Clickstream
from plateflow.sources.schemas import SCHEMAS
from plateflow.sources.store import join_path, list_names, path_exists

LANDED = ("app_users", "app_events", "food_orders")
#: A version's number of user buckets, and per table its schema, the last version with rows in each
#: bucket, and all versions that a bucket consists of, with whether they have rows in it.
VERSION_SCHEMA = ("version string, buckets int, tables map<string, struct<schema: string, versions: array<string>, "
                  "parts: array<array<struct<version: string, filled: boolean>>>>>")
#: A bucket in so many parts is written anew as a whole.
MAX_PARTS = 16
CHANGED_USERS = "changed_users"


@dataclass
class StateFolder:
    """Versioned derived tables under one folder, those with a ``user_id`` in buckets of users.

    ``buckets`` counts for a new state; an existing one keeps its number.
    """

    spark: SparkSession
    folder: str
    buckets: int = 16
    _tables: dict[str, tuple[str, list[str]]] | None = None
    _parts: dict[str, list[list[tuple[str, bool]]]] = field(default_factory=dict)

    @property
    def versions_path(self) -> str:
        return join_path(self.folder, "_versions")

    def latest(self) -> str | None:
        """The last recorded version, whose tables are read from now on, or None before the first batch.

        An unreadable record raises.
        """
        self._tables, self._parts = {}, {}
        if not path_exists(self.spark, self.versions_path):
            return None
        last = self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path).orderBy(F.desc("version")).first()
        self.buckets = last.buckets
        for name, table in last.tables.items():
            self._tables[name] = (table.schema, list(table.versions))
            parts = table.parts or [[(v, True)] if v else [] for v in table.versions]
            self._parts[name] = [[(version, filled) for version, filled in of_bucket] for of_bucket in parts]
        return last.version

    def written_by(self, name: str, version: str) -> bool:
        """Whether ``version`` is the last that has rows of the small table ``name``."""
        return name in self._tables and self._tables[name][1] == [version]

    def bucket_of(self, user_id: Column) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(user_id), F.lit(self.buckets)), F.lit(0)).cast("int")

    def table(self, name: str, buckets: list[int] | None = None, users: DataFrame | None = None) -> DataFrame | None:
        """A table as it stands, or only some buckets of it; None if no batch has written it.

        With ``users``, which has distinct ids in ``user_id``, only their rows.
        """
        if self._tables is None:
            self.latest()
        if name not in self._tables:
            return None
        columns = StructType.fromJson(json.loads(self._tables[name][0]))
        parts = {b: of_bucket for b, of_bucket in enumerate(self._parts[name]) if buckets is None or b in buckets}
        rows = self._read(name, columns, [(v, b) for b, of_bucket in parts.items() for v, filled in of_bucket if filled])
        if rows is None:
            return self.spark.createDataFrame([], columns)
        changes = self._read(CHANGED_USERS, StructType([StructField("user_id", LongType())]),
                             [(v, b) for b, of_bucket in parts.items() for v, _ in of_bucket[1:]])
        if changes is not None:
            # Only the last version that touched a user has the user's rows as they stand.
            last = changes.groupBy("user_id").agg(F.max("v").alias("_last"))
            last = last if users is None else users.join(last, "user_id", "left")
            rows = rows.join(last, "user_id", "left" if users is None else "inner").filter("_last is null or v >= _last")
        elif users is not None:
            rows = rows.join(users, "user_id", "left_semi")
        return rows.select(*columns.fieldNames())

    def _read(self, name: str, columns: StructType, parts: list[tuple[str, int]]) -> DataFrame | None:
        """The rows in the given versions and buckets with their version ``v``, or None without any such part."""
        if not parts:
            return None
        of_version: dict[str, list[int]] = {}
        for version, bucket in parts:
            of_version.setdefault(version, []).append(bucket)
        path = join_path(self.folder, name)
        schema = StructType([*columns.fields, StructField("v", StringType()), StructField("bucket", IntegerType())])
        rows = self.spark.read.schema(schema).option("basePath", path).parquet(*[join_path(path, f"v={v}") for v in of_version])
        wanted = [(F.col("v") == v) & F.col("bucket").isin(found) for v, found in of_version.items()]
        return rows.filter(reduce(Column.__or__, wanted))

    def change(self, version: str, users: DataFrame) -> tuple[DataFrame, list[int]]:
        """Store which users a batch touches; returns them, and their buckets."""
        path = join_path(self.folder, CHANGED_USERS, f"v={version}")
        users.select("user_id", self.bucket_of(F.col("user_id")).alias("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        touched = sorted(int(name.split("=")[1]) for name in list_names(self.spark, path) if name.startswith("bucket="))
        if not touched:
            return self.spark.createDataFrame([], "user_id bigint"), []
        return self.spark.read.schema("user_id bigint").parquet(*[join_path(path, f"bucket={b}") for b in touched]), touched

    def landed(self, name: str, buckets: list[int]) -> DataFrame:
        """Landed raw rows of table ``name`` in the given buckets (every recorded or pending batch)."""
        parts = [StructField("batch", StringType(), True), StructField("bucket", IntegerType(), True)]
        schema = StructType(list(SCHEMAS[name].fields) + parts)
        path = join_path(self.folder, "landed", name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        rows = self.spark.read.schema(schema).parquet(path)
        return rows.filter(F.col("bucket").isin(buckets)).drop("batch", "bucket")

    def merge(self, name: str, version: str, fresh: DataFrame, users: DataFrame, buckets: list[int]) -> DataFrame:
        """Replace the rows of ``users``, whom :meth:`change` has stored and who lie in ``buckets``, by ``fresh``.

        Returns ``fresh`` as it was written.
        """
        crowded = [b for b in buckets if name in self._parts and len(self._parts[name][b]) >= MAX_PARTS]
        if crowded:
            old = self.table(name, crowded)
            fresh = fresh.select(*old.columns).unionByName(old.join(users, on="user_id", how="left_anti"))
        self._write(name, version, fresh, buckets, crowded)
        filled = [(version, b) for b in buckets if self._parts[name][b][-1][1]]
        rows = self._read(name, fresh.schema, filled)
        if rows is None:
            return self.spark.createDataFrame([], fresh.schema)
        rows = rows.select(*fresh.columns)
        return rows.join(users, on="user_id", how="left_semi") if crowded else rows

    def rebuild(self, name: str, version: str, df: DataFrame) -> DataFrame:
        """Write a table that is kept by user anew for all users; returns it."""
        every = list(range(self.buckets))
        self._write(name, version, df, every, every)
        return self.table(name)

    def write(self, name: str, version: str, df: DataFrame) -> DataFrame:
        """Write a small table, which isn't kept by user, anew; returns it."""
        self._write(name, version, df, None, [0])
        return self.table(name)

    def _write(self, name: str, version: str, df: DataFrame, buckets: list[int] | None, anew: list[int]) -> None:
        of_row = F.lit(0) if buckets is None else self.bucket_of(F.col("user_id"))
        path = join_path(self.folder, name, f"v={version}")
        # Rows of a bucket are brought together, but a bucket with a very heavy user is written by several tasks.
        df.withColumn("bucket", of_row).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = list_names(self.spark, path)
        size = 1 if buckets is None else self.buckets
        _, versions = self._tables.get(name, ("", [""] * size))
        parts = self._parts.setdefault(name, [[] for _ in range(size)])
        for b in [0] if buckets is None else buckets:
            parts[b] = ([] if b in anew else parts[b]) + [(version, f"bucket={b}" in written)]
            versions[b] = max((v for v, filled in parts[b] if filled), default="")
        self._tables[name] = (df.schema.json(), versions)

    def land(self, name: str, batch: str, rows: DataFrame) -> DataFrame:
        """Stores a batch of raw rows and returns them as stored; rewriting the same batch replaces it."""
        path = join_path(self.folder, "landed", name, f"batch={batch}")
        rows.select(*SCHEMAS[name].fieldNames(), self.bucket_of(F.col("user_id")).alias("bucket")).write.mode(
            "overwrite").partitionBy("bucket").parquet(path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def record(self, version: str) -> None:
        """Make the tables as written so far the current ones."""
        tables = {name: (schema, versions, self._parts[name]) for name, (schema, versions) in (self._tables or {}).items()}
        row = (version, self.buckets, tables)
        self.spark.createDataFrame([row], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self.versions_path)


def _users_of(frames: dict[str, DataFrame]) -> DataFrame:
    ids = [df.select("user_id") for df in frames.values()]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.filter(F.col("user_id").isNotNull()).distinct()


def _days_of(df: DataFrame, ts: str) -> DataFrame:
    return df.select(F.to_date(ts).alias("activity_date")).filter(F.col("activity_date").isNotNull())


ALL_OUTPUTS = ("session_summary", "user_first_stages", "daily_activity", "daily_kpis", "anomaly_alerts")


def fold_batch(
    state: StateFolder, version: str, new_rows: dict[str, DataFrame], restaurants: DataFrame,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
) -> str:
    """Folds one batch of raw rows into the state and records ``version``.

    ``new_rows`` maps landing table names (app_users, app_events, food_orders)
    to the batch's raw rows; missing tables mean no new rows. ``outputs``
    names the maintained result tables; clean users, clean orders and
    sessionized events are kept as their inputs. The batch is appended to the
    state's own landed store, as a stream requires.
    """
    spark = state.spark
    previous = state.latest()
    if previous is not None and version <= previous:
        # Already folded in: a repeated batch changes nothing.
        return previous
    # The batch's users are found in the landed files, of which only the ids are read, not by computing the rows again.
    batch = {name: state.land(name, version, new_rows[name]) for name in LANDED if name in new_rows}
    affected, touched_buckets = state.change(version, _users_of(batch) if batch else spark.createDataFrame([], "user_id bigint"))

    old_users, old_orders, old_sessionized, old_days = (
        state.table(name, touched_buckets, affected)
        for name in ("clean_users", "clean_orders", "sessionized_events", "user_activity"))
    old_daily = state.table("daily_activity") if previous and state.written_by("daily_activity", previous) else None

    def merge(name: str, fresh: DataFrame) -> DataFrame:
        return state.merge(name, version, fresh, affected, touched_buckets)

    # Recompute the affected users from all their landed rows. Events and orders of
    # others go when they are matched with the affected users' profiles. Each table is
    # read back from what was written, so that no later one computes it again.
    landed = {name: state.landed(name, touched_buckets) for name in LANDED}
    if "app_users" in batch or old_users is None:
        users = ingest.clean_users(landed["app_users"].join(affected, on="user_id", how="left_semi"))
    else:
        users = old_users  # no profile has landed
    part = Clickstream.from_frames(spark, restaurants=restaurants, clean_users=merge("clean_users", users))
    part.use("clean_orders", merge("clean_orders", ingest.clean_orders(landed["food_orders"], part.clean_users, restaurants)))
    # Events are cut into sessions in two passes, and counted by day; lost blocks are recomputed from lineage.
    events = ingest.clean_events(landed["app_events"], part.clean_users, restaurants).select(
        "event_id", "user_id", "event_type", "event_datetime").cache()
    part.use("clean_events", events)
    part.use("sessionized_events", merge("sessionized_events", part.sessionized))
    if "user_first_stages" in outputs:
        merge("user_first_stages", funnel.user_first_stages(
            part.clean_users, funnel.first_stage_times(part.sessionized), funnel.first_successful_order(part.clean_orders)))
    if "session_summary" in outputs:
        merge("session_summary", sessions.session_summary(part.sessionized))

    if {"daily_activity", "anomaly_alerts"} & set(outputs):
        if old_daily is None or old_days is None:
            every_event = state.table("sessionized_events")
            counted = state.rebuild("user_activity", version, metrics.daily_activity(every_event, keep=("user_id",))).drop("user_id")
        else:
            days = merge("user_activity", metrics.daily_activity(part.timed_events, keep=("user_id",)))
            counted = _changed_days(old_daily, old_days, days)
        daily = state.write("daily_activity", version, _day_sums(counted))
        if "anomaly_alerts" in outputs:
            # Baselines reach seven rows back, so alerts are rederived from the whole
            # day table (one row per day) on every batch; late rows can add or withdraw them.
            flags = metrics.daily_anomaly_flags(metrics.daily_baselines(daily))
            state.write("anomaly_alerts", version, metrics.anomaly_alerts(flags))
    events.unpersist()

    if "daily_kpis" in outputs:
        # Days touched by the affected users, before and after the batch.
        touched = [
            (old_sessionized, "event_datetime"), (part.sessionized, "event_datetime"),
            (_signup_ts(old_users), "signup_datetime"), (_signup_ts(part.clean_users), "signup_datetime"),
            (old_orders, "order_datetime"), (part.clean_orders, "order_datetime"),
        ]
        kpi_days = reduce(DataFrame.unionByName, [_days_of(df, ts) for df, ts in touched if df is not None]).distinct().cache()

        def on_days(name: str, day: Column) -> DataFrame:
            return state.table(name).join(kpi_days, day == kpi_days.activity_date, "left_semi")

        fresh_kpis = metrics.daily_kpis(
            on_days("clean_users", F.coalesce(F.to_date("signup_datetime"), F.col("signup_date"))),
            on_days("sessionized_events", F.to_date("event_datetime")),
            on_days("clean_orders", F.to_date("order_datetime")),
        )
        _merge_days(state, "daily_kpis", version, kpi_days, fresh_kpis)
        kpi_days.unpersist()
    state.record(version)
    return version


def _changed_days(daily: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts that add up to the day totals after some users counted for ``before`` and now count for ``after``."""
    less = before.select("activity_date", *[(-F.col(c)).alias(c) for c in daily.columns if c != "activity_date"])
    return daily.unionByName(less).unionByName(after.select(*daily.columns))


def _day_sums(counted: DataFrame) -> DataFrame:
    """Totals by day; days without events go."""
    counts = [c for c in counted.columns if c != "activity_date"]
    sums = counted.groupBy("activity_date").agg(*[F.sum(c).alias(c) for c in counts])
    return sums.filter("total_events > 0").select(*counted.columns)


def _signup_ts(users: DataFrame | None) -> DataFrame | None:
    """Users with the timestamp whose date is their signup day."""
    if users is None:
        return None
    day = F.coalesce(F.to_date("signup_datetime"), F.col("signup_date"))
    return users.select("user_id", F.to_timestamp_ntz(day).alias("signup_datetime"))


def _merge_days(state: StateFolder, name: str, version: str, days: DataFrame, fresh: DataFrame) -> DataFrame:
    old = state.table(name)
    if old is None:
        return state.write(name, version, fresh)
    kept = old.join(days, on="activity_date", how="left_anti")
    return state.write(name, version, kept.unionByName(fresh.select(*old.columns)))
