"""Landing-to-clean operators: key enforcement, orphan removal, label cleaning.

The raw tables arrive with repeated keys (exact copies, re-deliveries and
conflicting later copies), orphans and spelling variants. These operators turn
them into one row per key with cleaned labels and combined timestamps.

Deduplication ranks the copies of a key by ``loaded_at`` and keeps the first. Each
task drops all but its own first copy before the shuffle, so a key with millions
of copies never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions import combine_datetime, normalize_code, normalize_label, valid_clock
from plateflow.sources.schemas import EVENTS_SPEC, ORDERS_SPEC, USERS_SPEC, WRONG_FIELDS, TableSpec

LOADED_AT = "loaded_at"

# Largest number of identical dropped rows one task expands at a time.
COPY_BLOCK = 100_000


def keep_first_loaded(
    df: DataFrame, key: str, order_col: str | Column = LOADED_AT, per: tuple[str, ...] = ()
) -> DataFrame:
    """One row per non-NULL ``key``: the row with the smallest ``order_col``. Groups of equal ``per`` are kept apart.

    Rows equal in key and ``order_col`` are copies, so the choice is determined.
    Spark keeps one row per key in each task before the shuffle, so a key with
    many copies stays small, and it reads only the columns that are used later.
    """
    first = Window.partitionBy(*per, key).orderBy(order_col)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_place", F.row_number().over(first))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def rows_of_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs more than once, and the few whose key shares its hash with another.

    Only hashes are counted, and each task holds just the repeated ones while the
    rows pass by, so wide rows take no memory.
    """
    rows = df.filter(F.col(key).isNotNull()).withColumn("_hash", F.xxhash64(key))
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash")
    return rows.join(repeated.hint("shuffle_hash"), on="_hash", how="left_semi").select(*df.columns)


def repeated_rows(df: DataFrame, key: str, order_col: str = LOADED_AT) -> DataFrame:
    """Rows dropped by :func:`keep_first_loaded`, one output row per dropped row.

    Adds ``kept_<order_col>`` (the surviving row's value) and ``conflicting``
    (true when the dropped row differs from the kept one in any column other
    than ``order_col``; NULL equals NULL). Identical rows are first collapsed
    with a count, so a key with many exact copies costs one row per distinct
    version until the final expansion.
    """
    cols = df.columns
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    # The kept row is the earliest distinct version, so it is found among the
    # (already collapsed) versions instead of shuffling every raw row again.
    kept = keep_first_loaded(versions.drop("_copies"), key, order_col)
    kept = kept.select(key, *[F.col(c).alias(f"_k_{c}") for c in cols if c != key])
    joined = versions.join(kept, on=key, how="inner")
    content = [c for c in cols if c not in (key, order_col)]
    same_content = reduce(
        lambda acc, c: acc & _same(F.col(c), F.col(f"_k_{c}")), content, F.lit(True)
    )
    is_kept_version = same_content & _same(F.col(order_col), F.col(f"_k_{order_col}"))
    dropped_copies = F.when(is_kept_version, F.col("_copies") - 1).otherwise(F.col("_copies"))
    # Expand counts back to rows in two steps: first into blocks of at most
    # COPY_BLOCK rows, spread over tasks by a shuffle of the (small) block rows,
    # then into single rows, so a version with millions of copies is not
    # expanded by one task.
    dropped = F.col("_dropped")
    blocks = F.sequence(F.lit(0), ((dropped - 1) / F.lit(COPY_BLOCK)).cast("int"))
    return (
        joined.withColumn("_dropped", dropped_copies)
        .filter(dropped > 0)
        .withColumn("_block", F.explode(blocks))
        .withColumn("_in_block", F.least(F.lit(COPY_BLOCK), dropped - F.col("_block") * COPY_BLOCK))
        .repartition(key, "_block")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_in_block").cast("int"))))
        .select(
            *cols,
            F.col(f"_k_{order_col}").alias(f"kept_{order_col}"),
            (~same_content).alias("conflicting"),
        )
    )


def clean_users(app_users: DataFrame) -> DataFrame:
    """One row per user id: the earliest-loaded profile, labels normalised, timestamps combined."""
    return tidy_users(keep_first_loaded(app_users, "user_id"))


def tidy_users(profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles with normalised labels and combined timestamps, and the columns ``keep``."""
    return profiles.select(
        *keep,
        "user_id",
        "signup_date",
        "signup_time",
        *[normalize_label(F.col(c)).alias(c) for c in ("device", "acquisition_channel")],
        "age",
        *[normalize_label(F.col(c)).alias(c) for c in ("gender", "city")],
        "churn_7d",
        "first_order_date",
        "first_order_time",
        combine_datetime(F.col("signup_date"), F.col("signup_time")).alias("signup_datetime"),
        combine_datetime(F.col("first_order_date"), F.col("first_order_time")).alias(
            "first_order_datetime"
        ),
    )


def known_restaurant_rows(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Rows whose ``restaurant_id`` is NULL or names a catalogue restaurant.

    A left join to the distinct catalogue ids plus a filter, one pass. The
    catalogue is small, so the planner broadcasts it when its measured size
    allows; otherwise AQE splits the partition of NULL keys.
    """
    ids = restaurants.select("restaurant_id").distinct().withColumn("_known", F.lit(True))
    return (
        df.join(ids, on="restaurant_id", how="left")
        .filter(F.col("restaurant_id").isNull() | F.col("_known"))
        .select(*df.columns)
    )


def known_user_rows(df: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Rows whose ``user_id`` is a clean user (NULL ids never match)."""
    return df.join(users_clean.select("user_id"), on="user_id", how="left_semi")


def clean_events(app_events: DataFrame, users_clean: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per event id among events of known users and restaurants.

    Orphans are removed before deduplication, so an orphaned early copy
    yields to a valid later one.
    """
    valid = known_restaurant_rows(known_user_rows(app_events, users_clean), restaurants)
    return tidy_events(keep_first_loaded(valid, "event_id"))


def tidy_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events with normalised types and combined timestamps, and the columns ``keep``."""
    return events.select(
        *keep,
        "event_id",
        "user_id",
        normalize_code(F.col("event_type")).alias("event_type"),
        "event_date",
        "event_time",
        "session_id",
        "restaurant_id",
        "product_price",
        "quantity",
        combine_datetime(F.col("event_date"), F.col("event_time")).alias("event_datetime"),
    )


def clean_orders(food_orders: DataFrame, users_clean: DataFrame, restaurants: DataFrame) -> DataFrame:
    """One row per order id among orders of known users and restaurants.

    The first-loaded row wins, so a later status correction is ignored.
    """
    valid = known_restaurant_rows(known_user_rows(food_orders, users_clean), restaurants)
    return tidy_orders(keep_first_loaded(valid, "order_id"))


def tidy_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders with normalised payment methods and combined timestamps, and the columns ``keep``."""
    return orders.select(
        *keep,
        "order_id",
        "user_id",
        "order_date",
        "order_time",
        "restaurant_id",
        "order_value",
        normalize_code(F.col("payment_method")).alias("payment_method"),
        "items_count",
        "delivery_time_min",
        "success",
        combine_datetime(F.col("order_date"), F.col("order_time")).alias("order_datetime"),
    )


# --- removal reasons -------------------------------------------------------------

NULL_KEY, ORPHAN, REPEATED_KEY, KEPT = "null_key", "orphan", "repeated_key", "kept"

#: A key with more copies than this has them dealt into groups, before the firsts of the groups are compared.
MANY_COPIES, COPY_GROUPS = 10_000, 64


def mark_rows(
    df: DataFrame, key: str, users_clean: DataFrame | None = None, restaurants: DataFrame | None = None,
    order_col: str = LOADED_AT,
) -> DataFrame:
    """Every raw row with its ``fate``: ``kept``, or why it goes (``null_key``, ``orphan``, ``repeated_key``).

    ``orphan`` means a NULL or unknown ``user_id`` or an unknown non-NULL
    ``restaurant_id``. Of the others, the first-loaded row of each key is kept, as by
    :func:`keep_first_loaded`; without ``order_col`` all are. Rows are brought together
    by key once. Only the copies of a key with very many are first ranked in groups and
    then the groups' firsts with each other, so that such a key is no single task.
    """
    def with_fate(rows: DataFrame) -> DataFrame:
        orphan = F.lit(False)
        if users_clean is not None:
            uid = users_clean.select("user_id").distinct().withColumn("_user_known", F.lit(True))
            rows = rows.join(uid, on="user_id", how="left")
            orphan = orphan | F.col("_user_known").isNull()
        if restaurants is not None:
            rid = restaurants.select("restaurant_id").distinct().withColumn("_rest_known", F.lit(True))
            rows = rows.join(rid, on="restaurant_id", how="left")
            orphan = orphan | (F.col("restaurant_id").isNotNull() & F.col("_rest_known").isNull())
        fate = F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(orphan, F.lit(ORPHAN)).otherwise(F.lit(KEPT))
        return rows.select(*df.columns, fate.alias("fate"))

    def ranked(rows: DataFrame, *groups: str) -> DataFrame:
        """Of the rows still kept, only the first of each key (and group) stays so."""
        place = F.row_number().over(Window.partitionBy(key, "fate", *groups).orderBy(order_col))
        later = (F.col("fate") == KEPT) & (F.col("_place") > 1)
        return rows.withColumn("_place", place).withColumn("fate", F.when(later, F.lit(REPEATED_KEY)).otherwise(F.col("fate")))

    if order_col not in df.columns:
        return with_fate(df)
    # Hashes of keys with many copies; NULL keys share one. They are at most a MANY_COPIES-th of the rows.
    copies = df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    many = F.broadcast(copies.filter(F.col("_n") > MANY_COPIES).select("_hash"))
    has_many = F.xxhash64(key) == F.col("_hash")
    few = ranked(with_fate(df.join(many, has_many, "left_anti")))
    dealt = with_fate(df.join(many, has_many, "left_semi")).withColumn(
        "_group", F.pmod(F.monotonically_increasing_id(), F.lit(COPY_GROUPS)))
    # What is still kept comes together; all other rows are settled and stay where they are.
    firsts = ranked(dealt, "_group").withColumn("_group", F.when(F.col("fate") == KEPT, F.lit(-1)).otherwise(F.col("_group")))
    names = [*df.columns, "fate"]
    return few.select(*names).unionByName(ranked(firsts, "_group").select(*names))


# --- column rules ----------------------------------------------------------------


def rule_violations(df: DataFrame, spec: TableSpec, misfits: Column | None = None) -> Column:
    """Sorted, comma-joined list of broken rules (``col:null``, ``col:width``, ``col:time``).

    NULL when the row breaks none. Widths count characters; the empty string
    is not NULL; time and width rules apply to non-NULL values. ``misfits`` is an
    array of faults found earlier (``col:type``, ``record:fields``), which are listed
    too; a value that is missing because of one isn't reported as NULL as well.
    """
    checks: list[Column] = []
    for c in spec.required:
        missing = F.col(c).isNull()
        if misfits is not None:
            missing &= ~F.arrays_overlap(misfits, F.array(F.lit(f"{c}:type"), F.lit(WRONG_FIELDS)))
        checks.append(F.when(missing, F.lit(f"{c}:null")))
    for c, width in spec.widths.items():
        checks.append(F.when(F.char_length(F.col(c)) > width, F.lit(f"{c}:width")))
    for c in spec.clock:
        if c in df.columns:
            checks.append(
                F.when(F.col(c).isNotNull() & ~valid_clock(F.col(c)), F.lit(f"{c}:time"))
            )
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    broken = F.array_sort(broken if misfits is None else F.concat(broken, misfits))
    return F.when(F.size(broken) > 0, F.array_join(broken, ","))


def key_text(df: DataFrame, key: str) -> Column:
    """The key as text (decimal for numeric keys)."""
    return F.col(key).cast("string")


def invalid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows breaking at least one declared rule: table_name, row_key, loaded_at, reasons."""
    return (
        df.select(
            F.lit(spec.name).alias("table_name"),
            key_text(df, spec.key).alias("row_key"),
            F.col(LOADED_AT).alias("loaded_at"),
            rule_violations(df, spec).alias("reasons"),
        )
        .filter(F.col("reasons").isNotNull())
    )


def enforce_schema(records: DataFrame, spec: TableSpec, columns: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Splits typed records into the valid rows and the rejected texts with their ``reasons``.

    ``records`` have the table's ``columns``, their original text in ``record`` and
    what didn't fit its type in ``misfits``. All are checked and written to ``path``
    once; valid and rejected rows lie in folders of their own there.
    """
    marked = records.withColumn("reasons", rule_violations(records, spec, F.col("misfits"))).select(
        *columns, F.when(F.col("reasons").isNotNull(), F.col("record")).alias("record"), "reasons",
        F.col("reasons").isNull().alias("accepted"))
    marked.write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = records.sparkSession.read.schema(marked.schema).parquet(path)
    return stored.filter(F.col("accepted")).select(*columns), stored.filter(~F.col("accepted")).select("record", "reasons")


def validate_rows(app_users: DataFrame, app_events: DataFrame, food_orders: DataFrame) -> DataFrame:
    """Every raw user, event and order row that breaks a column rule, with the rules it breaks."""
    return (
        invalid_rows(app_users, USERS_SPEC)
        .unionByName(invalid_rows(app_events, EVENTS_SPEC))
        .unionByName(invalid_rows(food_orders, ORDERS_SPEC))
    )


def repeated_key_rows(
    app_users: DataFrame, app_events: DataFrame, food_orders: DataFrame,
    users_clean: DataFrame, restaurants: DataFrame,
) -> DataFrame:
    """Raw rows dropped for a repeated key (after orphan removal), with the kept row's load time.

    ``conflicting`` marks a dropped row that differs from the kept one in any
    column other than ``loaded_at``. Rows whose key comes once are never dropped, so
    they leave first and only the others are searched for orphans and compared.
    """
    users = rows_of_repeated_keys(app_users, "user_id")
    events, orders = (
        known_restaurant_rows(known_user_rows(rows_of_repeated_keys(df, key), users_clean), restaurants)
        for df, key in ((app_events, "event_id"), (food_orders, "order_id"))
    )
    parts = [("users", users, "user_id"), ("events", events, "event_id"), ("orders", orders, "order_id")]
    out = None
    for label, df, key in parts:
        rows = repeated_rows(df, key).select(
            F.lit(label).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            F.col(LOADED_AT).alias("loaded_at"),
            F.col(f"kept_{LOADED_AT}").alias("kept_loaded_at"),
            "conflicting",
        )
        out = rows if out is None else out.unionByName(rows)
    return out
