"""Headline insights: one row per finding, in a common feed layout.

Each insight is a top-1 pick with a total ordering (every tie broken by a
unique key), so the feed is deterministic. Inputs are small result tables
(one row per step, cohort, segment or day), never raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from plateflow.functions import two_decimals_text

FEED_COLUMNS = [
    "category", "description", "metric_value", "segment", "related_date", "severity", "source_table",
]

# Funnel steps in funnel order with their rate columns.
FUNNEL_STEPS = [
    ("signup_to_browse", "pct_signup_to_browse"),
    ("browse_to_view", "pct_browse_to_view"),
    ("view_to_addcart", "pct_view_to_addcart"),
    ("addcart_to_checkout", "pct_addcart_to_checkout"),
    ("checkout_to_payment", "pct_checkout_to_payment"),
]


def _feed_row(
    df: DataFrame, category: str, description: Column, metric_value: Column,
    segment: Column | None, related_date: Column | None, severity: str, source_table: str,
) -> DataFrame:
    return df.select(
        F.lit(category).alias("category"),
        description.alias("description"),
        metric_value.cast(DecimalType(20, 2)).alias("metric_value"),
        (segment if segment is not None else F.lit(None).cast("string")).alias("segment"),
        (related_date if related_date is not None else F.lit(None).cast("date")).alias("related_date"),
        F.lit(severity).alias("severity"),
        F.lit(source_table).alias("source_table"),
    )


def funnel_bottleneck(funnel: DataFrame) -> DataFrame:
    """The step with the lowest non-NULL conversion rate; ties to the earlier step."""
    steps = F.array(*[
        F.struct(F.lit(i).alias("step_order"), F.lit(name).alias("step"), F.col(col).alias("rate"))
        for i, (name, col) in enumerate(FUNNEL_STEPS)
    ])
    pick = (
        funnel.select(F.inline(steps))
        .filter(F.col("rate").isNotNull())
        .orderBy("rate", "step_order")
        .limit(1)
    )
    desc = F.concat(
        F.lit("Largest funnel bottleneck: "), F.col("step"), F.lit(" with conversion "),
        two_decimals_text(F.col("rate")), F.lit("%"),
    )
    return _feed_row(pick, "funnel", desc, F.col("rate"), None, None, "HIGH", "funnel_summary")


def worst_cohort(retention: DataFrame, week: int = 1) -> DataFrame:
    """The cohort with the lowest week-``week`` retention; ties to the earliest cohort."""
    col = F.col(f"week_{week}_retention_pct")
    pick = retention.filter(col.isNotNull()).orderBy(col, "cohort_start_date").limit(1)
    desc = F.concat(
        F.lit(f"Worst week-{week} retention: cohort "), F.col("cohort_week"), F.lit(" = "),
        two_decimals_text(col), F.lit("%"),
    )
    return _feed_row(pick, "retention", desc, col, None, F.col("cohort_start_date"), "HIGH",
                     "cohort_weekly_retention")


def top_revenue_segment(segment_revenue: DataFrame) -> DataFrame:
    """The segment with the highest revenue over all dimensions."""
    pick = segment_revenue.orderBy(F.col("revenue").desc(), "segment_type", "segment_value").limit(1)
    seg = F.concat(F.col("segment_type"), F.lit("="), F.col("segment_value"))
    desc = F.concat(F.lit("Top revenue segment: "), seg, F.lit(" revenue="), two_decimals_text(F.col("revenue")))
    return _feed_row(pick, "segment", desc, F.col("revenue"), seg, None, "MEDIUM", "segment_revenue_summary")


def _direction(dev: Column) -> Column:
    return F.when(dev > 0, F.lit("SPIKE")).otherwise(F.lit("DROP"))


def top_segment_anomaly(segment_deviations: DataFrame) -> DataFrame:
    """The largest absolute segment order deviation, with direction, metric, segment and day."""
    dev = F.col("deviation_pct")
    pick = (
        segment_deviations.filter(dev.isNotNull())
        .orderBy(F.abs(dev).desc(), "activity_date", "segment_type", "segment_value", "metric")
        .limit(1)
    )
    seg = F.concat(F.col("segment_type"), F.lit("="), F.col("segment_value"))
    desc = F.concat(
        _direction(dev), F.lit(": "), F.col("metric"), F.lit(" "), two_decimals_text(dev),
        F.lit("% for "), seg, F.lit(" on "), F.col("activity_date").cast("string"),
    )
    return _feed_row(pick, "anomaly", desc, dev, seg, F.col("activity_date"), "HIGH", "segment_anomaly_flags")


def top_daily_anomaly(kpi_deviations: DataFrame) -> DataFrame:
    """The largest absolute daily KPI deviation over all metrics and days."""
    dev = F.col("deviation_pct")
    pick = (
        kpi_deviations.filter(dev.isNotNull())
        .orderBy(F.abs(dev).desc(), "activity_date", "metric")
        .limit(1)
    )
    desc = F.concat(
        _direction(dev), F.lit(" DAILY: "), F.col("metric"), F.lit(" "), two_decimals_text(dev),
        F.lit("% on "), F.col("activity_date").cast("string"),
    )
    return _feed_row(pick, "anomaly", desc, dev, None, F.col("activity_date"), "HIGH", "daily_anomaly_flags")


def insight_feed(insights: list[DataFrame], created_at: Column) -> DataFrame:
    """Numbers the insights 1..n in the given order and stamps them with ``created_at``."""
    numbered = [
        df.select(F.lit(i).cast("int").alias("insight_id"), *FEED_COLUMNS)
        for i, df in enumerate(insights, start=1)
    ]
    feed = reduce(lambda a, b: a.unionByName(b), numbered)
    return feed.select("*", created_at.cast("timestamp_ntz").alias("created_at"))
