"""plateflow: product analytics for a food-delivery app's clickstream, on Spark.

Raw user, event and order tables go in; data-quality reports, sessions, a
conversion funnel, weekly cohort retention, segment breakdowns, daily metrics
with trailing baselines, anomaly flags and a short insight feed come out.
Everything is built from DataFrame operations and built-in Spark functions.
"""

__version__ = "0.1.0"
