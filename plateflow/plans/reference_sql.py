"""Reference SQL of the queries that plain SQL can state, for cross-checking.

Written for DuckDB over the landing tables registered as views under their
own names (``app_users``, ``restaurants``, ``app_events``, ``food_orders``,
``user_erasures``, ``restaurant_delistings``). The statements follow the same
rules as the Spark operators but in a different, row-at-a-time form (plain
windows over whole users, ``row_number`` deduplication), so agreement between
the two is evidence for both. Rounding is done in integers: half away from
zero, as the reports require.
"""

from __future__ import annotations


def _rr(num: str, den: str, scale: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` decimals (NULL on 0)."""
    unit = 10**scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * {unit} * abs(CAST({num} AS HUGEINT)) + abs({den})) // (2 * abs({den}))) / {unit}.0 END)"
    )


def _pct(num: str, den: str) -> str:
    return _rr(f"100 * ({num})", den, 2)


_CLOCK = "'([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def _dt(d: str, t: str) -> str:
    return (
        f"(CASE WHEN {d} IS NOT NULL AND coalesce(regexp_full_match(trim({t}), {_CLOCK}), false) "
        f"THEN {d} + CAST(trim({t}) AS TIME) END)"
    )


def _label(c: str) -> str:
    return f"strip_accents(rtrim(lower({c})))"


# Clean tables, sessions, first stages, cohorts and segments as DuckDB CTEs.
CLEAN_TABLES_CTES = f"""
u_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY loaded_at) AS rn
    FROM app_users WHERE user_id IS NOT NULL) WHERE rn = 1
),
clean_users AS (
  SELECT user_id, signup_date, signup_time, {_label('device')} AS device,
         {_label('acquisition_channel')} AS acquisition_channel, age, {_label('gender')} AS gender,
         {_label('city')} AS city, churn_7d, first_order_date, first_order_time,
         {_dt('signup_date', 'signup_time')} AS signup_datetime,
         {_dt('first_order_date', 'first_order_time')} AS first_order_datetime
  FROM u_first
),
ev_valid AS (
  SELECT * FROM app_events e
  WHERE e.event_id IS NOT NULL
    AND e.user_id IN (SELECT user_id FROM clean_users)
    AND (e.restaurant_id IS NULL OR e.restaurant_id IN (SELECT restaurant_id FROM restaurants))
),
ev_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM ev_valid) WHERE rn = 1
),
clean_events AS (
  SELECT event_id, user_id, rtrim(lower(event_type)) AS event_type, event_date, event_time, session_id,
         restaurant_id, product_price, quantity, {_dt('event_date', 'event_time')} AS event_datetime
  FROM ev_first
),
ord_valid AS (
  SELECT * FROM food_orders o
  WHERE o.order_id IS NOT NULL
    AND o.user_id IN (SELECT user_id FROM clean_users)
    AND (o.restaurant_id IS NULL OR o.restaurant_id IN (SELECT restaurant_id FROM restaurants))
),
ord_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn FROM ord_valid) WHERE rn = 1
),
clean_orders AS (
  SELECT order_id, user_id, order_date, order_time, restaurant_id, order_value,
         rtrim(lower(payment_method)) AS payment_method, items_count, delivery_time_min, success,
         {_dt('order_date', 'order_time')} AS order_datetime
  FROM ord_first
),
timed AS (SELECT * FROM clean_events WHERE event_datetime IS NOT NULL),
lagged AS (
  SELECT event_id, user_id, event_type, event_datetime,
         lag(event_datetime) OVER (PARTITION BY user_id ORDER BY event_datetime, event_id) AS prev_event_dt
  FROM timed
),
flagged AS (
  SELECT *, CASE WHEN prev_event_dt IS NULL
                   OR floor((epoch(event_datetime) - epoch(prev_event_dt)) / 60) > 30 THEN 1 ELSE 0 END
            AS is_new_session
  FROM lagged
),
sessionized AS (
  SELECT event_id, user_id, event_type, event_datetime, prev_event_dt, CAST(is_new_session AS INTEGER) AS is_new_session,
         CAST(sum(is_new_session) OVER (PARTITION BY user_id ORDER BY event_datetime, event_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no
  FROM flagged
),
sessionized_events AS (
  SELECT *, CAST(user_id AS VARCHAR) || '_' || CAST(session_no AS VARCHAR) AS session_id_generated FROM sessionized
),
first_stage_times AS (
  SELECT user_id,
         min(CASE WHEN event_type = 'browse_restaurant' THEN event_datetime END) AS t_browse,
         min(CASE WHEN event_type = 'view_menu' THEN event_datetime END) AS t_view,
         min(CASE WHEN event_type = 'add_to_cart' THEN event_datetime END) AS t_addcart,
         min(CASE WHEN event_type = 'start_checkout' THEN event_datetime END) AS t_checkout,
         min(CASE WHEN event_type IN ('payment_success', 'order_complete') THEN event_datetime END) AS t_payment
  FROM timed GROUP BY user_id
),
first_successful_order AS (
  SELECT user_id, min(order_datetime) AS first_order_time_from_orders
  FROM clean_orders WHERE success = 1 AND order_datetime IS NOT NULL GROUP BY user_id
),
user_first_stages AS (
  SELECT u.user_id, u.signup_datetime AS t_signup, f.t_browse, f.t_view, f.t_addcart, f.t_checkout, f.t_payment,
         o.first_order_time_from_orders,
         coalesce(f.t_payment, o.first_order_time_from_orders) AS t_first_payment_canonical
  FROM clean_users u LEFT JOIN first_stage_times f USING (user_id) LEFT JOIN first_successful_order o USING (user_id)
),
cohorts AS (
  SELECT user_id, cohort_start_date, strftime(cohort_start_date, '%Y-W%U') AS cohort_week FROM (
    SELECT user_id, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS cohort_start_date FROM (
      SELECT user_id, coalesce(CAST(signup_datetime AS DATE), signup_date) AS d FROM clean_users) WHERE d IS NOT NULL)
),
user_segments AS (
  SELECT u.user_id,
         coalesce(f.t_signup, u.signup_datetime, CAST(u.signup_date AS TIMESTAMP)) AS signup_datetime,
         coalesce(f.t_first_payment_canonical, u.first_order_datetime) AS t_first_payment_canonical,
         f.t_browse, f.t_view, f.t_addcart, f.t_checkout, f.t_payment,
         coalesce(u.device, 'UNKNOWN') AS device, coalesce(u.acquisition_channel, 'UNKNOWN') AS acquisition_channel,
         coalesce(u.gender, 'unknown') AS gender, coalesce(u.city, 'unknown') AS city,
         CASE WHEN u.age BETWEEN 18 AND 24 THEN '18-24' WHEN u.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN u.age BETWEEN 35 AND 44 THEN '35-44' WHEN u.age >= 45 THEN '45+' ELSE 'unknown' END AS age_group
  FROM clean_users u LEFT JOIN user_first_stages f USING (user_id)
),
seg_long AS (
  SELECT 'device' AS segment_type, device AS segment_value, * FROM user_segments
  UNION ALL SELECT 'acquisition_channel', acquisition_channel, * FROM user_segments
  UNION ALL SELECT 'gender', gender, * FROM user_segments
  UNION ALL SELECT 'city', city, * FROM user_segments
  UNION ALL SELECT 'age_group', age_group, * FROM user_segments
),
paid_orders AS (SELECT * FROM clean_orders WHERE success = 1 AND order_datetime IS NOT NULL),
daily_activity AS (
  SELECT CAST(event_datetime AS DATE) AS activity_date, count(*) AS total_events,
         count(DISTINCT user_id) AS active_users, count(DISTINCT session_id_generated) AS sessions,
         count(*) FILTER (WHERE event_type = 'browse_restaurant') AS browse_events,
         count(*) FILTER (WHERE event_type = 'view_menu') AS view_events,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS addcart_events,
         count(*) FILTER (WHERE event_type = 'start_checkout') AS checkout_events,
         count(*) FILTER (WHERE event_type IN ('payment_success', 'order_complete')) AS payment_events
  FROM sessionized_events GROUP BY 1
),
daily_sums AS (
  SELECT *,
         sum(total_events) OVER w AS s_e, count(total_events) OVER w AS n_e,
         sum(active_users) OVER w AS s_u, sum(sessions) OVER w AS s_s
  FROM daily_activity WINDOW w AS (ORDER BY activity_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
daily_baselines AS (
  SELECT activity_date, total_events, active_users, sessions,
         {_rr('s_e', 'n_e', 4)} AS baseline_events, {_rr('s_u', 'n_e', 4)} AS baseline_users,
         {_rr('s_s', 'n_e', 4)} AS baseline_sessions
  FROM daily_sums
),
segment_daily_metrics AS (
  SELECT CAST(o.order_datetime AS DATE) AS order_date, s.device, count(DISTINCT o.order_id) AS orders,
         sum(o.order_value) AS revenue, count(DISTINCT o.user_id) AS active_users
  FROM paid_orders o JOIN user_segments s USING (user_id) GROUP BY 1, 2
),
signup_days AS (
  SELECT coalesce(CAST(signup_datetime AS DATE), signup_date) AS activity_date, count(*) AS signups,
         count(*) FILTER (WHERE churn_7d = 1) AS churned
  FROM clean_users WHERE coalesce(CAST(signup_datetime AS DATE), signup_date) IS NOT NULL GROUP BY 1
),
order_days AS (
  SELECT CAST(order_datetime AS DATE) AS activity_date, count(*) AS orders,
         sum(CAST(round(order_value * 100) AS BIGINT)) AS cents
  FROM paid_orders GROUP BY 1
),
kpi_days AS (
  SELECT activity_date FROM signup_days UNION SELECT activity_date FROM daily_activity
  UNION SELECT activity_date FROM order_days
),
daily_kpis AS (
  SELECT k.activity_date, coalesce(s.signups, 0) AS signups, coalesce(a.active_users, 0) AS active_users,
         coalesce(a.total_events, 0) AS total_events, coalesce(a.sessions, 0) AS sessions,
         coalesce(o.orders, 0) AS orders, coalesce(o.cents, 0) / 100.0 AS revenue,
         {_rr('coalesce(o.cents, 0)', '100 * coalesce(o.orders, 0)', 2)} AS avg_order_value,
         {_pct('coalesce(a.payment_events, 0)', 'coalesce(a.checkout_events, 0)')} AS pct_checkout_to_payment,
         {_pct('coalesce(a.view_events, 0)', 'coalesce(a.browse_events, 0)')} AS pct_browse_to_view,
         {_pct('coalesce(s.churned, 0)', 'coalesce(s.signups, 0)')} AS churn_7d_pct
  FROM kpi_days k LEFT JOIN signup_days s USING (activity_date) LEFT JOIN daily_activity a USING (activity_date)
       LEFT JOIN order_days o USING (activity_date)
)
"""

_WITH = "WITH " + CLEAN_TABLES_CTES

CLEAN_USERS_SQL = _WITH + "SELECT * FROM clean_users"
CLEAN_EVENTS_SQL = _WITH + "SELECT * FROM clean_events"
CLEAN_ORDERS_SQL = _WITH + "SELECT * FROM clean_orders"
SESSIONIZED_EVENTS_SQL = _WITH + "SELECT * FROM sessionized_events"
SESSION_SUMMARY_SQL = _WITH + """
SELECT session_id_generated, user_id, session_no, min(event_datetime) AS session_start,
       max(event_datetime) AS session_end,
       CAST(epoch(max(event_datetime)) - epoch(min(event_datetime)) AS BIGINT) AS duration_seconds,
       count(*) AS n_events
FROM sessionized_events GROUP BY 1, 2, 3
"""
SESSION_SIZES_SQL = _WITH + """
SELECT user_id, session_id_generated, count(*) AS events_per_session FROM sessionized_events GROUP BY 1, 2
"""
SESSION_SIZE_STATS_SQL = _WITH + f"""
, sizes AS (SELECT session_id_generated, count(*) AS n FROM sessionized_events GROUP BY 1)
SELECT 'events_per_session_avg' AS metric, {_rr('sum(n)', 'count(*)', 4)} AS value FROM sizes
UNION ALL SELECT 'events_per_session_max', max(n) FROM sizes
"""
SESSION_SIZE_MEDIAN_SQL = _WITH + """
, sizes AS (SELECT session_id_generated, count(*) AS n FROM sessionized_events GROUP BY 1)
SELECT 'events_per_session_median' AS metric, quantile_cont(n, 0.5) AS value FROM sizes
"""
SESSION_PREVIEW_SQL = _WITH + """
SELECT user_id, event_id, event_type, event_datetime, prev_event_dt, is_new_session, session_no
FROM sessionized_events ORDER BY user_id, event_datetime, event_id LIMIT 20
"""
USER_TIMELINE_SQL = _WITH + """
SELECT event_id, user_id, event_datetime, event_type, session_id_generated FROM sessionized_events
WHERE user_id = (SELECT min(user_id) FROM sessionized_events)
ORDER BY event_datetime, event_id LIMIT 200
"""
TOP_USERS_BY_SESSIONS_SQL = _WITH + """
SELECT user_id, count(DISTINCT session_id_generated) AS sessions_count FROM sessionized_events
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
SESSION_OVERVIEW_SQL = _WITH + f"""
, ids AS (SELECT c.event_id, s.session_id_generated FROM clean_events c LEFT JOIN sessionized_events s USING (event_id))
SELECT count(*) AS total_events, count(DISTINCT session_id_generated) AS total_sessions,
       {_rr('count(*)', 'count(DISTINCT session_id_generated)', 4)} AS avg_events_per_session FROM ids
"""
SESSION_ID_CHECKS_SQL = _WITH + """
, ids AS (SELECT c.event_id, s.session_id_generated FROM clean_events c LEFT JOIN sessionized_events s USING (event_id))
SELECT 'events_total' AS check_name, count(*) AS value FROM ids
UNION ALL SELECT 'events_session_id_null_count', count(*) FILTER (WHERE session_id_generated IS NULL OR session_id_generated = '') FROM ids
UNION ALL SELECT 'distinct_generated_sessions', count(DISTINCT session_id_generated) FROM ids
"""
FIRST_STAGE_TIMES_SQL = _WITH + "SELECT * FROM first_stage_times"
FIRST_SUCCESSFUL_ORDER_SQL = _WITH + "SELECT * FROM first_successful_order"
USER_FIRST_STAGES_SQL = _WITH + "SELECT * FROM user_first_stages"
STAGE_REACH_SQL = _WITH + """
SELECT count(*) AS total_users, count(t_browse) AS n_browsed, count(t_view) AS n_viewed,
       count(t_addcart) AS n_addcart, count(t_checkout) AS n_checkout,
       count(*) FILTER (WHERE t_payment IS NOT NULL OR first_order_time_from_orders IS NOT NULL) AS n_payment_or_order
FROM user_first_stages
"""
_FUNNEL_BODY = f"""
, c AS (
  SELECT count(*) AS total_users, count(t_signup) AS n_signed_up, count(t_browse) AS n_browsed,
         count(t_view) AS n_viewed, count(t_addcart) AS n_addcart, count(t_checkout) AS n_checkout,
         count(t_first_payment_canonical) AS n_payment FROM user_first_stages
)
, funnel AS (
SELECT (SELECT CAST(max(loaded_at) AS DATE) FROM app_events) AS snapshot_date, *,
       {_pct('n_browsed', 'total_users')} AS pct_signup_to_browse, {_pct('n_viewed', 'n_browsed')} AS pct_browse_to_view,
       {_pct('n_addcart', 'n_viewed')} AS pct_view_to_addcart, {_pct('n_checkout', 'n_addcart')} AS pct_addcart_to_checkout,
       {_pct('n_payment', 'n_checkout')} AS pct_checkout_to_payment
FROM c)
"""
FUNNEL_SUMMARY_SQL = _WITH + _FUNNEL_BODY + "SELECT * FROM funnel"
SESSION_FUNNEL_JOB_SQL = FUNNEL_SUMMARY_SQL
CHECKOUT_ABANDONMENT_SQL = _WITH + _FUNNEL_BODY + """
SELECT n_checkout, n_payment, CASE WHEN n_checkout <> 0 THEN 100 - pct_checkout_to_payment END AS abandonment_pct FROM funnel
"""
_STEPS = f"""
, steps AS (
  SELECT * FROM (VALUES (0, 'signup_to_browse'), (1, 'browse_to_view'), (2, 'view_to_addcart'),
                        (3, 'addcart_to_checkout'), (4, 'checkout_to_payment')) AS t(step_order, step)
)
, mins AS (
  SELECT 'signup_to_browse' AS step, t_signup AS a, t_browse AS b FROM user_first_stages
  UNION ALL SELECT 'browse_to_view', t_browse, t_view FROM user_first_stages
  UNION ALL SELECT 'view_to_addcart', t_view, t_addcart FROM user_first_stages
  UNION ALL SELECT 'addcart_to_checkout', t_addcart, t_checkout FROM user_first_stages
  UNION ALL SELECT 'checkout_to_payment', t_checkout, t_first_payment_canonical FROM user_first_stages
)
, m AS (
  SELECT step, CAST(trunc((epoch(b) - epoch(a)) / 60) AS BIGINT) AS minutes FROM mins WHERE a IS NOT NULL AND b IS NOT NULL
)
"""
TIME_TO_STEP_STATS_SQL = _WITH + _STEPS + f"""
, s AS (
  SELECT step, count(*) AS n_users, sum(minutes) AS total, quantile_cont(minutes, 0.5) AS med,
         quantile_cont(minutes, 0.25) AS p25, quantile_cont(minutes, 0.75) AS p75 FROM m GROUP BY step
)
SELECT steps.step, coalesce(s.n_users, 0) AS n_users, {_rr('s.total', 's.n_users', 2)} AS avg_minutes,
       round(s.med, 2) AS median_minutes, round(s.p25, 2) AS p25_minutes, round(s.p75, 2) AS p75_minutes
FROM steps LEFT JOIN s USING (step) ORDER BY step_order
"""
ASSIGN_COHORTS_SQL = _WITH + "SELECT * FROM cohorts"
COHORT_SIZES_SQL = _WITH + """
SELECT cohort_week, cohort_start_date, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2
"""
_COHORT_ACTIVITY = """
, act AS (
  SELECT c.cohort_week, c.cohort_start_date, CAST(floor(datediff('day', c.cohort_start_date, CAST(t.event_datetime AS DATE)) / 7) AS INTEGER) AS week_index, t.user_id
  FROM timed t JOIN cohorts c USING (user_id)
)
, cohort_activity AS (
  SELECT cohort_week, cohort_start_date, week_index, count(DISTINCT user_id) AS users_active
  FROM act WHERE week_index BETWEEN 1 AND 8 GROUP BY 1, 2, 3
)
"""
COHORT_ACTIVITY_SQL = _WITH + _COHORT_ACTIVITY + "SELECT * FROM cohort_activity"


def _matrix(sizes: str, activity: str, week_zero: bool) -> str:
    actives = ", ".join(
        f"coalesce(max(a.users_active) FILTER (WHERE a.week_index = {k}), 0) AS week_{k}_active" for k in range(1, 9)
    )
    rates = ", ".join(f"{_pct(f'week_{k}_active', 'cohort_size')} AS week_{k}_retention_pct" for k in range(1, 9))
    zero = "cohort_size AS week_0_active, " if week_zero else ""
    weeks = ", ".join(f"week_{k}_active" for k in range(1, 9))
    return f"""
, wide AS (
  SELECT s.cohort_week, s.cohort_start_date, s.cohort_size, {actives}
  FROM {sizes} s LEFT JOIN {activity} a USING (cohort_start_date) GROUP BY 1, 2, 3
)
SELECT cohort_week, cohort_start_date, cohort_size, {zero}{weeks}, {rates} FROM wide
"""


COHORT_RETENTION_SQL = (
    _WITH + _COHORT_ACTIVITY
    + ", sizes AS (SELECT cohort_week, cohort_start_date, count(*) AS cohort_size FROM cohorts GROUP BY 1, 2)"
    + _matrix("sizes", "cohort_activity", True)
)
LATEST_COHORTS_SQL = "SELECT * FROM (" + COHORT_RETENTION_SQL + ") ORDER BY cohort_start_date DESC LIMIT 50"
ORDER_RETENTION_COHORTS_SQL = _WITH + """
, od AS (SELECT DISTINCT user_id, CAST(order_datetime AS DATE) AS d FROM paid_orders)
, anchor AS (SELECT user_id, min(d) AS a FROM od GROUP BY 1)
, oc AS (SELECT user_id, CAST(a - CAST(isodow(a) - 1 AS INTEGER) AS DATE) AS cohort_start_date FROM anchor)
, ocw AS (SELECT user_id, cohort_start_date, strftime(cohort_start_date, '%Y-W%U') AS cohort_week FROM oc)
, sizes AS (SELECT cohort_week, cohort_start_date, count(*) AS cohort_size FROM ocw GROUP BY 1, 2)
, oact AS (
  SELECT c.cohort_start_date, CAST(floor(datediff('day', c.cohort_start_date, od.d) / 7) AS INTEGER) AS week_index, od.user_id
  FROM od JOIN ocw c USING (user_id)
)
, act AS (
  SELECT cohort_start_date, week_index, count(DISTINCT user_id) AS users_active FROM oact
  WHERE week_index BETWEEN 1 AND 8 GROUP BY 1, 2
)
""" + _matrix("sizes", "act", False)
USER_SEGMENTS_SQL = _WITH + "SELECT * FROM user_segments"
_SEG_FUNNEL = f"""
SELECT segment_type, segment_value, n_users, n_browsed, n_viewed, n_addcart, n_checkout, n_payment,
       {_pct('n_browsed', 'n_users')} AS pct_signup_to_browse, {_pct('n_viewed', 'n_browsed')} AS pct_browse_to_view,
       {_pct('n_addcart', 'n_viewed')} AS pct_view_to_addcart, {_pct('n_checkout', 'n_addcart')} AS pct_addcart_to_checkout,
       {_pct('n_payment', 'n_checkout')} AS pct_checkout_to_payment
FROM (
  SELECT segment_type, segment_value, count(*) AS n_users, count(t_browse) AS n_browsed, count(t_view) AS n_viewed,
         count(t_addcart) AS n_addcart, count(t_checkout) AS n_checkout, count(t_first_payment_canonical) AS n_payment
  FROM {{src}} GROUP BY 1, 2)
"""
SEGMENT_FUNNEL_SQL = _WITH + _SEG_FUNNEL.format(src="seg_long")
SEGMENTATION_JOB_SQL = SEGMENT_FUNNEL_SQL
AGE_CHANNEL_FUNNEL_SQL = _WITH + _SEG_FUNNEL.format(
    src="(SELECT 'age_group_x_acquisition_channel' AS segment_type, age_group || '|' || acquisition_channel AS segment_value, * FROM user_segments)"
)
DEVICE_REVENUE_SQL = _WITH + f"""
SELECT 'device' AS segment_type, s.device AS segment_value, count(*) AS orders, sum(o.order_value) AS revenue,
       {_rr('sum(CAST(round(o.order_value * 100) AS BIGINT))', '100 * count(*)', 6)} AS avg_order_value
FROM clean_orders o JOIN user_segments s USING (user_id) WHERE o.success = 1 GROUP BY 1, 2
"""
SEGMENT_REVENUE_SQL = _WITH + f"""
, pu AS (
  SELECT user_id, count(*) AS orders, sum(CAST(round(order_value * 100) AS BIGINT)) AS cents
  FROM clean_orders WHERE success = 1 GROUP BY 1
)
, g AS (
  SELECT l.segment_type, l.segment_value, count(*) AS n_users, count(pu.user_id) AS buyers,
         coalesce(sum(pu.orders), 0) AS orders, coalesce(sum(pu.cents), 0) AS cents
  FROM seg_long l LEFT JOIN pu USING (user_id) GROUP BY 1, 2
)
SELECT segment_type, segment_value, n_users, buyers, orders, cents / 100.0 AS revenue,
       {_rr('cents', '100 * orders', 2)} AS avg_order_value, {_rr('orders', 'n_users', 2)} AS orders_per_user,
       {_pct('buyers', 'n_users')} AS buyer_pct
FROM g
"""
SEGMENT_RETENTION_SQL = _WITH + _COHORT_ACTIVITY + """
, uw AS (SELECT DISTINCT user_id, week_index FROM act WHERE week_index BETWEEN 1 AND 8)
, g AS (
  SELECT l.segment_type, l.segment_value, count(DISTINCT l.user_id) AS n_users,
""" + ",\n".join(
    f"         count(DISTINCT uw.user_id) FILTER (WHERE uw.week_index = {k}) AS week_{k}_active" for k in range(1, 9)
) + """
  FROM seg_long l LEFT JOIN uw USING (user_id) GROUP BY 1, 2
)
SELECT segment_type, segment_value, n_users, """ + ", ".join(
    f"week_{k}_active, {_pct(f'week_{k}_active', 'n_users')} AS week_{k}_retention_pct" for k in range(1, 9)
) + " FROM g"
SEGMENT_DAILY_METRICS_SQL = _WITH + "SELECT * FROM segment_daily_metrics"
DAILY_ACTIVITY_SQL = _WITH + """
SELECT activity_date, total_events, active_users, sessions, browse_events, view_events, addcart_events, checkout_events
FROM daily_activity
"""
DAILY_BASELINES_SQL = _WITH + "SELECT * FROM daily_baselines"


def _flag(v: str, b: str, low: str = "0.5") -> str:
    return (
        f"(CASE WHEN {b} IS NULL OR {v} IS NULL THEN 'NORMAL' WHEN {v} > 1.5 * {b} THEN 'SPIKE' "
        f"WHEN {v} < {low} * {b} THEN 'DROP' ELSE 'NORMAL' END)"
    )


def _daily_flags(low: str) -> str:
    return f"""
, daily_flags AS (
  SELECT *, {_flag('total_events', 'baseline_events', low)} AS event_anomaly_flag,
         {_flag('active_users', 'baseline_users', low)} AS user_anomaly_flag,
         {_flag('sessions', 'baseline_sessions', low)} AS session_anomaly_flag
  FROM daily_baselines
)
"""


_ALERTS = """
SELECT activity_date, 'Platform activity anomaly' AS insight_type,
       'Events anomaly = ' || event_anomaly_flag || ', Users anomaly = ' || user_anomaly_flag
       || ', Sessions anomaly = ' || session_anomaly_flag AS description
FROM daily_flags
WHERE event_anomaly_flag <> 'NORMAL' OR user_anomaly_flag <> 'NORMAL' OR session_anomaly_flag <> 'NORMAL'
"""
DAILY_ANOMALY_FLAGS_SQL = _WITH + _daily_flags("0.5") + "SELECT * FROM daily_flags"
ANOMALY_ALERT_JOB_SQL = _WITH + _daily_flags("0.5") + _ALERTS
ALERTS_25PCT_DROP_SQL = _WITH + _daily_flags("0.75") + _ALERTS
_SEGMENT_BASELINES = f"""
, sb AS (
  SELECT *, sum(orders) OVER w AS s_o, count(orders) OVER w AS n_o,
         sum(CAST(round(revenue * 100) AS BIGINT)) OVER w AS s_r, sum(active_users) OVER w AS s_u
  FROM segment_daily_metrics WINDOW w AS (PARTITION BY device ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
, segment_baselines AS (
  SELECT order_date, device, orders, revenue, active_users, {_rr('s_o', 'n_o', 4)} AS baseline_orders,
         {_rr('s_r', '100 * n_o', 6)} AS baseline_revenue, {_rr('s_u', 'n_o', 4)} AS baseline_users
  FROM sb
)
"""
SEGMENT_BASELINES_SQL = _WITH + _SEGMENT_BASELINES + "SELECT * FROM segment_baselines"
SEGMENT_ANOMALY_FLAGS_SQL = _WITH + _SEGMENT_BASELINES + f"""
SELECT *, {_flag('orders', 'baseline_orders')} AS orders_anomaly, {_flag('revenue', 'baseline_revenue')} AS revenue_anomaly
FROM segment_baselines
"""
CITY_CHECKOUT_ALERTS_SQL = _WITH + f"""
, cd AS (
  SELECT s.city, CAST(e.event_datetime AS DATE) AS activity_date,
         count(*) FILTER (WHERE e.event_type = 'start_checkout') AS checkout_events
  FROM sessionized_events e JOIN user_segments s USING (user_id) GROUP BY 1, 2
)
, cb AS (
  SELECT *, {_rr('sum(checkout_events) OVER w', 'count(checkout_events) OVER w', 4)} AS baseline_checkouts
  FROM cd WINDOW w AS (PARTITION BY city ORDER BY activity_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT city, activity_date, checkout_events, baseline_checkouts,
       {_flag('checkout_events', 'baseline_checkouts')} AS checkout_flag FROM cb
"""
DAILY_KPIS_SQL = _WITH + "SELECT * FROM daily_kpis"
_KPI_BASELINES = f"""
, kl AS (
  SELECT activity_date, 'signups' AS metric, CAST(signups AS DECIMAL(20,2)) AS value FROM daily_kpis
  UNION ALL SELECT activity_date, 'active_users', active_users FROM daily_kpis
  UNION ALL SELECT activity_date, 'total_events', total_events FROM daily_kpis
  UNION ALL SELECT activity_date, 'sessions', sessions FROM daily_kpis
  UNION ALL SELECT activity_date, 'orders', orders FROM daily_kpis
  UNION ALL SELECT activity_date, 'revenue', revenue FROM daily_kpis
  UNION ALL SELECT activity_date, 'avg_order_value', avg_order_value FROM daily_kpis
  UNION ALL SELECT activity_date, 'pct_browse_to_view', pct_browse_to_view FROM daily_kpis
)
, kpi_baselines AS (
  SELECT activity_date, metric, value,
         {_rr('sum(CAST(round(value * 100) AS BIGINT)) OVER w', '100 * count(value) OVER w', 2)} AS baseline,
         CAST(count(value) OVER w AS INTEGER) AS n_obs
  FROM kl WINDOW w AS (PARTITION BY metric ORDER BY activity_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
, kpi_deviations AS (
  SELECT activity_date, metric, value, baseline,
         {_pct('CAST(round(value * 100) AS BIGINT) - CAST(round(baseline * 100) AS BIGINT)', 'CAST(round(baseline * 100) AS BIGINT)')} AS deviation_pct,
         {_flag('value', 'baseline')} AS flag
  FROM kpi_baselines
)
"""
KPI_BASELINES_SQL = _WITH + _KPI_BASELINES + "SELECT * FROM kpi_baselines"
KPI_DEVIATIONS_SQL = _WITH + _KPI_BASELINES + "SELECT * FROM kpi_deviations"
_SEGMENT_DEVIATIONS = f"""
, sd AS (
  SELECT l.segment_type, l.segment_value, CAST(o.order_datetime AS DATE) AS activity_date,
         count(*) AS n_orders, sum(CAST(round(o.order_value * 100) AS BIGINT)) AS cents
  FROM paid_orders o JOIN seg_long l USING (user_id) GROUP BY 1, 2, 3
)
, sl AS (
  SELECT activity_date, segment_type, segment_value, 'orders' AS metric, 100 * n_orders AS vc FROM sd
  UNION ALL SELECT activity_date, segment_type, segment_value, 'revenue', cents FROM sd
)
, sbase AS (
  SELECT *, {_rr('sum(vc) OVER w', '100 * count(vc) OVER w', 2)} AS baseline
  FROM sl WINDOW w AS (PARTITION BY segment_type, segment_value, metric ORDER BY activity_date
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
, segment_deviations AS (
  SELECT activity_date, segment_type, segment_value, metric, vc / 100.0 AS value, baseline,
         {_pct('vc - CAST(round(baseline * 100) AS BIGINT)', 'CAST(round(baseline * 100) AS BIGINT)')} AS deviation_pct,
         {_flag('vc / 100.0', 'baseline')} AS flag
  FROM sbase
)
"""
SEGMENT_DEVIATIONS_SQL = _WITH + _SEGMENT_DEVIATIONS + "SELECT * FROM segment_deviations"


def _fmt2(x: str) -> str:
    return f"printf('%.2f', {x})"


FUNNEL_BOTTLENECK_SQL = _WITH + _FUNNEL_BODY + f"""
, r AS (
  SELECT 0 AS o, 'signup_to_browse' AS step, pct_signup_to_browse AS rate FROM funnel
  UNION ALL SELECT 1, 'browse_to_view', pct_browse_to_view FROM funnel
  UNION ALL SELECT 2, 'view_to_addcart', pct_view_to_addcart FROM funnel
  UNION ALL SELECT 3, 'addcart_to_checkout', pct_addcart_to_checkout FROM funnel
  UNION ALL SELECT 4, 'checkout_to_payment', pct_checkout_to_payment FROM funnel
)
SELECT 'funnel' AS category, 'Largest funnel bottleneck: ' || step || ' with conversion ' || {_fmt2('rate')} || '%' AS description,
       rate AS metric_value, NULL AS segment, NULL AS related_date, 'HIGH' AS severity, 'funnel_summary' AS source_table
FROM r WHERE rate IS NOT NULL ORDER BY rate, o LIMIT 1
"""
WORST_COHORT_SQL = "WITH cr AS (" + COHORT_RETENTION_SQL + f""")
SELECT 'retention' AS category, 'Worst week-1 retention: cohort ' || cohort_week || ' = ' || {_fmt2('week_1_retention_pct')} || '%' AS description,
       week_1_retention_pct AS metric_value, NULL AS segment, cohort_start_date AS related_date, 'HIGH' AS severity,
       'cohort_weekly_retention' AS source_table
FROM cr ORDER BY week_1_retention_pct, cohort_start_date LIMIT 1
"""
TOP_REVENUE_SEGMENT_SQL = "WITH sr AS (" + SEGMENT_REVENUE_SQL + f""")
SELECT 'segment' AS category, 'Top revenue segment: ' || segment_type || '=' || segment_value || ' revenue=' || {_fmt2('revenue')} AS description,
       revenue AS metric_value, segment_type || '=' || segment_value AS segment, NULL AS related_date, 'MEDIUM' AS severity,
       'segment_revenue_summary' AS source_table
FROM sr ORDER BY revenue DESC, segment_type, segment_value LIMIT 1
"""
TOP_SEGMENT_ANOMALY_SQL = _WITH + _SEGMENT_DEVIATIONS + f"""
SELECT 'anomaly' AS category,
       CASE WHEN deviation_pct > 0 THEN 'SPIKE' ELSE 'DROP' END || ': ' || metric || ' ' || {_fmt2('deviation_pct')}
       || '% for ' || segment_type || '=' || segment_value || ' on ' || strftime(activity_date, '%Y-%m-%d') AS description,
       deviation_pct AS metric_value, segment_type || '=' || segment_value AS segment, activity_date AS related_date,
       'HIGH' AS severity, 'segment_anomaly_flags' AS source_table
FROM segment_deviations WHERE deviation_pct IS NOT NULL
ORDER BY abs(deviation_pct) DESC, activity_date, segment_type, segment_value, metric LIMIT 1
"""
TOP_DAILY_ANOMALY_SQL = _WITH + _KPI_BASELINES + f"""
SELECT 'anomaly' AS category,
       CASE WHEN deviation_pct > 0 THEN 'SPIKE' ELSE 'DROP' END || ' DAILY: ' || metric || ' ' || {_fmt2('deviation_pct')}
       || '% on ' || strftime(activity_date, '%Y-%m-%d') AS description,
       deviation_pct AS metric_value, NULL AS segment, activity_date AS related_date, 'HIGH' AS severity,
       'daily_anomaly_flags' AS source_table
FROM kpi_deviations WHERE deviation_pct IS NOT NULL ORDER BY abs(deviation_pct) DESC, activity_date, metric LIMIT 1
"""

RESTAURANT_CATEGORY_FUNNEL_SQL = _WITH + """
, cats AS (SELECT restaurant_id, rtrim(lower(restaurant_category)) AS category FROM restaurants)
, r AS (
  SELECT c.category,
         count(DISTINCT t.user_id) FILTER (WHERE t.event_type = 'browse_restaurant') AS n_browsed,
         count(DISTINCT t.user_id) FILTER (WHERE t.event_type = 'view_menu') AS n_viewed,
         count(DISTINCT t.user_id) FILTER (WHERE t.event_type = 'add_to_cart') AS n_added,
         count(DISTINCT t.user_id) FILTER (WHERE t.event_type = 'start_checkout') AS n_checked_out
  FROM timed t JOIN cats c USING (restaurant_id) GROUP BY 1
)
, o AS (
  SELECT c.category, count(*) AS orders, sum(CAST(round(o.order_value * 100) AS BIGINT)) AS cents
  FROM clean_orders o JOIN cats c USING (restaurant_id) WHERE o.success = 1 GROUP BY 1
)
SELECT coalesce(r.category, o.category) AS category, coalesce(n_browsed, 0) AS n_browsed,
       coalesce(n_viewed, 0) AS n_viewed, coalesce(n_added, 0) AS n_added,
       coalesce(n_checked_out, 0) AS n_checked_out, coalesce(orders, 0) AS orders,
       coalesce(cents, 0) / 100.0 AS revenue,
       """ + _pct("coalesce(n_viewed, 0)", "coalesce(n_browsed, 0)") + """ AS pct_browse_to_view
FROM r FULL JOIN o USING (category)
"""


def _csv_field(expr: str, kind: str) -> str:
    if kind == "date":
        text = f"strftime({expr}, '%Y-%m-%d')"
    elif kind == "money":
        text = f"printf('%.2f', {expr})"
    else:
        text = f"CAST({expr} AS VARCHAR)"
    return f"coalesce({text}, '')"


EXPORT_DAILY_METRICS_CSV_SQL = _WITH + "SELECT " + " || ',' || ".join(
    _csv_field(c, k) for c, k in [
        ("activity_date", "date"), ("signups", "int"), ("active_users", "int"), ("total_events", "int"),
        ("sessions", "int"), ("orders", "int"), ("revenue", "money"), ("avg_order_value", "money"),
        ("pct_checkout_to_payment", "money"), ("pct_browse_to_view", "money"), ("churn_7d_pct", "money"),
    ]
) + " AS line FROM daily_kpis"

_GAPS = (5, 10, 15, 20, 30, 45, 60, 90, 120)
SESSION_GAP_SENSITIVITY_SQL = _WITH + ", c AS (" + " UNION ALL ".join(
    f"""
  SELECT {g} AS gap_minutes, count(*) AS events,
         count(*) FILTER (WHERE prev_event_dt IS NULL
                           OR epoch(event_datetime) - epoch(prev_event_dt) >= {(g + 1) * 60}) AS sessions
  FROM sessionized_events"""
    for g in _GAPS
) + ")\nSELECT gap_minutes, sessions, " + _rr("events", "sessions", 4) + " AS avg_events_per_session FROM c"


# --- checks on the raw tables ---------------------------------------------------------------

UNMATCHED_ROWS_SQL = """
SELECT 'events_users' AS relationship, event_id AS row_id, user_id AS key FROM app_events
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'events_restaurants', event_id, restaurant_id FROM app_events
WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
UNION ALL SELECT 'orders_users', CAST(order_id AS VARCHAR), user_id FROM food_orders
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'orders_restaurants', CAST(order_id AS VARCHAR), restaurant_id FROM food_orders
WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
"""
ORPHAN_COUNTS_SQL = """
SELECT 'events_orphan_users' AS check_name, count(*) AS value FROM app_events
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'events_orphan_restaurants', count(*) FROM app_events
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
UNION ALL SELECT 'orders_orphan_users', count(*) FROM food_orders
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
UNION ALL SELECT 'orders_orphan_restaurants', count(*) FROM food_orders
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)
"""
ROW_COUNTS_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS distinct_pk_count FROM app_users
UNION ALL SELECT 'restaurants', count(*), count(DISTINCT restaurant_id) FROM restaurants
UNION ALL SELECT 'events', count(*), count(DISTINCT event_id) FROM app_events
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM food_orders
"""
NULL_DATE_ROWS_SQL = """
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, loaded_at FROM app_users WHERE signup_date IS NULL
UNION ALL SELECT 'events', event_id, loaded_at FROM app_events WHERE event_date IS NULL
UNION ALL SELECT 'orders', CAST(order_id AS VARCHAR), loaded_at FROM food_orders WHERE order_date IS NULL
"""
MISSING_MANDATORY_SQL = """
SELECT 'users_missing_mandatory' AS check_name, count(*) FILTER (WHERE user_id IS NULL OR signup_date IS NULL OR signup_time IS NULL) AS value FROM app_users
UNION ALL SELECT 'events_missing_mandatory', count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR event_date IS NULL OR event_time IS NULL) FROM app_events
UNION ALL SELECT 'orders_missing_mandatory', count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL OR order_date IS NULL OR order_time IS NULL) FROM food_orders
"""
DUPLICATE_KEYS_SQL = """
SELECT 'users_dup_pk' AS check_name, (SELECT count(*) FROM (SELECT user_id FROM app_users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS value
UNION ALL SELECT 'restaurants_dup_pk', (SELECT count(*) FROM (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'events_dup_pk', (SELECT count(*) FROM (SELECT event_id FROM app_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'orders_dup_pk', (SELECT count(*) FROM (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""


def _rules(table: str, required: list[str], widths: dict[str, int], clock: list[str]) -> str:
    parts = [f"CASE WHEN {c} IS NULL THEN '{c}:null' END" for c in required]
    parts += [f"CASE WHEN length({c}) > {w} THEN '{c}:width' END" for c, w in widths.items()]
    parts += [
        f"CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match(trim({c}), {_CLOCK}) THEN '{c}:time' END" for c in clock
    ]
    return f"array_to_string(list_sort(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)), ',')"


_U_RULES = _rules(
    "app_users",
    ["user_id", "signup_date", "age", "churn_7d", "signup_time", "device", "acquisition_channel", "gender", "city"],
    {"device": 20, "acquisition_channel": 50, "gender": 10, "city": 100},
    ["signup_time", "first_order_time"],
)
_E_RULES = _rules(
    "app_events",
    ["event_id", "user_id", "event_date", "event_type", "event_time", "session_id"],
    {"event_id": 36, "event_type": 50, "session_id": 50},
    ["event_time"],
)
_O_RULES = _rules(
    "food_orders",
    ["order_id", "user_id", "order_date", "order_value", "items_count", "delivery_time_min", "success", "order_time", "payment_method"],
    {"payment_method": 50},
    ["order_time"],
)
VALIDATE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT 'app_users' AS table_name, CAST(user_id AS VARCHAR) AS row_key, loaded_at, {_U_RULES} AS reasons FROM app_users
  UNION ALL SELECT 'app_events', event_id, loaded_at, {_E_RULES} FROM app_events
  UNION ALL SELECT 'food_orders', CAST(order_id AS VARCHAR), loaded_at, {_O_RULES} FROM food_orders
) WHERE reasons <> ''
"""
def _repeated(label: str, key: str, source: str, cols: list[str]) -> str:
    row = "row(" + ", ".join(cols) + ")"
    return f"""
  SELECT table_name, row_key, loaded_at, kept_loaded_at, cur IS DISTINCT FROM kept AS conflicting FROM (
    SELECT '{label}' AS table_name, CAST({key} AS VARCHAR) AS row_key, loaded_at,
           row_number() OVER (PARTITION BY {key} ORDER BY loaded_at) AS rn,
           first_value(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at) AS kept_loaded_at,
           first_value({row}) OVER (PARTITION BY {key} ORDER BY loaded_at) AS kept, {row} AS cur
    FROM {source} WHERE {key} IS NOT NULL) WHERE rn > 1
"""


REPEATED_KEY_ROWS_SQL = _WITH + _repeated(
    "users", "user_id", "app_users",
    ["signup_date", "signup_time", "device", "acquisition_channel", "age", "gender", "city", "churn_7d",
     "first_order_date", "first_order_time"],
) + " UNION ALL " + _repeated(
    "events", "event_id", "ev_valid",
    ["user_id", "event_type", "event_date", "event_time", "session_id", "restaurant_id", "product_price", "quantity"],
) + " UNION ALL " + _repeated(
    "orders", "order_id", "ord_valid",
    ["user_id", "order_date", "order_time", "restaurant_id", "order_value", "payment_method", "items_count",
     "delivery_time_min", "success"],
)
INGEST_LANDING_JOB_SQL = _WITH + """
, ev_ann AS (
  SELECT event_id, CASE WHEN event_id IS NULL THEN 'null_key'
    WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM clean_users)
      OR (restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)) THEN 'orphan' END AS r
  FROM app_events
)
, or_ann AS (
  SELECT order_id, CASE WHEN order_id IS NULL THEN 'null_key'
    WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM clean_users)
      OR (restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)) THEN 'orphan' END AS r
  FROM food_orders
)
SELECT 'app_users' AS table_name, (SELECT count(*) FROM app_users) AS rows_read, (SELECT count(*) FROM clean_users) AS rows_kept,
       (SELECT count(*) FROM app_users WHERE user_id IS NULL) AS rows_null_key, 0 AS rows_orphan,
       (SELECT count(*) FROM app_users WHERE user_id IS NOT NULL) - (SELECT count(*) FROM clean_users) AS rows_repeated_key
UNION ALL
SELECT 'restaurants', (SELECT count(*) FROM restaurants), (SELECT count(*) FROM restaurants WHERE restaurant_id IS NOT NULL),
       (SELECT count(*) FROM restaurants WHERE restaurant_id IS NULL), 0, 0
UNION ALL
SELECT 'app_events', (SELECT count(*) FROM app_events), (SELECT count(*) FROM clean_events),
       (SELECT count(*) FROM ev_ann WHERE r = 'null_key'), (SELECT count(*) FROM ev_ann WHERE r = 'orphan'),
       (SELECT count(*) FROM ev_ann WHERE r IS NULL) - (SELECT count(*) FROM clean_events)
UNION ALL
SELECT 'food_orders', (SELECT count(*) FROM food_orders), (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM or_ann WHERE r = 'null_key'), (SELECT count(*) FROM or_ann WHERE r = 'orphan'),
       (SELECT count(*) FROM or_ann WHERE r IS NULL) - (SELECT count(*) FROM clean_orders)
"""
ERASE_USERS_CASCADE_SQL = _WITH + """
, erased AS (SELECT DISTINCT user_id FROM user_erasures)
SELECT 'clean_users' AS table_name, (SELECT count(*) FROM clean_users) AS rows_before,
       (SELECT count(*) FROM clean_users WHERE user_id IN (SELECT user_id FROM erased)) AS rows_erased,
       (SELECT count(*) FROM clean_users WHERE user_id NOT IN (SELECT user_id FROM erased)) AS rows_after
UNION ALL SELECT 'clean_events', (SELECT count(*) FROM clean_events),
       (SELECT count(*) FROM clean_events WHERE user_id IN (SELECT user_id FROM erased)),
       (SELECT count(*) FROM clean_events WHERE user_id NOT IN (SELECT user_id FROM erased))
UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM clean_orders WHERE user_id IN (SELECT user_id FROM erased)),
       (SELECT count(*) FROM clean_orders WHERE user_id NOT IN (SELECT user_id FROM erased))
"""
DELIST_RESTAURANTS_SET_NULL_SQL = _WITH + """
, gone AS (SELECT DISTINCT restaurant_id FROM restaurant_delistings WHERE restaurant_id IN (SELECT restaurant_id FROM restaurants))
SELECT 'restaurants' AS table_name, (SELECT count(*) FROM restaurants WHERE restaurant_id NOT IN (SELECT restaurant_id FROM gone)) AS rows_after,
       (SELECT count(*) FROM restaurants WHERE restaurant_id IN (SELECT restaurant_id FROM gone)) AS rows_changed
UNION ALL SELECT 'clean_events', (SELECT count(*) FROM clean_events),
       (SELECT count(*) FROM clean_events WHERE restaurant_id IN (SELECT restaurant_id FROM gone))
UNION ALL SELECT 'clean_orders', (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM clean_orders WHERE restaurant_id IN (SELECT restaurant_id FROM gone))
"""

# A visit's stages in event order spell a text of digits, in which the journey is a pattern.
VISIT_REVENUE_JOB_SQL = _WITH + """
, spelled AS (
  SELECT s.session_id_generated, s.user_id, min(s.event_datetime) AS started, max(s.event_datetime) AS ended,
         coalesce(string_agg(CASE s.event_type WHEN 'browse_restaurant' THEN '1' WHEN 'view_menu' THEN '2' WHEN 'add_to_cart' THEN '3'
           WHEN 'start_checkout' THEN '4' WHEN 'payment_success' THEN '5' WHEN 'order_complete' THEN '5' END, ''
           ORDER BY s.event_datetime, s.event_id), '') AS path,
         sum(CASE WHEN s.event_type = 'add_to_cart' THEN c.product_price * c.quantity END) AS cart
  FROM sessionized_events s JOIN clean_events c USING (event_id) GROUP BY 1, 2
)
, credited AS (
  SELECT v.session_id_generated, count(*) AS orders, sum(o.order_value) AS revenue
  FROM paid_orders o ASOF JOIN spelled v ON o.user_id = v.user_id AND o.order_datetime >= v.started
  WHERE floor((epoch(o.order_datetime) - epoch(v.ended)) / 60) <= 30 GROUP BY 1
)
SELECT v.session_id_generated, v.user_id,
       CASE WHEN path LIKE '%1%2%3%4%5%' THEN 5 WHEN path LIKE '%1%2%3%4%' THEN 4 WHEN path LIKE '%1%2%3%' THEN 3
            WHEN path LIKE '%1%2%' THEN 2 WHEN path LIKE '%1%' THEN 1 ELSE 0 END AS journey_depth,
       coalesce(cart, 0) AS cart_value, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue,
       path LIKE '%4%' AND path NOT LIKE '%5%' AND orders IS NULL AS abandoned
FROM spelled v LEFT JOIN credited USING (session_id_generated)
"""
VISIT_STEP_FLOW_SQL = _WITH + f"""
, steps AS (
  SELECT lag(event_type) OVER w AS from_step, event_type AS to_step, lead(event_type) OVER w AS next_step,
         epoch(event_datetime) - epoch(lag(event_datetime) OVER w) AS seconds
  FROM sessionized_events WINDOW w AS (PARTITION BY session_id_generated ORDER BY event_datetime, event_id)
)
, flow AS (
  SELECT from_step, to_step, count(*) AS transitions, median(seconds) AS median_seconds FROM steps GROUP BY 1, 2
  UNION ALL SELECT to_step, NULL, count(*), NULL FROM steps WHERE next_step IS NULL GROUP BY 1
)
, totals AS (SELECT *, sum(transitions) OVER (PARTITION BY from_step) AS every FROM flow)
SELECT from_step, to_step, transitions, {_pct('transitions', 'every')} AS share_pct, median_seconds FROM totals
"""
OUTAGE_INCIDENTS_SQL = _WITH + """
, staged AS (
  SELECT date_trunc('hour', event_datetime) AS hour,
         CASE WHEN event_type IN ('payment_success', 'order_complete') THEN 'payment' ELSE event_type END AS stage FROM timed
)
, calendar AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM staged)
, stages AS (SELECT unnest(['browse_restaurant', 'view_menu', 'add_to_cart', 'start_checkout', 'payment']) AS stage)
, counted AS (
  SELECT stage, hour, (SELECT count(*) FROM staged s WHERE s.stage = g.stage AND s.hour = c.hour) AS events
  FROM calendar c CROSS JOIN stages g
)
, compared AS (
  SELECT a.stage, a.hour, a.events, sum(b.events) AS usual, count(*) AS n
  FROM counted a JOIN counted b ON a.stage = b.stage AND b.hour BETWEEN a.hour - INTERVAL 7 DAY AND a.hour - INTERVAL 1 DAY
       AND date_part('hour', a.hour) = date_part('hour', b.hour)
  GROUP BY ALL HAVING a.events < sum(b.events) / (2.0 * count(*))
)
, runs AS (SELECT *, hour - row_number() OVER (PARTITION BY stage ORDER BY hour) * INTERVAL 1 HOUR AS run FROM compared)
SELECT stage, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours, sum(events) AS events,
""" + f"       {_rr('sum(420 * usual // n)', '420', 2)} AS expected_events FROM runs GROUP BY stage, run"
ALERT_DRIVERS_SQL = _WITH + _daily_flags("0.5") + f"""
, alerts AS (
  SELECT activity_date, 'events' AS metric, event_anomaly_flag AS flag FROM daily_flags
  UNION ALL SELECT activity_date, 'users', user_anomaly_flag FROM daily_flags
  UNION ALL SELECT activity_date, 'sessions', session_anomaly_flag FROM daily_flags
)
, numbered AS (SELECT activity_date AS day, row_number() OVER (ORDER BY activity_date) AS no FROM daily_activity)
, days AS (
  SELECT a.activity_date, a.metric, a.flag, d.day, count(*) OVER (PARTITION BY a.activity_date, a.metric) - 1 AS n
  FROM alerts a JOIN numbered own ON own.day = a.activity_date JOIN numbered d ON d.no BETWEEN own.no - 7 AND own.no
  WHERE a.flag <> 'NORMAL'
)
, seen AS (
  SELECT CAST(e.event_datetime AS DATE) AS day, s.segment_type, s.segment_value, count(*) AS events,
         count(DISTINCT e.user_id) AS users, count(DISTINCT e.session_id_generated) AS sessions
  FROM sessionized_events e JOIN seg_long s USING (user_id) GROUP BY 1, 2, 3
)
, summed AS (
  SELECT d.activity_date, d.metric, d.flag, d.n, s.segment_type, s.segment_value,
         sum(CASE WHEN d.day = d.activity_date THEN x ELSE 0 END) AS value, sum(CASE WHEN d.day < d.activity_date THEN x ELSE 0 END) AS before
  FROM days d JOIN (SELECT *, unnest(['events', 'users', 'sessions']) AS metric, unnest([events, users, sessions]) AS x FROM seen) s
       ON s.day = d.day AND s.metric = d.metric GROUP BY ALL
)
, changed AS (
  SELECT *, value * n - before AS change_n, sum(value * n - before) OVER (PARTITION BY activity_date, metric, segment_type) AS all_n FROM summed
)
SELECT activity_date, metric, segment_type, segment_value, flag, value, {_rr('before', 'n', 4)} AS baseline,
       {_rr('change_n', 'n', 4)} AS change, {_pct('change_n', 'all_n')} AS contribution_pct
FROM changed
"""
CUSTOMER_VALUE_SCORES_SQL = _WITH + f"""
, buyers AS (
  SELECT user_id, max(CAST(order_datetime AS DATE)) AS last_order_date, count(*) AS orders,
         sum(CAST(round(order_value * 100) AS BIGINT)) AS cents FROM paid_orders GROUP BY 1
)
, placed AS (
  SELECT *, rank() OVER (ORDER BY last_order_date) - 1 AS r, rank() OVER (ORDER BY orders) - 1 AS f, rank() OVER (ORDER BY cents) - 1 AS m,
         count(*) OVER () AS n, sum(cents) OVER () AS every,
         sum(cents) OVER (ORDER BY cents DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM buyers
)
SELECT user_id, last_order_date, orders, cents / 100.0 AS revenue, 1 + 5 * r // n AS recency_score, 1 + 5 * f // n AS frequency_score,
       1 + 5 * m // n AS monetary_score, {_pct('best', 'every')} AS revenue_share_pct
FROM placed
"""
CHANNEL_LIFETIME_VALUE_SQL = _WITH + f"""
, member AS (SELECT c.user_id, c.cohort_start_date, s.acquisition_channel FROM cohorts c JOIN user_segments s USING (user_id))
, weeks AS (SELECT CAST(unnest(range(9)) AS INTEGER) AS week_index)
, bought AS (
  SELECT m.acquisition_channel, m.cohort_start_date, w.week_index, m.user_id, count(o.order_id) AS n,
         coalesce(sum(CAST(round(o.order_value * 100) AS BIGINT)), 0) AS cents
  FROM member m CROSS JOIN weeks w
       LEFT JOIN paid_orders o ON o.user_id = m.user_id AND CAST(o.order_datetime AS DATE) >= m.cohort_start_date
            AND CAST(o.order_datetime AS DATE) < m.cohort_start_date + 7 * (w.week_index + 1)
  WHERE m.cohort_start_date + 7 * w.week_index <= (SELECT max(CAST(order_datetime AS DATE)) FROM paid_orders)
  GROUP BY ALL
)
SELECT acquisition_channel, cohort_start_date, week_index, count(*) AS users, count(*) FILTER (WHERE n >= 1) AS buyers,
       count(*) FILTER (WHERE n >= 2) AS repeat_buyers, sum(cents) / 100.0 AS revenue, {_rr('sum(cents)', '100 * count(*)', 2)} AS revenue_per_user
FROM bought GROUP BY 1, 2, 3
"""
RESTAURANT_DELIVERY_REPORT_SQL = _WITH + f"""
, o AS (SELECT *, CAST(order_datetime AS DATE) AS day FROM paid_orders)
, judged AS (
  SELECT restaurant_id, delivery_time_min - avg_delivery_min AS delay, day + 56 <= (SELECT max(day) FROM o) AS followed,
         EXISTS (SELECT 1 FROM o n WHERE n.user_id = o.user_id AND n.order_datetime > o.order_datetime AND n.day <= o.day + 56) AS returned
  FROM o JOIN restaurants USING (restaurant_id) WHERE delivery_time_min > 0
)
SELECT restaurant_id, count(*) AS deliveries, count(*) FILTER (WHERE delay > 0) AS late_deliveries,
       {_rr('sum(delay)', 'count(*)', 2)} AS avg_delay_min,
       count(*) FILTER (WHERE followed AND delay <= 0) AS on_time_followed,
       count(*) FILTER (WHERE followed AND delay <= 0 AND returned) AS on_time_returned,
       count(*) FILTER (WHERE followed AND delay > 0) AS late_followed,
       count(*) FILTER (WHERE followed AND delay > 0 AND returned) AS late_returned
FROM judged GROUP BY 1
"""
PROFILE_HISTORY_JOB_SQL = _WITH + f"""
, landed AS (
  SELECT DISTINCT user_id, loaded_at, {_label('device')} AS device, {_label('acquisition_channel')} AS acquisition_channel, age,
         {_label('gender')} AS gender, {_label('city')} AS city FROM app_users WHERE user_id IS NOT NULL
)
, compared AS (
  SELECT *, row_number() OVER w = 1 OR device IS DISTINCT FROM lag(device) OVER w OR age IS DISTINCT FROM lag(age) OVER w
         OR acquisition_channel IS DISTINCT FROM lag(acquisition_channel) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w AS starts
  FROM landed WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at)
)
, versions AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to
  FROM compared WHERE starts WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at)
)
, placed AS (
  SELECT o.user_id, o.order_value, 1 + count(v.version) AS version
  FROM paid_orders o LEFT JOIN versions v ON v.user_id = o.user_id AND v.version > 1 AND v.loaded_at <= o.order_datetime
  GROUP BY o.order_id, o.user_id, o.order_value
)
, sales AS (SELECT user_id, version, count(*) AS orders, sum(order_value) AS revenue FROM placed GROUP BY 1, 2)
SELECT v.user_id, v.version, device, acquisition_channel, age, gender, city, CASE WHEN v.version > 1 THEN loaded_at END AS valid_from,
       valid_to, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
FROM versions v LEFT JOIN sales USING (user_id, version)
"""
RESTAURANT_RECOMMENDATIONS_JOB_SQL = _WITH + """
, known AS (
  SELECT user_id, restaurant_id FROM clean_events WHERE event_type = 'view_menu' AND restaurant_id IS NOT NULL
  UNION SELECT user_id, restaurant_id FROM clean_orders WHERE success = 1 AND restaurant_id IS NOT NULL
)
, weighed AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS k, count(*) OVER (PARTITION BY restaurant_id) AS n FROM known)
, bonds AS (
  SELECT a.restaurant_id, b.restaurant_id AS other, sum(1 / (a.k - 1)) / sqrt(any_value(a.n) * any_value(b.n)) AS bond
  FROM weighed a JOIN weighed b ON a.user_id = b.user_id AND a.restaurant_id <> b.restaurant_id GROUP BY 1, 2
)
, scores AS (SELECT user_id, other AS restaurant_id, round(sum(bond), 6) AS score FROM known JOIN bonds USING (restaurant_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, restaurant_id) AS position, restaurant_id, score
FROM scores ANTI JOIN known USING (user_id, restaurant_id)
WHERE score > 0 AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_delistings)
QUALIFY position <= 10
"""


def _collect() -> dict[str, str]:
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out


# Reference SQL keyed by query name.
ORACLE_SQL: dict[str, str] = _collect()
