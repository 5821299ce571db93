"""DuckDB reference SQL for the queries in `wattbook.queries.quality`."""

from wattbook.queries.common_sql import (
    ANCILLARY_HUBS_SQL,
    ANCILLARY_CURVES_SQL,
    HOURLY_MAX_PRICES,
    READINGS,
    VALID_HOURS,
)

DAILY_COVERAGE = f"""
WITH {READINGS},
feeds AS (SELECT iso, unnest(['dam', 'as', 'rtm']) AS feed FROM (SELECT DISTINCT iso FROM parsed)),
expected AS (
    SELECT *, unnest(generate_series(
        DATE '2022-01-01', DATE '2023-03-31', INTERVAL 1 DAY))::DATE AS partition_date
    FROM feeds
)
SELECT iso, feed, partition_date, count(report_id) AS n_rows,
    count(DISTINCT report_id) AS n_reports, count(report_id) FILTER (reason IS NULL) AS n_usable,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN n_usable = 0 THEN 'unusable'
         ELSE 'loaded' END AS status
FROM expected LEFT JOIN parsed USING (iso, feed, partition_date)
GROUP BY iso, feed, partition_date
"""

QUARANTINED_ROWS = f"""
WITH {READINGS}
SELECT feed, report_id, iso, partition_date, delivery_date,
    coalesce(hour_ending, delivery_hour::VARCHAR) AS hour_text, name,
    CASE WHEN isfinite(price) THEN price END AS price, dst_flag, reason
FROM parsed WHERE reason IS NOT NULL
"""

INCOMPLETE_ANCILLARY_HOURS = f"""
WITH {READINGS},
listed AS (
    SELECT iso, partition_date, date, repeated_hour_flag, name, bool_or(reason IS NULL) AS priced
    FROM valid_rows WHERE feed = 'as' GROUP BY ALL
)
SELECT iso, partition_date, date, repeated_hour_flag, name AS missing_service,
    CASE WHEN priced IS NULL THEN 'absent' ELSE 'unpriced' END AS cause
FROM (SELECT DISTINCT iso, partition_date, date, repeated_hour_flag FROM listed)
JOIN (SELECT DISTINCT iso, partition_date, name FROM listed WHERE priced)
    USING (iso, partition_date)
LEFT JOIN listed USING (iso, partition_date, date, repeated_hour_flag, name)
WHERE priced IS NOT TRUE
"""

INTERVAL_COMPLETENESS = f"""
WITH {READINGS},
hours AS (
    SELECT iso, node, delivery_day, date, repeated_hour_flag, count(*) AS n,
        count(DISTINCT delivery_interval) FILTER (delivery_interval BETWEEN 1 AND 4) AS slots,
        count(*) FILTER (delivery_interval BETWEEN 1 AND 4) AS numbered
    FROM readings WHERE feed = 'rtm' GROUP BY ALL
)
SELECT iso, node, delivery_day, sum(n)::BIGINT AS n_rows, count(*) AS n_hours,
    count(*) FILTER (slots = 4) AS complete_hours, sum(4 - slots)::BIGINT AS missing_intervals,
    sum(numbered - slots)::BIGINT AS repeated_rows, sum(n - numbered)::BIGINT AS odd_rows
FROM hours GROUP BY ALL
"""

CLOCK_AUDIT = f"""
WITH {READINGS},
hours AS (
    SELECT DISTINCT feed, iso, delivery_day, date AS hour_start, repeated_hour_flag FROM valid_rows
),
{VALID_HOURS},
lengths AS (
    SELECT DISTINCT delivery_day,
        24 + (delivery_day = repeated::DATE)::BIGINT - (delivery_day = skipped::DATE)::BIGINT
            AS expected_hours
    FROM changes
)
SELECT feed, iso, delivery_day, expected_hours, expected_hours - count(utc_start) AS missing_hours,
    count(*) FILTER (utc_start IS NULL AND repeated_hour_flag = 1) AS false_repeats,
    count(*) FILTER (utc_start IS NULL AND repeated_hour_flag = 0) AS skipped_hours,
    missing_hours = 0 AND false_repeats = 0 AND skipped_hours = 0 AS ok
FROM placed JOIN lengths USING (delivery_day)
GROUP BY feed, iso, delivery_day, expected_hours
"""

LATE_ARRIVALS = f"""
WITH {READINGS},
due_rows AS (
    SELECT *, delivery_day + (feed = 'rtm')::INT AS due, (due + 1)::TIMESTAMP AS deadline
    FROM readings
)
SELECT feed, iso, delivery_day, count(*) AS n_rows,
    count(*) FILTER (received_at > deadline) AS late_rows,
    count(*) FILTER (partition_date <> due) AS misfiled_rows,
    max(received_at) AS last_received_at,
    greatest(0, floor(max(epoch(received_at - deadline)) / 60))::BIGINT AS max_late_minutes
FROM due_rows GROUP BY ALL
"""

ROSTER_CHANGES = f"""
WITH {READINGS},
rosters AS (
    SELECT iso, partition_date, list(DISTINCT node) AS nodes
    FROM valid_rows WHERE feed = 'dam' GROUP BY ALL
),
steps AS (
    SELECT *, lag(partition_date) OVER market AS previous_date, lag(nodes) OVER market AS earlier
    FROM rosters WINDOW market AS (PARTITION BY iso ORDER BY partition_date)
    QUALIFY previous_date IS NOT NULL
)
SELECT iso, partition_date, node, previous_date,
    CASE WHEN list_contains(nodes, node) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(nodes || earlier) AS node FROM steps)
WHERE list_contains(nodes, node) <> list_contains(earlier, node)
"""

MONTHLY_COVERAGE = f"""
WITH {HOURLY_MAX_PRICES}, {VALID_HOURS},
expected AS (
    SELECT *,
        unnest(generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS start
    FROM (SELECT DISTINCT curve, iso, node FROM stored_prices)
),
counts AS (
    SELECT curve, iso, node, date_trunc('month', hour_start) AS start, count(*) AS n
    FROM real_hours GROUP BY ALL
)
SELECT curve, iso, node, strftime(start, '%Y%m') AS calendar_month,
    24 * day(last_day(start)) + CASE month(start) WHEN 3 THEN -1 WHEN 11 THEN 1 ELSE 0 END
        AS expected_hours,
    coalesce(n, 0) AS priced_hours,
    CASE priced_hours WHEN 0 THEN 'empty' WHEN expected_hours THEN 'full'
         ELSE 'partial' END AS status
FROM expected LEFT JOIN counts USING (curve, iso, node, start)
"""

FRESHNESS = """
SELECT curve, iso, node, max(hour_start) FILTER (isfinite(price)) AS last_hour,
    date_diff('minute', last_hour + INTERVAL 1 HOUR, TIMESTAMP '2022-11-09') AS lag_minutes,
    lag_minutes IS NULL OR lag_minutes > 60 AS stale
FROM stored_prices GROUP BY curve, iso, node
"""

SERIES_GAPS = f"""
WITH {HOURLY_MAX_PRICES}, {VALID_HOURS}
SELECT curve, iso, node,
    lag(hour_start) OVER series AS before_hour, lag(repeated_hour_flag) OVER series AS before_flag,
    hour_start AS after_hour, repeated_hour_flag AS after_flag,
    hour_no - lag(hour_no) OVER series - 1 AS missing_hours
FROM real_hours
WINDOW series AS (PARTITION BY curve, iso, node ORDER BY hour_no)
QUALIFY missing_hours > 0
"""

CONFLICTING_PRICES = """
SELECT curve, iso, node, hour_start, repeated_hour_flag, count(DISTINCT price) AS n_prices,
    count(*) AS n_rows, count(DISTINCT year_month) AS n_months,
    min(price) AS min_price, max(price) AS max_price
FROM stored_prices WHERE isfinite(price) GROUP BY ALL HAVING n_prices > 1
"""

HUB_CONSISTENCY = f"""
WITH entries AS (
    SELECT iso, curve, year_month, hour_start, repeated_hour_flag, price, list(node) AS holders
    FROM stored_prices WHERE curve IN {ANCILLARY_CURVES_SQL} AND list_contains({ANCILLARY_HUBS_SQL}, node)
    GROUP BY ALL
)
SELECT iso, curve, year_month, node,
    count(*) FILTER (list_contains(holders, node)) AS n_entries,
    count(*) FILTER (NOT list_contains(holders, node)) AS missing_entries,
    min(hour_start) FILTER (NOT list_contains(holders, node)) AS first_missing_hour
FROM (SELECT *, unnest({ANCILLARY_HUBS_SQL}) AS node FROM entries)
GROUP BY ALL
"""

REPARTITIONED_MONTHS = """
WITH filed AS (SELECT *, strftime(hour_start, '%Y%m') AS own_month FROM stored_prices),
earlier AS (
    SELECT curve, iso, node, year_month, count(*) AS rows_before,
        count(*) FILTER (own_month <> year_month) AS moved_out
    FROM filed GROUP BY ALL
),
later AS (
    SELECT curve, iso, node, own_month AS year_month,
        count(*) FILTER (own_month <> filed.year_month) AS moved_in,
        count(DISTINCT (hour_start, repeated_hour_flag, price)) AS rows_after
    FROM filed GROUP BY ALL
)
SELECT curve, iso, node, year_month,
    coalesce(rows_before, 0) AS rows_before, coalesce(moved_out, 0) AS moved_out,
    coalesce(moved_in, 0) AS moved_in, coalesce(rows_after, 0) AS rows_after
FROM earlier FULL JOIN later USING (curve, iso, node, year_month)
"""
