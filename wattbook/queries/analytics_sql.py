"""DuckDB reference SQL for the queries in `wattbook.queries.analytics` with exact results."""

from wattbook.queries.common_sql import (
    HOURLY_MAX_PRICES,
    HOURLY_MEAN_PRICES,
    READINGS,
    VALID_HOURS,
)

PRICES_IN_UTC = (
    f"WITH hours AS (SELECT * FROM stored_prices), {VALID_HOURS} SELECT * FROM placed"
)

ROLLING_STATS = f"""
WITH {HOURLY_MEAN_PRICES}, {VALID_HOURS}
SELECT curve, iso, node, hour_start, repeated_hour_flag, price, count(*) OVER week AS n_hours,
    avg(price) OVER week AS mean_price, stddev_samp(price) OVER week AS stddev_price
FROM real_hours WHERE curve IN ('dam', 'rtm')
WINDOW week AS (PARTITION BY curve, iso, node ORDER BY hour_no RANGE 167 PRECEDING)
"""

SPIKE_EPISODES = f"""
WITH {HOURLY_MAX_PRICES}, {VALID_HOURS},
spikes AS (
    SELECT *, hour_no - 1 IS DISTINCT FROM lag(hour_no) OVER (
        PARTITION BY iso, node ORDER BY hour_no) AS opens
    FROM real_hours WHERE curve = 'rtm' AND price >= 100
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY iso, node ORDER BY hour_no) AS episode FROM spikes
)
SELECT iso, node, min(hour_start) AS start_hour, arg_min(repeated_hour_flag, hour_no) AS start_flag,
    max(hour_start) AS end_hour, count(*) AS n_hours, max(price) AS peak_price,
    avg(price) AS mean_price
FROM numbered GROUP BY iso, node, episode
"""

FILLED_HOURS = f"""
WITH {HOURLY_MEAN_PRICES}, {VALID_HOURS},
spans AS (
    SELECT *, lead(hour_no) OVER series - hour_no AS span, lead(price) OVER series AS next_price
    FROM real_hours WINDOW series AS (PARTITION BY curve, iso, node ORDER BY hour_no)
),
steps AS (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span <= 4),
moments AS (SELECT *, timezone('UTC', utc_start + to_hours(step)) AS moment FROM steps)
SELECT curve, iso, node, hour_start, repeated_hour_flag, price, false AS filled FROM real_hours
UNION ALL
SELECT curve, iso, node, timezone('America/Chicago', moment) AS wall,
    (wall = timezone('America/Chicago', moment - INTERVAL 1 HOUR))::INT,
    round((round(price * 1e6) * (span - step) + round(next_price * 1e6) * step) / span) / 1e6, true
FROM moments
"""

PRICE_MATRIX = f"""
WITH {HOURLY_MEAN_PRICES},
energy AS (
    SELECT iso, node, hour_start, repeated_hour_flag,
        max(price) FILTER (curve = 'dam') AS dam, max(price) FILTER (curve = 'rtm') AS rtm
    FROM hours WHERE curve IN ('dam', 'rtm') GROUP BY ALL
),
services AS (
    SELECT iso, hour_start, repeated_hour_flag,
        max(price) FILTER (curve = 'regup') AS regup,
        max(price) FILTER (curve = 'regdown') AS regdown,
        max(price) FILTER (curve = 'spin') AS spin,
        max(price) FILTER (curve = 'nonspin') AS nonspin
    FROM hours WHERE node = 'ANCSVCS_HB_NORTH' GROUP BY ALL
)
SELECT * FROM energy LEFT JOIN services USING (iso, hour_start, repeated_hour_flag)
"""

DAILY_SPREAD = f"""
WITH {READINGS},
means AS (
    SELECT feed, iso, node, delivery_day, date, repeated_hour_flag, avg(price) AS price
    FROM readings WHERE feed <> 'as' GROUP BY ALL
)
SELECT iso, node, delivery_day, count(*) AS n_hours,
    avg(dam.price) AS mean_dam, avg(rtm.price) AS mean_rtm,
    avg(abs(rtm.price - dam.price)) AS mean_abs_spread,
    round(min(rtm.price - dam.price), 6) AS min_spread,
    round(max(rtm.price - dam.price), 6) AS max_spread
FROM means AS dam JOIN means AS rtm USING (iso, node, delivery_day, date, repeated_hour_flag)
WHERE dam.feed = 'dam' AND rtm.feed = 'rtm'
GROUP BY ALL
"""

BLOCK_AVERAGES = f"""
WITH {HOURLY_MEAN_PRICES}
SELECT curve, iso, node, strftime(hour_start, '%Y%m') AS calendar_month,
    CASE WHEN hour(hour_start) NOT BETWEEN 6 AND 21 THEN 'night'
         WHEN isodow(hour_start) <= 5 THEN 'weekday_peak' ELSE 'weekend_peak' END AS block,
    count(*) AS n_hours, avg(price) AS mean_price
FROM hours GROUP BY ALL
"""

CALENDAR_ROLLUP = f"""
WITH {HOURLY_MEAN_PRICES},
periods AS (
    SELECT *, unnest(['day', 'month', 'year']) AS grain,
        left(hour_start::VARCHAR, unnest([10, 7, 4])) AS period
    FROM hours
)
SELECT curve, iso, node, grain, period, count(*) AS n_hours,
    count(*) FILTER (price < 0) AS negative_hours,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM periods GROUP BY ALL
"""

TOP_HOURS = f"""
WITH {HOURLY_MAX_PRICES}
SELECT curve, iso, strftime(hour_start, '%Y%m') AS calendar_month,
    (row_number() OVER (PARTITION BY curve, iso, calendar_month
        ORDER BY price DESC, hour_start, repeated_hour_flag, node))::INT AS position,
    node, hour_start, repeated_hour_flag, price
FROM hours WHERE curve IN ('dam', 'rtm')
QUALIFY position <= 10
"""

HUB_BASIS = f"""
WITH {HOURLY_MEAN_PRICES},
hubs AS (
    SELECT * RENAME (node AS hub, price AS hub_price) FROM hours WHERE starts_with(node, 'HB_')
)
SELECT curve, iso, node, hub, strftime(hour_start, '%Y%m') AS calendar_month,
    count(*) AS n_hours, avg(price - hub_price) AS mean_basis,
    CASE WHEN count(*) >= 24 AND count(DISTINCT price) > 1 AND count(DISTINCT hub_price) > 1
         THEN corr(price, hub_price) END AS correlation
FROM hours JOIN hubs USING (curve, iso, hour_start, repeated_hour_flag)
WHERE curve IN ('dam', 'rtm') AND NOT starts_with(node, 'HB_')
GROUP BY ALL
"""

HEDGE_RATIOS = f"""
WITH {HOURLY_MAX_PRICES}
SELECT iso, node, count(*) AS n_hours,
    regr_slope(rtm.price, dam.price) AS slope, regr_intercept(rtm.price, dam.price) AS intercept,
    CASE WHEN count(DISTINCT rtm.price) > 1 THEN corr(rtm.price, dam.price) ** 2 END AS r2
FROM hours AS dam JOIN hours AS rtm USING (iso, node, hour_start, repeated_hour_flag)
WHERE dam.curve = 'dam' AND rtm.curve = 'rtm'
GROUP BY ALL HAVING n_hours >= 24 AND count(DISTINCT dam.price) > 1
"""

PRICE_ZONES = f"""
WITH RECURSIVE {HOURLY_MAX_PRICES},
dam AS (SELECT * FROM hours WHERE curve = 'dam'),
links AS (
    SELECT iso, a.node, b.node AS other
    FROM dam AS a JOIN dam AS b USING (iso, hour_start, repeated_hour_flag)
    WHERE a.node <> b.node
    GROUP BY ALL
    HAVING count(*) >= 24
        AND 10 * count(*) FILTER (round(abs(a.price - b.price), 6) <= 0.5) >= 9 * count(*)
),
reach AS (
    SELECT DISTINCT iso, node, node AS origin FROM dam
    UNION SELECT iso, other, origin FROM reach JOIN links USING (iso, node)
),
degrees AS (SELECT iso, node, count(*) AS n FROM links GROUP BY ALL)
SELECT iso, node, coalesce(n, 0) AS n_links, min(origin) AS zone, count(*) AS zone_size
FROM reach LEFT JOIN degrees USING (iso, node) GROUP BY ALL
"""
