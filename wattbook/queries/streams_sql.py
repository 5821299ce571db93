"""DuckDB SQL for the results of the `wattbook.queries.streams` jobs after all input is processed."""

from wattbook.queries.common_sql import MEAN_PRICE, READINGS, SERVICE_HOURS

RTM_HOUR_SUMMARIES = f"""
WITH {READINGS}
SELECT iso, node, date, repeated_hour_flag, {MEAN_PRICE} AS rtm, count(*) AS n_rows,
    min(price) AS min_price, max(price) AS max_price
FROM readings WHERE feed = 'rtm' GROUP BY ALL
"""

COMPLETE_CURVE_HOURS = f"WITH {SERVICE_HOURS} SELECT * FROM curve_hours"

LATEST_PRICES = f"""
WITH {READINGS}
SELECT iso, node, date, repeated_hour_flag, delivery_interval, received_at, price,
    count(*) OVER (PARTITION BY iso, node) AS n_rows
FROM readings WHERE feed = 'rtm' AND delivery_interval BETWEEN 1 AND 4
QUALIFY n_rows = row_number() OVER (
    PARTITION BY iso, node ORDER BY date, repeated_hour_flag, delivery_interval, received_at, price)
"""

SPREAD_ALERTS = f"""
WITH {READINGS}
SELECT DISTINCT iso, node, date, repeated_hour_flag, live.delivery_interval,
    live.price AS rtm, ahead.price AS dam, round(live.price - ahead.price, 6) AS spread
FROM readings AS live JOIN readings AS ahead USING (iso, node, date, repeated_hour_flag)
WHERE live.feed = 'rtm' AND ahead.feed = 'dam' AND abs(spread) >= 100
"""
