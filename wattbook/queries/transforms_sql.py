"""DuckDB SQL equivalents of the `wattbook.queries.transforms` queries."""

from wattbook.queries.common_sql import (
    ANCILLARY_CURVES_SQL,
    MEAN_PRICE,
    NEW_PRICES,
    READINGS,
    SERVICE_HOURS,
)

DAM_HOURS = f"""
WITH {READINGS}
SELECT iso, partition_date, date, node, price AS dam, repeated_hour_flag
FROM readings WHERE feed = 'dam'
"""

ANCILLARY_HOURS = f"WITH {SERVICE_HOURS} SELECT * FROM service_hours"

RTM_HOURS = f"""
WITH {READINGS}
SELECT iso, node, repeated_hour_flag, {MEAN_PRICE} AS rtm, date
FROM readings WHERE feed = 'rtm' GROUP BY ALL
"""


def _build_merge_sql(curves: str, price: str) -> str:
    return f"""
WITH {NEW_PRICES},
old_rows AS (SELECT * REPLACE ({price} AS price) FROM stored_prices WHERE curve IN {curves}),
new_rows AS (SELECT * FROM new_prices WHERE curve IN {curves})
SELECT * FROM old_rows ANTI JOIN new_rows USING (curve, iso, node, year_month)
UNION ALL (
    SELECT * FROM old_rows SEMI JOIN new_rows USING (curve, iso, node, year_month)
    UNION SELECT * FROM new_rows
)
"""


MERGED_DAM_PRICES = _build_merge_sql("('dam')", "price")
MERGED_ANCILLARY_PRICES = _build_merge_sql(ANCILLARY_CURVES_SQL, "round(price, 6)")
MERGED_RTM_PRICES = _build_merge_sql("('rtm')", "round(price, 6)")

CURRENT_DAM_PRICES = f"""
WITH {READINGS},
seeded AS (
    SELECT iso, node, hour_start, repeated_hour_flag, max(price) AS old_price
    FROM stored_prices WHERE curve = 'dam' AND isfinite(price) GROUP BY ALL
),
winners AS (
    SELECT iso, node, date AS hour_start, repeated_hour_flag, price AS new_price, received_at
    FROM readings WHERE feed = 'dam'
    QUALIFY row_number() OVER (
        PARTITION BY iso, node, date, repeated_hour_flag ORDER BY received_at DESC, price DESC) = 1
)
SELECT iso, node, hour_start, repeated_hour_flag,
    coalesce(new_price, old_price) AS price, received_at,
    CASE WHEN new_price IS NULL THEN 'kept' WHEN old_price IS NULL THEN 'inserted'
         WHEN new_price = old_price THEN 'unchanged' ELSE 'updated' END AS action
FROM seeded FULL JOIN winners USING (iso, node, hour_start, repeated_hour_flag)
"""

CORRECTED_RTM_HOURS = f"""
WITH {READINGS},
kept AS (
    SELECT *, count(*) OVER slot - 1 AS superseded
    FROM readings WHERE feed = 'rtm' AND delivery_interval BETWEEN 1 AND 4
    WINDOW slot AS (PARTITION BY iso, node, date, repeated_hour_flag, delivery_interval)
    QUALIFY row_number() OVER (slot ORDER BY received_at DESC, price DESC) = 1
)
SELECT iso, node, date, repeated_hour_flag, {MEAN_PRICE} AS rtm,
    count(*) AS n_intervals, sum(superseded)::BIGINT AS n_superseded
FROM kept GROUP BY ALL
"""

DAM_PRICE_VERSIONS = f"""
WITH {READINGS},
arrivals AS (
    SELECT iso, node, date, repeated_hour_flag, received_at, max(price) AS price
    FROM readings WHERE feed = 'dam' GROUP BY ALL
),
revised AS (
    SELECT * FROM arrivals
    QUALIFY price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY iso, node, date, repeated_hour_flag ORDER BY received_at)
)
SELECT iso, node, date, repeated_hour_flag, (row_number() OVER history)::INT AS version, price,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM revised
WINDOW history AS (PARTITION BY iso, node, date, repeated_hour_flag ORDER BY received_at)
"""

RTM_ASOF_DAM_ARRIVAL = f"""
WITH {READINGS},
arrivals AS (SELECT DISTINCT iso, node, received_at FROM readings WHERE feed = 'dam'),
newest AS (
    SELECT DISTINCT iso, node, received_at,
        max(struct_pack(date, repeated_hour_flag, delivery_interval, received_at, price))
            OVER (PARTITION BY iso, node ORDER BY received_at) AS known
    FROM readings WHERE feed = 'rtm' AND delivery_interval BETWEEN 1 AND 4
)
SELECT iso, node, received_at AS dam_received_at, known.date AS rtm_date,
    known.repeated_hour_flag, known.delivery_interval, known.price AS rtm
FROM arrivals ASOF LEFT JOIN newest USING (iso, node, received_at)
"""
