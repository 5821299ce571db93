"""DuckDB SQL equivalents of the `wattbook.queries.steps` queries that need no file unpacking."""

from wattbook.queries.common_sql import (
    CURVE_COLUMNS,
    ANCILLARY_HUBS_SQL,
    MANIFEST,
    MEAN_PRICE,
    NEW_PRICES,
    OUTPUT_KEY,
    RAW_ROWS,
    READINGS,
    SERVICE_HOURS,
)

OUTPUT_FILES = (
    "SELECT object_key, octet_length(content) AS size_bytes FROM monthly_files"
)

REPORT_BYTES = "SELECT iso, object_key, content FROM report_files"

KEY_DATES = f"""
WITH {MANIFEST} SELECT iso, object_key, file_date, partition_date, year_month FROM manifest
"""

FILES_OF_DAY = f"""
WITH {MANIFEST}
SELECT iso, object_key, feed FROM manifest
WHERE feed IS NOT NULL AND partition_date = DATE '2022-11-06'
"""

FIRST_FILES = f"""
WITH {MANIFEST} SELECT iso, feed, partition_date, object_key FROM manifest WHERE picked
"""

UNIONED_FEEDS = f"WITH {RAW_ROWS} SELECT * FROM raw_rows"

DERIVED_COLUMNS = f"""
WITH {READINGS}
SELECT feed, iso, report_id, delivery_day,
    CASE WHEN ending BETWEEN 1 AND 24 THEN ending - 1 END AS hour_beginning,
    date, repeated_hour_flag
FROM parsed
"""

ROWS_WITHOUT_NULLS = f"""
WITH {RAW_ROWS}
SELECT * FROM raw_rows
WHERE delivery_date IS NOT NULL AND dst_flag IS NOT NULL AND NOT isnan(price)
    AND coalesce(node, ancillary_type) IS NOT NULL
    AND (hour_ending IS NOT NULL OR (delivery_hour IS NOT NULL AND delivery_interval IS NOT NULL))
"""

HOURLY_MEANS = f"""
WITH {READINGS}
SELECT iso, node, partition_date, date, repeated_hour_flag, {MEAN_PRICE} AS price,
    round(sum(delivery_interval) * 1000000 / count(delivery_interval)) / 1000000
        AS delivery_interval
FROM readings WHERE feed = 'rtm' GROUP BY ALL
"""

COMPLETE_SERVICE_MEANS = f"WITH {SERVICE_HOURS} SELECT * FROM complete_means"

PIVOTED_SERVICES = f"""
WITH {SERVICE_HOURS}
SELECT iso, partition_date, date, repeated_hour_flag, {CURVE_COLUMNS}
FROM service_means GROUP BY ALL
"""

HOURS_AT_HUBS = f"WITH {SERVICE_HOURS} SELECT *, unnest({ANCILLARY_HUBS_SQL}) AS node FROM service_hours"

PRICES_BY_MONTH = f"WITH {NEW_PRICES} SELECT * FROM new_prices"

DISTINCT_ROWS = "SELECT DISTINCT * FROM stored_prices"

OLD_AND_NEW_ROWS = f"""
WITH {NEW_PRICES}
SELECT * EXCLUDE (is_old), bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
FROM (
    SELECT *, true AS is_old FROM stored_prices
    UNION ALL SELECT *, false FROM new_prices WHERE curve = 'dam'
)
GROUP BY ALL
"""

OUTPUT_KEYS = f"""
SELECT DISTINCT curve, iso, node, year_month, {OUTPUT_KEY} AS output_key FROM stored_prices
"""

ROW_POSITIONS = """
SELECT * RENAME (hour_start AS date),
    (row_number() OVER (PARTITION BY curve, iso, node, year_month
        ORDER BY hour_start, repeated_hour_flag, price NULLS LAST))::INT AS position
FROM (SELECT DISTINCT * FROM stored_prices)
"""
