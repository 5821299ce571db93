"""DuckDB reference SQL for the queries in `wattbook.queries.files` that need no decompression."""

from wattbook.queries.common_sql import MANIFEST, OUTPUT_KEY

REPORT_MANIFEST = f"WITH {MANIFEST} SELECT * FROM manifest"

OBJECT_DIGESTS = """
SELECT iso, object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256,
    count(*) OVER copies AS n_copies, min(object_key) OVER copies AS first_key
FROM report_files
WINDOW copies AS (PARTITION BY iso, content)
"""

DAYS_TO_RERUN = f"""
WITH {MANIFEST},
arrivals AS (
    SELECT manifest.*, modified_at, (partition_date + 1)::TIMESTAMP AS run_time
    FROM manifest JOIN report_files USING (iso, object_key)
),
taken AS (
    SELECT iso, feed, partition_date, min(object_key) AS taken_key
    FROM arrivals WHERE modified_at <= run_time GROUP BY ALL
)
SELECT iso, feed, partition_date, object_key, modified_at, taken_key,
    floor(epoch(modified_at - run_time) / 60)::BIGINT AS late_minutes
FROM arrivals LEFT JOIN taken USING (iso, feed, partition_date)
WHERE picked AND object_key IS DISTINCT FROM taken_key
"""

EXPORTED_SERIES = f"""
SELECT {OUTPUT_KEY} AS output_key,
    CASE curve WHEN 'rtm' THEN 'repeated_hour_flag,rtm,date'
         ELSE 'date,' || curve || ',repeated_hour_flag' END AS header,
    count(*) AS n_rows, min(hour_start) AS first_date, max(hour_start) AS last_date,
    last(price ORDER BY hour_start, repeated_hour_flag, price NULLS LAST) AS last_price
FROM (SELECT DISTINCT * FROM stored_prices)
WHERE output_key IS NOT NULL
GROUP BY ALL
"""
