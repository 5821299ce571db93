"""Shared DuckDB SQL fragments for readings, hourly prices, file selection and output keys.

Written from the definitions rather than the Spark expressions so the two can be cross-checked.
"""

ANCILLARY_CURVES_SQL = "('regup', 'regdown', 'spin', 'nonspin')"
ANCILLARY_HUBS_SQL = """['ANCSVCS_HB_NORTH', 'ANCSVCS_HB_SOUTH', 'ANCSVCS_HB_WEST',
                'ANCSVCS_HB_HOUSTON', 'ANCSVCS_HB_PAN']"""

# Mean rounded to six decimals. Sum as DECIMAL so floating-point error cannot affect rounding ties.
MEAN_PRICE = "round(sum(price::DECIMAL(30, 9)) * 1000000 / count(price)) / 1000000"

RAW_ROWS = """raw_rows AS (
    SELECT 'dam' AS feed, * RENAME (settlement_point AS node, settlement_point_price AS price)
    FROM dam_raw
    UNION ALL BY NAME
    SELECT 'as' AS feed, * RENAME (mcpc AS price) FROM as_raw
    UNION ALL BY NAME
    SELECT 'rtm' AS feed, * RENAME (settlement_point_name AS node, settlement_point_price AS price)
    FROM rtm_raw
)"""

READINGS = RAW_ROWS + """,
cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(delivery_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              AND NOT ends_with(delivery_date, '0000')
             THEN try_strptime(delivery_date, '%m/%d/%Y')::DATE END AS delivery_day,
        coalesce(delivery_hour,
                 try_cast(regexp_extract(hour_ending, '^([0-9]{1,2})(:|$)', 1) AS INT)) AS ending,
        CASE dst_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS repeated_hour_flag,
        coalesce(node, ancillary_type) AS name
    FROM raw_rows
),
parsed AS (
    SELECT *,
        CASE WHEN ending BETWEEN 1 AND 24 THEN delivery_day + to_hours(ending - 1) END AS date,
        CASE WHEN delivery_day IS NULL THEN 'bad_date'
             WHEN ending IS NULL OR ending NOT BETWEEN 1 AND 24 THEN 'bad_hour'
             WHEN repeated_hour_flag IS NULL THEN 'bad_flag'
             WHEN name IS NULL OR name = '' THEN 'no_name'
             WHEN price IS NULL OR NOT isfinite(price) THEN 'no_price' END AS reason
    FROM cells
),
valid_rows AS (SELECT * FROM parsed WHERE reason IS NULL OR reason = 'no_price'),
readings AS (
    SELECT *, strftime(partition_date, '%Y%m') AS year_month FROM parsed WHERE reason IS NULL
)"""

CURVE_COLUMNS = """
    max(price) FILTER (ancillary_type = 'NSPIN') AS nonspin,
    max(price) FILTER (ancillary_type = 'REGDN') AS regdown,
    max(price) FILTER (ancillary_type = 'REGUP') AS regup,
    max(price) FILTER (ancillary_type = 'RRS') AS spin"""

SERVICE_HOURS = f"""{READINGS},
service_means AS (
    SELECT iso, partition_date, ancillary_type, date, repeated_hour_flag, {MEAN_PRICE} AS price
    FROM readings WHERE feed = 'as' GROUP BY ALL
),
required AS (
    SELECT iso, partition_date, count(DISTINCT ancillary_type) AS n_services
    FROM service_means GROUP BY ALL
),
complete_means AS (
    SELECT service_means.* FROM service_means JOIN required USING (iso, partition_date)
    QUALIFY count(*) OVER (PARTITION BY iso, partition_date, date, repeated_hour_flag) = n_services
),
service_hours AS (
    SELECT iso, partition_date, date, repeated_hour_flag, {CURVE_COLUMNS}
    FROM complete_means GROUP BY ALL
),
curve_hours AS (
    SELECT iso, partition_date, date, repeated_hour_flag,
        unnest(['nonspin', 'regdown', 'regup', 'spin']) AS curve,
        unnest([nonspin, regdown, regup, spin]) AS price
    FROM service_hours
)"""

NEW_PRICES = f"""{SERVICE_HOURS},
new_prices AS (
    SELECT 'dam' AS curve, iso, node, year_month, date AS hour_start, repeated_hour_flag, price
    FROM readings WHERE feed = 'dam'
    UNION ALL
    SELECT feed, iso, node, year_month, date, repeated_hour_flag, {MEAN_PRICE}
    FROM readings WHERE feed = 'rtm' GROUP BY ALL
    UNION ALL
    SELECT curve, iso, unnest({ANCILLARY_HUBS_SQL}), strftime(partition_date, '%Y%m'),
        date, repeated_hour_flag, price
    FROM curve_hours
)"""

HOURLY_MEAN_PRICES = f"""hours AS (
    SELECT curve, iso, node, hour_start, repeated_hour_flag, {MEAN_PRICE} AS price
    FROM (SELECT DISTINCT * EXCLUDE (year_month) FROM stored_prices WHERE isfinite(price))
    GROUP BY ALL
)"""

HOURLY_MAX_PRICES = """hours AS (
    SELECT curve, iso, node, hour_start, repeated_hour_flag, max(price) AS price
    FROM stored_prices WHERE isfinite(price) GROUP BY ALL
)"""

# Convert the local timestamps in `hours` to UTC. Daylight saving time runs from the second Sunday
# in March to the first Sunday in November.
VALID_HOURS = """changes AS (
    SELECT *,
        make_date(year(hour_start), 3, 14) AS march, make_date(year(hour_start), 11, 7) AS november,
        march - dayofweek(march)::INT + INTERVAL 2 HOUR AS skipped,
        november - dayofweek(november)::INT + INTERVAL 1 HOUR AS repeated
    FROM hours
),
placed AS (
    SELECT * EXCLUDE (march, november, skipped, repeated),
        CASE WHEN hour_start = skipped THEN NULL
             WHEN hour_start = repeated THEN hour_start + to_hours(5 + repeated_hour_flag)
             WHEN repeated_hour_flag = 1 THEN NULL
             WHEN hour_start BETWEEN skipped AND repeated THEN hour_start + INTERVAL 5 HOUR
             ELSE hour_start + INTERVAL 6 HOUR END AS utc_start
    FROM changes
),
real_hours AS (
    SELECT *, (epoch(utc_start) / 3600)::BIGINT AS hour_no FROM placed WHERE utc_start IS NOT NULL
)"""

MANIFEST = """keyed AS (
    SELECT iso, object_key, octet_length(content) AS size_bytes,
        CASE left(object_key, 8)
            WHEN '00012331' THEN 'dam' WHEN '00012329' THEN 'as' WHEN '00012301' THEN 'rtm'
        END AS feed,
        string_split(object_key, '.') AS fields,
        coalesce(nullif(regexp_extract(object_key, '_([0-9]{8})_', 1), ''),
                 CASE WHEN len(fields) >= 5 THEN fields[4] END) AS date_text
    FROM report_files
),
dated AS (
    SELECT iso, object_key, feed, size_bytes,
        CASE WHEN regexp_full_match(date_text, '[0-9]{8}')
             THEN try_strptime(date_text, '%Y%m%d')::DATE END AS file_date,
        file_date + 1 AS partition_date,
        strftime(partition_date, '%Y%m') AS year_month
    FROM keyed
),
manifest AS (
    SELECT *,
        coalesce(feed IS NOT NULL AND partition_date >= DATE '2022-01-01'
                 AND object_key = min(object_key) OVER (PARTITION BY iso, feed, partition_date),
                 false) AS picked
    FROM dated
)"""

OUTPUT_KEY = r"""CASE WHEN node NOT IN ('', '.', '..') AND NOT regexp_matches(node, '[/\\]')
              AND strlen(node) <= 200
    THEN format('actuals/{}/{}/{}/{}/{}_{}_{}.csv.gz',
                curve, iso, node, left(year_month, 4), node, curve, year_month) END"""
