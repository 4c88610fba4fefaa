"""Reference SQL (DuckDB dialect) for the delivery-feed checks, used to test them."""

from __future__ import annotations

from farebox.operators.contract_sql import ALL_YELLOW, ANY_BROKEN

DELIVERY_LATENESS_SQL = f"""
WITH t AS (
    SELECT year, month, tpep_pickup_datetime,
           CAST(tpep_pickup_datetime AS DATE) AS d, make_date(year, month, 1) AS m0
    FROM {ALL_YELLOW}
)
SELECT year, month,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE d >= m0 AND d < m0 + INTERVAL 1 MONTH) AS BIGINT) AS in_month_rows,
       CAST(count(*) FILTER (WHERE d < m0) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE d >= m0 + INTERVAL 1 MONTH) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS missing_pickup_rows,
       CAST(max(CASE WHEN d < m0 THEN date_diff('day', d, m0) END) AS INTEGER) AS max_days_late
FROM t
GROUP BY year, month
"""

DUPLICATE_ROWS_SQL = f"""
WITH copies AS (SELECT *, count(*) AS n FROM {ALL_YELLOW} GROUP BY ALL)
SELECT year, month,
       CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_copies
FROM copies
GROUP BY year, month
"""

ZONE_BALANCE_SQL = f"""
WITH accepted AS (SELECT * FROM {ALL_YELLOW} WHERE NOT {ANY_BROKEN}),
     movements AS (
    SELECT PULocationID AS zone, tpep_pickup_datetime AS moment, 1 AS pickup, 0 AS dropoff FROM accepted
    UNION ALL
    SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM accepted
)
SELECT CAST(zone AS INTEGER) AS location_id, CAST(date_trunc('hour', moment) AS TIMESTAMP) AS hour_start,
       CAST(sum(pickup) AS BIGINT) AS pickups, CAST(sum(dropoff) AS BIGINT) AS dropoffs,
       CAST(sum(dropoff) - sum(pickup) AS BIGINT) AS net_cabs
FROM movements
GROUP BY ALL
"""
