WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), measured AS (
    SELECT date_trunc('hour', datetime) AS start, count(*) AS readings, avg(total) AS mean
    FROM readings
    WHERE total IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS hour_start FROM measured
)
SELECT hour_start,
       if(earlier.start = hour_start, earlier.readings, 0) AS readings,
       earlier.mean + if(earlier.start = hour_start, 0,
           (later.mean - earlier.mean) * epoch(hour_start - earlier.start) / epoch(later.start - earlier.start))
           AS average_kwh,
       earlier.start <> hour_start AS interpolated
FROM hours
ASOF JOIN measured earlier ON hour_start >= earlier.start
ASOF JOIN measured later ON hour_start <= later.start
