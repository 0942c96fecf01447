WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), hours AS (
    SELECT hour(datetime)::INT AS hour, avg(total) AS mean FROM readings WHERE total IS NOT NULL GROUP BY ALL
)
SELECT first(hour ORDER BY mean DESC, hour) AS hour, round(max(mean)::DECIMAL(38, 8), 2)::DOUBLE AS average_kwh
FROM hours
