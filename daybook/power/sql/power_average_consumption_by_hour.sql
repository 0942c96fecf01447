WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
)
SELECT hour(datetime)::INT AS hour,
       round(avg(total)::DECIMAL(38, 8), 2)::DOUBLE AS average_kwh
FROM readings
GROUP BY ALL
