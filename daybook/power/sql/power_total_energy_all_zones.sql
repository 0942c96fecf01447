WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
)
SELECT round(coalesce(sum(total), 0), 2)::DOUBLE AS total_kwh
FROM readings
