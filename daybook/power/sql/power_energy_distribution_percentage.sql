WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
)
SELECT round((100 * coalesce(sum(power_consumption_zone1), 0) / sum(total))::DECIMAL(38, 8), 2)::DOUBLE
           AS zone1_percent,
       round((100 * coalesce(sum(power_consumption_zone2), 0) / sum(total))::DECIMAL(38, 8), 2)::DOUBLE
           AS zone2_percent,
       round((100 * coalesce(sum(power_consumption_zone3), 0) / sum(total))::DECIMAL(38, 8), 2)::DOUBLE
           AS zone3_percent
FROM readings
HAVING sum(total) > 0
