WITH loads AS (
    SELECT *, 1 AS zone, power_consumption_zone1 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 2 AS zone, power_consumption_zone2 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 3 AS zone, power_consumption_zone3 AS kwh FROM power_consumption
), overall AS (
    SELECT coalesce(sum(power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3), 0) AS kwh
    FROM power_consumption
)
SELECT zone,
       count(kwh) AS readings,
       round(coalesce(sum(kwh), 0), 2)::DOUBLE AS total_kwh,
       round(avg(kwh)::DECIMAL(38, 8), 2)::DOUBLE AS average_kwh,
       round((FROM overall), 2)::DOUBLE AS all_zones_kwh,
       round((100 * coalesce(sum(kwh), 0) / (FROM overall WHERE kwh > 0))::DECIMAL(38, 8), 2)::DOUBLE AS share_percent
FROM (VALUES (1), (2), (3)) zones(zone)
LEFT JOIN loads USING (zone)
GROUP BY zone
