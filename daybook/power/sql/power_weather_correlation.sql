WITH loads AS (
    SELECT *, 1 AS zone, power_consumption_zone1 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 2 AS zone, power_consumption_zone2 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 3 AS zone, power_consumption_zone3 AS kwh FROM power_consumption
), samples AS (
    SELECT zone, kwh,
           unnest(['temperature', 'humidity', 'wind_speed', 'general_diffuse_flows', 'diffuse_flows']) AS measure,
           unnest([temperature, humidity, wind_speed, general_diffuse_flows, diffuse_flows]) AS amount
    FROM (VALUES (1), (2), (3)) zones(zone)
    LEFT JOIN loads USING (zone)
)
SELECT zone, measure, count(kwh + amount) AS pairs, nullif(corr(kwh, amount), 'nan') AS correlation
FROM samples
GROUP BY ALL
