WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), loads AS (
    SELECT *, 1 AS zone, power_consumption_zone1 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 2 AS zone, power_consumption_zone2 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 3 AS zone, power_consumption_zone3 AS kwh FROM power_consumption
), zones AS (
    SELECT 'zone' || zone AS name, coalesce(sum(kwh), 0) AS kwh, avg(kwh) AS mean
    FROM (VALUES (1), (2), (3)) numbers(zone) LEFT JOIN loads USING (zone)
    GROUP BY ALL
), months AS (
    SELECT 'month_' || month(datetime) AS name, max(temperature) AS high, min(temperature) AS low, avg(total) AS mean
    FROM readings
    GROUP BY ALL
), hours AS (
    SELECT hour(datetime) AS hour, avg(total) AS mean FROM readings GROUP BY ALL
), overall AS (
    SELECT coalesce(sum(total), 0) FROM readings
), numbers(section, field, amount, places) AS (
    SELECT 'total_energy_per_zone', name || '_kwh', round(kwh, 2), NULL FROM zones
    UNION ALL SELECT 'average_consumption_per_zone', name || '_kwh', mean, 2 FROM zones
    UNION ALL SELECT 'total_energy_all_zones', '', round((FROM overall), 2), NULL
    UNION ALL SELECT 'energy_distribution_percentage', name || '_percent', 100 * kwh / (FROM overall), 2
              FROM zones WHERE (FROM overall) > 0
    UNION ALL SELECT 'highest_temperature_all_time', '', max(temperature), NULL FROM readings
    UNION ALL SELECT 'lowest_temperature_all_time', '', min(temperature), NULL FROM readings
    UNION ALL SELECT 'max_temperature_by_month', name, high, NULL FROM months
    UNION ALL SELECT 'min_temperature_by_month', name, low, NULL FROM months
    UNION ALL SELECT 'average_consumption_by_month', name, mean, 2 FROM months
    UNION ALL SELECT 'average_consumption_by_hour', 'hour_' || hour, mean, 2 FROM hours
    UNION ALL SELECT 'peak_consumption_hour', 'hour', first(hour ORDER BY mean DESC, hour), NULL
              FROM hours WHERE mean IS NOT NULL
    UNION ALL SELECT 'peak_consumption_hour', 'average_kwh', max(mean), 2 FROM hours
    UNION ALL SELECT 'temperature_statistics', 'average_celsius', avg(temperature), 2 FROM readings
    UNION ALL SELECT 'temperature_statistics', 'max_celsius', max(temperature), NULL FROM readings
    UNION ALL SELECT 'temperature_statistics', 'min_celsius', min(temperature), NULL FROM readings
    UNION ALL SELECT 'humidity_statistics', 'average_percent', avg(humidity), 2 FROM readings
    UNION ALL SELECT 'humidity_statistics', 'max_percent', max(humidity), NULL FROM readings
    UNION ALL SELECT 'humidity_statistics', 'min_percent', min(humidity), NULL FROM readings
    UNION ALL SELECT 'wind_speed_statistics', 'average_mps', avg(wind_speed), 3 FROM readings
    UNION ALL SELECT 'wind_speed_statistics', 'max_mps', max(wind_speed), NULL FROM readings
    UNION ALL SELECT 'wind_speed_statistics', 'min_mps', min(wind_speed), NULL FROM readings
    UNION ALL SELECT 'summary', 'total_records', count(*), NULL FROM readings
    UNION ALL SELECT 'summary', 'months_covered', count(*), NULL FROM months
), leaves AS (
    SELECT section, field,
           CASE places WHEN 2 THEN round(amount::DECIMAL(38, 8), 2)::DOUBLE
                       WHEN 3 THEN round(amount::DECIMAL(38, 8), 3)::DOUBLE ELSE amount END AS num_value,
           NULL AS text_value
    FROM numbers
    UNION ALL SELECT 'summary', 'date_range_start', NULL, strftime(min(datetime), '%Y-%m-%d %H:%M:%S') FROM readings
    UNION ALL SELECT 'summary', 'date_range_end', NULL, strftime(max(datetime), '%Y-%m-%d %H:%M:%S') FROM readings
)
SELECT DATE '2024-03-28' AS process_date, *
FROM leaves
