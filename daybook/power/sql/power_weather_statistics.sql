SELECT 'temperature' AS measure,
       count(temperature) AS readings,
       round(avg(temperature)::DECIMAL(38, 8), 2)::DOUBLE AS average,
       max(temperature)::DOUBLE AS highest,
       first(datetime ORDER BY temperature DESC, datetime) FILTER (temperature IS NOT NULL) AS highest_at,
       min(temperature)::DOUBLE AS lowest,
       first(datetime ORDER BY temperature, datetime) FILTER (temperature IS NOT NULL) AS lowest_at
FROM power_consumption
UNION ALL
SELECT 'humidity' AS measure,
       count(humidity) AS readings,
       round(avg(humidity)::DECIMAL(38, 8), 2)::DOUBLE AS average,
       max(humidity)::DOUBLE AS highest,
       first(datetime ORDER BY humidity DESC, datetime) FILTER (humidity IS NOT NULL) AS highest_at,
       min(humidity)::DOUBLE AS lowest,
       first(datetime ORDER BY humidity, datetime) FILTER (humidity IS NOT NULL) AS lowest_at
FROM power_consumption
UNION ALL
SELECT 'wind_speed' AS measure,
       count(wind_speed) AS readings,
       round(avg(wind_speed)::DECIMAL(38, 8), 3)::DOUBLE AS average,
       max(wind_speed)::DOUBLE AS highest,
       first(datetime ORDER BY wind_speed DESC, datetime) FILTER (wind_speed IS NOT NULL) AS highest_at,
       min(wind_speed)::DOUBLE AS lowest,
       first(datetime ORDER BY wind_speed, datetime) FILTER (wind_speed IS NOT NULL) AS lowest_at
FROM power_consumption
