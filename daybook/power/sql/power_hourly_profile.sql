WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), hours AS (
    SELECT hour(datetime)::INT AS hour, count(*) AS readings, avg(total) AS mean FROM readings GROUP BY ALL
)
SELECT hour,
       readings,
       round(mean::DECIMAL(38, 8), 2)::DOUBLE AS average_kwh,
       mean IS NOT NULL AND row_number() OVER (ORDER BY mean DESC NULLS LAST, hour) = 1 AS is_peak
FROM hours
