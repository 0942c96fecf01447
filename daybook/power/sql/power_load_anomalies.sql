WITH loads AS (
    SELECT *, 1 AS zone, power_consumption_zone1 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 2 AS zone, power_consumption_zone2 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 3 AS zone, power_consumption_zone3 AS kwh FROM power_consumption
), centred AS (
    SELECT *, median(kwh::DECIMAL(18, 7)) OVER (PARTITION BY zone, month(datetime), hour(datetime)) AS middle
    FROM loads
    WHERE kwh IS NOT NULL
), spread AS (
    SELECT *, median(abs(kwh - middle)) OVER (PARTITION BY zone, month(datetime), hour(datetime)) AS mad FROM centred
)
SELECT id, zone, datetime,
       kwh::DOUBLE AS kwh,
       middle::DOUBLE AS median_kwh,
       mad::DOUBLE AS mad_kwh,
       (kwh - middle) / mad AS score
FROM spread
WHERE mad > 0 AND abs(kwh - middle) > 6 * mad
