WITH loads AS (
    SELECT *, 1 AS zone, power_consumption_zone1 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 2 AS zone, power_consumption_zone2 AS kwh FROM power_consumption
    UNION ALL
    SELECT *, 3 AS zone, power_consumption_zone3 AS kwh FROM power_consumption
), neighbours AS (
    SELECT zone, datetime AS gap_start, lead(datetime) OVER (PARTITION BY zone ORDER BY datetime) AS gap_end
    FROM loads
    WHERE kwh IS NOT NULL
)
SELECT *,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM power_consumption WHERE datetime > gap_start AND datetime < gap_end) AS null_readings
FROM neighbours
WHERE gap_end > gap_start + INTERVAL 3 HOUR
