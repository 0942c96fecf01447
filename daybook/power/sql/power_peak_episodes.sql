WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), threshold AS (
    SELECT min(total) FROM (
        SELECT total FROM readings WHERE total IS NOT NULL
        QUALIFY 10 * count(*) OVER (ORDER BY total) >= 9 * count(*) OVER ()
    )
), marked AS (
    SELECT datetime,
           total,
           total > (FROM threshold) AS high,
           lag(total) OVER in_order > (FROM threshold)
               AND datetime <= lag(datetime) OVER in_order + INTERVAL 3 HOUR AS continues
    FROM readings
    WHERE total IS NOT NULL
    WINDOW in_order AS (ORDER BY datetime)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (ORDER BY datetime) AS episode FROM marked WHERE high
)
SELECT min(datetime) AS started_at,
       max(datetime) AS ended_at,
       count(*) AS readings,
       max(total)::DOUBLE AS peak_kwh,
       avg(total) AS average_kwh,
       (FROM threshold)::DOUBLE AS threshold_kwh
FROM numbered
GROUP BY episode
