WITH readings AS (
    SELECT *, power_consumption_zone1 + power_consumption_zone2 + power_consumption_zone3 AS total
    FROM power_consumption
), days AS (
    SELECT datetime::DATE AS reading_date,
           count(*) AS readings,
           coalesce(sum(total), 0)::DOUBLE AS total_kwh,
           avg(total) AS average_kwh,
           max(total)::DOUBLE AS peak_kwh,
           first(datetime ORDER BY total DESC, datetime) FILTER (total IS NOT NULL) AS peak_at
    FROM readings
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(total) FROM readings WHERE datetime::DATE BETWEEN reading_date - 6 AND reading_date)
           AS trailing_average_kwh,
       (SELECT avg(total) FROM readings WHERE datetime::DATE = reading_date - 364) AS year_ago_average_kwh
FROM days
