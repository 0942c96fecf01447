SELECT count(*) AS total_records,
       count(DISTINCT month(datetime)) AS months_covered,
       strftime(min(datetime), '%Y-%m-%d %H:%M:%S') AS date_range_start,
       strftime(max(datetime), '%Y-%m-%d %H:%M:%S') AS date_range_end
FROM power_consumption
