SELECT round(avg(humidity)::DECIMAL(38, 8), 2)::DOUBLE AS average_percent,
       max(humidity)::DOUBLE AS max_percent,
       min(humidity)::DOUBLE AS min_percent
FROM power_consumption
