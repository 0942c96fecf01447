SELECT round(avg(wind_speed)::DECIMAL(38, 8), 3)::DOUBLE AS average_mps,
       max(wind_speed)::DOUBLE AS max_mps,
       min(wind_speed)::DOUBLE AS min_mps
FROM power_consumption
