SELECT round(avg(temperature)::DECIMAL(38, 8), 2)::DOUBLE AS average_celsius,
       max(temperature)::DOUBLE AS max_celsius,
       min(temperature)::DOUBLE AS min_celsius
FROM power_consumption
