SELECT min(temperature)::DOUBLE AS temperature
FROM power_consumption
