SELECT max(temperature)::DOUBLE AS temperature
FROM power_consumption
