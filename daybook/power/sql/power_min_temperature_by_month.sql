SELECT month(datetime)::INT AS month,
       min(temperature)::DOUBLE AS temperature
FROM power_consumption
GROUP BY ALL
