SELECT month(datetime)::INT AS month,
       max(temperature)::DOUBLE AS temperature
FROM power_consumption
GROUP BY ALL
