SELECT round(avg(power_consumption_zone1)::DECIMAL(38, 8), 2)::DOUBLE AS zone1_kwh,
       round(avg(power_consumption_zone2)::DECIMAL(38, 8), 2)::DOUBLE AS zone2_kwh,
       round(avg(power_consumption_zone3)::DECIMAL(38, 8), 2)::DOUBLE AS zone3_kwh
FROM power_consumption
