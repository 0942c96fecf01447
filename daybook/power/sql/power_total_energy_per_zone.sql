SELECT round(coalesce(sum(power_consumption_zone1), 0), 2)::DOUBLE AS zone1_kwh,
       round(coalesce(sum(power_consumption_zone2), 0), 2)::DOUBLE AS zone2_kwh,
       round(coalesce(sum(power_consumption_zone3), 0), 2)::DOUBLE AS zone3_kwh
FROM power_consumption
