SELECT process_date,
       min(tenure) AS min_tenure_years,
       max(tenure) AS max_tenure_years,
       round(avg(tenure)::DECIMAL(38, 8), 1)::DOUBLE AS avg_tenure_years,
       count(tenure) AS total_customers
FROM bank_snapshots
GROUP BY ALL
