SELECT process_date,
       700 AS threshold,
       count(*) FILTER (credit_score >= 700) AS count,
       round((100 * count(*) FILTER (credit_score >= 700) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS percentage
FROM bank_snapshots
GROUP BY ALL
