WITH latest AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY process_date DESC, record_id DESC) = 1
), years AS (
    SELECT geography, tenure,
           (sum(count(*)) OVER (PARTITION BY geography ORDER BY tenure DESC))::BIGINT AS at_risk,
           count(*) FILTER (exited = 1) AS churned,
           count(*) FILTER (exited = 0) AS censored
    FROM latest
    WHERE geography IS NOT NULL AND tenure >= 0 AND exited IN (0, 1)
    GROUP BY geography, tenure
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY geography ORDER BY tenure) AS survival
FROM years
