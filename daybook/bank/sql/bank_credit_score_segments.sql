WITH latest AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY process_date DESC, record_id DESC) = 1
)
SELECT (floor(credit_score / 50) * 50)::BIGINT AS band_start,
       band_start >= 700 AS is_high,
       count(*) AS customers,
       100 * count(*) / (SELECT count(*) FROM latest) AS share_percent,
       count(*) FILTER (exited = 1) AS churned,
       100 * churned / customers AS churn_rate,
       avg(if(isnan(balance), NULL, balance)) AS avg_balance
FROM latest
WHERE credit_score IS NOT NULL
GROUP BY band_start
