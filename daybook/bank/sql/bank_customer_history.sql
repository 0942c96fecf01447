WITH days AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, process_date ORDER BY record_id DESC) = 1
), calendar AS (
    SELECT process_date,
           row_number() OVER (ORDER BY process_date) AS snapshot_no,
           lead(process_date) OVER (ORDER BY process_date) AS next_date
    FROM (SELECT DISTINCT process_date FROM bank_snapshots)
), numbered AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY customer_id, geography, num_of_products, is_active_member, exited ORDER BY process_date) AS run
    FROM days JOIN calendar USING (process_date)
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY min(process_date)))::INT AS version,
       min(process_date) AS valid_from,
       last(next_date ORDER BY process_date) AS valid_to,
       geography, num_of_products, is_active_member, exited
FROM numbered
GROUP BY customer_id, run, geography, num_of_products, is_active_member, exited
