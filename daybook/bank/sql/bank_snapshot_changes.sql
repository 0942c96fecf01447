WITH days AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, process_date ORDER BY record_id DESC) = 1
), calendar AS (
    SELECT process_date,
           row_number() OVER (ORDER BY process_date) AS snapshot_no,
           lead(process_date) OVER (ORDER BY process_date) AS next_date
    FROM (SELECT DISTINCT process_date FROM bank_snapshots)
), earlier AS (
    SELECT days.* EXCLUDE (process_date), next_date, process_date AS previous_date
    FROM days JOIN calendar USING (process_date)
    WHERE next_date IS NOT NULL
), later AS (
    SELECT days.* EXCLUDE (process_date), next_date, calendar.process_date AS previous_date
    FROM days JOIN calendar ON days.process_date = next_date
), compared AS (
    SELECT next_date AS process_date, customer_id, previous_date,
           CASE WHEN earlier.record_id IS NULL THEN 'added' WHEN later.record_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           [name FOR name IN [
               if(earlier.age IS DISTINCT FROM later.age, 'age', NULL),
               if(earlier.balance IS DISTINCT FROM later.balance, 'balance', NULL),
               if(earlier.credit_score IS DISTINCT FROM later.credit_score, 'credit_score', NULL),
               if(earlier.estimated_salary IS DISTINCT FROM later.estimated_salary, 'estimated_salary', NULL),
               if(earlier.exited IS DISTINCT FROM later.exited, 'exited', NULL),
               if(earlier.gender IS DISTINCT FROM later.gender, 'gender', NULL),
               if(earlier.geography IS DISTINCT FROM later.geography, 'geography', NULL),
               if(earlier.is_active_member IS DISTINCT FROM later.is_active_member, 'is_active_member', NULL),
               if(earlier.num_of_products IS DISTINCT FROM later.num_of_products, 'num_of_products', NULL),
               if(earlier.surname IS DISTINCT FROM later.surname, 'surname', NULL),
               if(earlier.tenure IS DISTINCT FROM later.tenure, 'tenure', NULL)
           ] IF name IS NOT NULL AND change = 'changed'] AS changed_columns
    FROM earlier
    FULL JOIN later USING (customer_id, previous_date, next_date)
)
FROM compared
WHERE change <> 'changed' OR len(changed_columns) > 0
