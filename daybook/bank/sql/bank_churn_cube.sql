WITH latest AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY process_date DESC, record_id DESC) = 1
), groups AS (
    SELECT concat_ws(',',
               if(grouping(latest.geography) = 0, 'geography', NULL),
               if(grouping(latest.gender) = 0, 'gender', NULL),
               if(grouping(latest.num_of_products) = 0, 'num_of_products', NULL),
               if(grouping(latest.is_active_member) = 0, 'is_active_member', NULL)) AS grouped_by,
           if(grouping(latest.geography) = 0, latest.geography::VARCHAR, '*') AS geography,
           if(grouping(latest.gender) = 0, latest.gender::VARCHAR, '*') AS gender,
           if(grouping(latest.num_of_products) = 0, latest.num_of_products::VARCHAR, '*') AS num_of_products,
           if(grouping(latest.is_active_member) = 0, latest.is_active_member::VARCHAR, '*') AS is_active_member,
           count(*) AS customers,
           count(*) FILTER (exited = 1) AS churned
    FROM latest
    GROUP BY CUBE (latest.geography, latest.gender, latest.num_of_products, latest.is_active_member)
)
SELECT *,
       100 * churned / customers AS churn_rate,
       churned / customers / (SELECT nullif(churned, 0) / customers FROM groups WHERE grouped_by = '') AS lift
FROM groups
WHERE customers > 0 AND geography || gender || num_of_products || is_active_member IS NOT NULL
