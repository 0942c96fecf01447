SELECT process_date, attribute, category, count(*) AS customers
FROM (
    SELECT process_date, geography, gender, is_active_member::VARCHAR, exited::VARCHAR, num_of_products::VARCHAR
    FROM bank_snapshots
) AS records(process_date, geography, gender, is_active_member, exited, num_of_products)
UNPIVOT (category FOR attribute IN (geography, gender, is_active_member, exited, num_of_products))
GROUP BY ALL
