WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
), distribution_by_geography AS (
    SELECT process_date,
           geography,
           count(*) AS count,
           (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, geography))::INT AS place
    FROM records
    WHERE records.geography IS NOT NULL
    GROUP BY process_date, records.geography
), distribution_by_gender AS (
    SELECT process_date,
           gender,
           count(*) AS count,
           (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, gender))::INT AS place
    FROM records
    WHERE records.gender IS NOT NULL
    GROUP BY process_date, records.gender
), active_vs_inactive AS (
    SELECT process_date,
           is_active_member <> 0 AS is_active,
           count(*) AS count,
           (row_number() OVER (PARTITION BY process_date ORDER BY is_active_member DESC))::INT AS place
    FROM records
    WHERE records.is_active_member IS NOT NULL
    GROUP BY process_date, records.is_active_member
), high_credit_score_customers AS (
    SELECT process_date,
           700 AS threshold,
           count(*) FILTER (credit_score >= 700) AS count,
           round((100 * count(*) FILTER (credit_score >= 700) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS percentage
    FROM records
    GROUP BY ALL
), churn_analysis AS (
    SELECT process_date,
           records.exited <> 0 AS exited,
           count(*) AS count,
           (row_number() OVER (PARTITION BY process_date ORDER BY records.exited DESC))::INT AS place
    FROM records
    WHERE records.exited IS NOT NULL
    GROUP BY process_date, records.exited
), churn_analysis_rate AS (
    SELECT process_date,
           round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate
    FROM records
    GROUP BY ALL
), avg_salary_by_geography AS (
    SELECT process_date,
           geography,
           round(avg(estimated_salary::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
           count(*) AS customer_count,
           (row_number() OVER (PARTITION BY process_date ORDER BY avg_salary DESC, geography))::INT AS place
    FROM records
    WHERE records.geography IS NOT NULL AND estimated_salary IS NOT NULL
    GROUP BY process_date, records.geography
), avg_age_by_geography AS (
    SELECT process_date,
           geography,
           round(avg(age)::DECIMAL(38, 8), 1)::DOUBLE AS avg_age,
           count(*) AS customer_count,
           (row_number() OVER (PARTITION BY process_date ORDER BY avg_age DESC, geography))::INT AS place
    FROM records
    WHERE records.geography IS NOT NULL AND age IS NOT NULL
    GROUP BY process_date, records.geography
), customer_segmentation_by_products AS (
    SELECT process_date,
           num_of_products AS num_products,
           count(*) AS count,
           (row_number() OVER (PARTITION BY process_date ORDER BY num_of_products))::INT AS place
    FROM records
    WHERE records.num_of_products IS NOT NULL
    GROUP BY process_date, records.num_of_products
), balance_distribution AS (
    SELECT process_date,
           min(balance) AS min_balance,
           max(balance) AS max_balance,
           round(avg(balance::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_balance,
           count(balance) AS customers_with_balance
    FROM records
    GROUP BY ALL
), tenure_analysis AS (
    SELECT process_date,
           min(tenure) AS min_tenure_years,
           max(tenure) AS max_tenure_years,
           round(avg(tenure)::DECIMAL(38, 8), 1)::DOUBLE AS avg_tenure_years,
           count(tenure) AS total_customers
    FROM records
    GROUP BY ALL
), churn_by_geography AS (
    SELECT process_date,
           geography,
           count(*) AS total_customers,
           count(*) FILTER (exited = 1) AS churned,
           round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate,
           (row_number() OVER (PARTITION BY process_date ORDER BY churned DESC, geography))::INT AS place
    FROM records
    WHERE records.geography IS NOT NULL
    GROUP BY process_date, records.geography
), summary_stats AS (
    SELECT process_date,
           count(*) AS total_customers,
           count(DISTINCT geography) AS countries,
           round(avg(age)::DECIMAL(38, 8), 1)::DOUBLE AS avg_age,
           round(avg(estimated_salary::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
           round(avg(credit_score)::DECIMAL(38, 8), 1)::DOUBLE AS avg_credit_score
    FROM records
    GROUP BY ALL
), entries(process_date, section, item, entry) AS (
    SELECT process_date, 'distribution_by_geography', place, to_json(entry)
    FROM distribution_by_geography entry
    UNION ALL
    SELECT process_date, 'distribution_by_gender', place, to_json(entry)
    FROM distribution_by_gender entry
    UNION ALL
    SELECT process_date, 'active_vs_inactive', place, to_json(entry)
    FROM active_vs_inactive entry
    UNION ALL
    SELECT process_date, 'high_credit_score_customers', 0, to_json(entry)
    FROM high_credit_score_customers entry
    UNION ALL
    SELECT process_date, 'churn_analysis', place, to_json(entry)
    FROM churn_analysis entry
    UNION ALL
    SELECT process_date, 'churn_analysis', 0, to_json(entry)
    FROM churn_analysis_rate entry
    UNION ALL
    SELECT process_date, 'avg_salary_by_geography', place, to_json(entry)
    FROM avg_salary_by_geography entry
    UNION ALL
    SELECT process_date, 'avg_age_by_geography', place, to_json(entry)
    FROM avg_age_by_geography entry
    UNION ALL
    SELECT process_date, 'customer_segmentation_by_products', place, to_json(entry)
    FROM customer_segmentation_by_products entry
    UNION ALL
    SELECT process_date, 'balance_distribution', 0, to_json(entry)
    FROM balance_distribution entry
    UNION ALL
    SELECT process_date, 'tenure_analysis', 0, to_json(entry)
    FROM tenure_analysis entry
    UNION ALL
    SELECT process_date, 'churn_by_geography', place, to_json(entry)
    FROM churn_by_geography entry
    UNION ALL
    SELECT process_date, 'summary_stats', 0, to_json(entry)
    FROM summary_stats entry
), leaves AS (
    SELECT *, field IN ('geography', 'gender', 'is_active', 'exited') AS is_text
    FROM (SELECT *, unnest(json_keys(entry)) AS field FROM entries)
    WHERE field NOT IN ('process_date', 'place')
)
SELECT process_date, section, item, field,
       if(is_text, NULL, entry ->> field)::DOUBLE AS num_value,
       if(is_text, entry ->> field, NULL) AS text_value
FROM leaves
