WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
), amounts AS (
    SELECT process_date, measure, amount
    FROM records UNPIVOT (amount FOR measure IN (credit_score, age, balance, estimated_salary))
), baseline AS (
    SELECT measure, list(amount ORDER BY amount) AS ascending
    FROM amounts
    WHERE process_date = (SELECT min(process_date) FROM records)
    GROUP BY ALL
), cut AS (
    SELECT measure, list_distinct([ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM baseline
), binned AS (
    SELECT process_date, measure, len(cuts) + 1 AS bins,
           len([point FOR point IN cuts IF point < amount]) AS own_bin,
           unnest(range(len(cuts) + 1)) AS bin
    FROM amounts JOIN cut USING (measure)
), shares AS (
    SELECT process_date, measure, bins, bin,
           count(*) AS value_count,
           (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 0.5 * bins) AS share
    FROM binned
    GROUP BY process_date, measure, bins, bin
), compared AS (
    SELECT *, first(share) OVER (PARTITION BY measure, bin ORDER BY process_date) AS first_share FROM shares
)
SELECT process_date, measure, value_count, bins::INT AS bins,
       sum((share - first_share) * ln(share / first_share)) AS psi
FROM compared
WHERE process_date > (SELECT min(process_date) FROM records)
GROUP BY ALL
