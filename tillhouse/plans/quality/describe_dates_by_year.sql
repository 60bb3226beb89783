-- A summary of the order dates under each bronze year label.
WITH years AS (
    SELECT try_cast(trunc(txn_year) AS INTEGER) AS txn_year, txn_date,
        (txn_date - DATE '1970-01-01')::DOUBLE AS days
    FROM bronze_transactions
)
SELECT
    txn_year,
    count(txn_date) AS date_count,
    min(txn_date) AS min_date,
    max(txn_date) AS max_date,
    avg(days) AS mean_day,
    quantile_cont(days, 0.25) AS q1_day,
    quantile_cont(days, 0.5) AS median_day,
    quantile_cont(days, 0.75) AS q3_day
FROM years
WHERE txn_year IS NOT NULL
GROUP BY txn_year
