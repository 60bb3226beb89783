-- Bronze rows per year label.
WITH years AS (
    SELECT try_cast(trunc(txn_year) AS INTEGER) AS txn_year
    FROM bronze_transactions
)
SELECT txn_year, count(*) AS row_count
FROM years
WHERE txn_year IS NOT NULL
GROUP BY txn_year
ORDER BY row_count DESC, txn_year
