-- Rows and money per year label before and after keeping each transaction's earliest record.
WITH marked AS (
    SELECT txn_year, transaction_id,
        if(isfinite(total_amount), total_amount, 0) AS money,
        transaction_id IS NOT NULL AND row_number() OVER (
            PARTITION BY transaction_id ORDER BY txn_date NULLS LAST, row_index
        ) = 1 AS kept
    FROM silver_transactions
)
SELECT
    txn_year,
    count(*) AS rows_before,
    count(*) - count(transaction_id) AS null_id_rows,
    count(*) FILTER (kept) AS rows_kept,
    count(transaction_id) FILTER (NOT kept) AS rows_displaced,
    sum(money) AS amount_before,
    sum(if(kept, money, 0)) AS amount_kept
FROM marked
GROUP BY txn_year
