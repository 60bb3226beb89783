-- Each transaction's earliest record.
SELECT *
FROM silver_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY txn_date NULLS LAST, row_index) = 1
