-- The first five silver rows.
SELECT * FROM silver_transactions
ORDER BY row_index
LIMIT 5
