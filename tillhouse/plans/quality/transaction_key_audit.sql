-- Rows, versions, customers and dates of each transaction id.
WITH records AS (SELECT * EXCLUDE row_index FROM silver_transactions)
SELECT
    transaction_id,
    count(*) AS row_count,
    count(DISTINCT records) AS versions,
    count(DISTINCT customer_id) AS customers,
    min(txn_date) AS first_date,
    max(txn_date) AS last_date
FROM records
GROUP BY transaction_id
