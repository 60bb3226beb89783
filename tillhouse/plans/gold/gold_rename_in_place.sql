-- The silver table under its gold column names.
SELECT * RENAME (
    transaction_id AS order_id, full_name AS customer_name, txn_date AS order_date,
    txn_year AS order_year, txn_month AS order_month, txn_time AS order_time,
    total_purchases AS order_total_purchases, amount AS order_amount,
    total_amount AS order_total_amount, products AS product_name
)
FROM silver_transactions
