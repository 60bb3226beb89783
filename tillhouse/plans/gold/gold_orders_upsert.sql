-- The gold orders after the last silver record of each order has been merged in.
WITH changes AS (
    SELECT
        transaction_id, txn_date, ship_date, delivery_date, txn_year, txn_month, txn_time,
        total_purchases, amount, total_amount, shipping_method, payment_method, order_status,
        product_id, customer_id
    FROM silver_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_index = max(row_index) OVER (PARTITION BY transaction_id)
)
SELECT * FROM gold_orders WHERE order_id NOT IN (SELECT transaction_id FROM changes)
UNION ALL
SELECT * FROM changes
