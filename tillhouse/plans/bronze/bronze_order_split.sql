-- The distinct order rows of bronze, missing values as null.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
)
SELECT DISTINCT
    transaction_id, txn_date, ship_date, delivery_date, txn_year, txn_month, txn_time,
    total_purchases, amount, total_amount, shipping_method, payment_method, order_status,
    product_id, customer_id
FROM wide
