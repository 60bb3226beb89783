-- The distinct, complete order rows of bronze with whole numbers as integers.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
), split AS (
    SELECT DISTINCT
        transaction_id, txn_date, ship_date, delivery_date, txn_year, txn_month, txn_time,
        total_purchases, amount, total_amount, shipping_method, payment_method, order_status,
        product_id, customer_id
    FROM wide
), typed AS (
    SELECT * REPLACE (
        try_cast(trunc(transaction_id) AS BIGINT) AS transaction_id,
        try_cast(trunc(customer_id) AS BIGINT) AS customer_id,
        try_cast(trunc(txn_year) AS INTEGER) AS txn_year
    )
    FROM split
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
