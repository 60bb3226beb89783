-- Repeated rows of wide bronze and of its three column sets.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
), customer_rows AS (
    SELECT
        customer_id, full_name, email, phone, address, city, state_name, zipcode, country, age,
        gender, income, customer_segment, feedback, ratings, transaction_id, product_id
    FROM wide
), order_rows AS (
    SELECT
        transaction_id, txn_date, ship_date, delivery_date, txn_year, txn_month, txn_time,
        total_purchases, amount, total_amount, shipping_method, payment_method, order_status,
        product_id, customer_id
    FROM wide
), product_rows AS (
    SELECT
        product_id, products, product_category, product_brand, product_type, customer_id,
        transaction_id
    FROM wide
)
SELECT
    'wide' AS table_name,
    (SELECT count(*) FROM wide) AS row_count,
    (SELECT count(*) FROM (FROM wide EXCEPT ALL SELECT DISTINCT * FROM wide))
        AS duplicate_rows,
    (SELECT count(*) FROM wide WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
    (SELECT count(*) FROM (FROM wide EXCEPT ALL SELECT DISTINCT * FROM wide)
        WHERE COLUMNS(*) IS NOT NULL) AS complete_duplicate_rows
UNION ALL
SELECT
    'customer' AS table_name,
    (SELECT count(*) FROM customer_rows) AS row_count,
    (SELECT count(*) FROM (FROM customer_rows EXCEPT ALL SELECT DISTINCT * FROM customer_rows))
        AS duplicate_rows,
    (SELECT count(*) FROM customer_rows WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
    (SELECT count(*) FROM (FROM customer_rows EXCEPT ALL SELECT DISTINCT * FROM customer_rows)
        WHERE COLUMNS(*) IS NOT NULL) AS complete_duplicate_rows
UNION ALL
SELECT
    'order' AS table_name,
    (SELECT count(*) FROM order_rows) AS row_count,
    (SELECT count(*) FROM (FROM order_rows EXCEPT ALL SELECT DISTINCT * FROM order_rows))
        AS duplicate_rows,
    (SELECT count(*) FROM order_rows WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
    (SELECT count(*) FROM (FROM order_rows EXCEPT ALL SELECT DISTINCT * FROM order_rows)
        WHERE COLUMNS(*) IS NOT NULL) AS complete_duplicate_rows
UNION ALL
SELECT
    'product' AS table_name,
    (SELECT count(*) FROM product_rows) AS row_count,
    (SELECT count(*) FROM (FROM product_rows EXCEPT ALL SELECT DISTINCT * FROM product_rows))
        AS duplicate_rows,
    (SELECT count(*) FROM product_rows WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
    (SELECT count(*) FROM (FROM product_rows EXCEPT ALL SELECT DISTINCT * FROM product_rows)
        WHERE COLUMNS(*) IS NOT NULL) AS complete_duplicate_rows
