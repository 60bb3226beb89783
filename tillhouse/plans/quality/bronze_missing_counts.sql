-- Missing values per column of wide bronze and of its three distinct splits.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
), customer_rows AS (
    SELECT DISTINCT
        customer_id, full_name, email, phone, address, city, state_name, zipcode, country, age,
        gender, income, customer_segment, feedback, ratings, transaction_id, product_id
    FROM wide
), order_rows AS (
    SELECT DISTINCT
        transaction_id, txn_date, ship_date, delivery_date, txn_year, txn_month, txn_time,
        total_purchases, amount, total_amount, shipping_method, payment_method, order_status,
        product_id, customer_id
    FROM wide
), product_rows AS (
    SELECT DISTINCT
        product_id, products, product_category, product_brand, product_type, customer_id,
        transaction_id
    FROM wide
), counts AS (
    SELECT 'wide' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM wide)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'customer' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customer_rows)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'order' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_rows)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'product' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_rows)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
)
SELECT table_name, column_name, row_count - filled AS missing_count, row_count FROM counts
