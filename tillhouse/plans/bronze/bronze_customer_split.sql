-- The distinct customer rows of bronze, missing values as null.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
)
SELECT DISTINCT
    customer_id, full_name, email, phone, address, city, state_name, zipcode, country, age,
    gender, income, customer_segment, feedback, ratings, transaction_id, product_id
FROM wide
