-- The complete rows of bronze with whole numbers as integers.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
), typed AS (
    SELECT * REPLACE (
        try_cast(trunc(transaction_id) AS BIGINT) AS transaction_id,
        try_cast(trunc(customer_id) AS BIGINT) AS customer_id,
        try_cast(trunc(zipcode) AS INTEGER) AS zipcode,
        try_cast(trunc(age) AS INTEGER) AS age,
        try_cast(trunc(txn_year) AS INTEGER) AS txn_year
    )
    FROM wide
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
