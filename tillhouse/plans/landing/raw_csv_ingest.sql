-- The accepted records, typed.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
), checked AS (
    SELECT *,
        CASE
            WHEN len(fields) IS DISTINCT FROM 30 THEN 'shape'
            WHEN NOT list_bool_and([
                fields[i] IN ('', 'NA', 'N/A', 'NaN', 'null')
                OR regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?') AND coalesce(if(
                    i IN (16, 21),
                    try_cast(split_part(fields[i], '.', 1) AS INTEGER) IS NOT NULL,
                    isfinite(try_cast(fields[i] AS DOUBLE))
                ), false)
                FOR i IN [1, 2, 9, 11, 16, 18, 21, 22, 23]
            ]) THEN 'number'
        END AS reason
    FROM split
), accepted AS (
    SELECT *, [if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN fields] AS v
    FROM checked
    WHERE reason IS NULL
)
SELECT
    file_name, line_no, v[1]::DOUBLE AS transaction_id, v[2]::DOUBLE AS customer_id,
    v[3] AS full_name, v[4] AS email, v[5] AS phone, v[6] AS address, v[7] AS city,
    v[8] AS state_name, v[9]::DOUBLE AS zipcode, v[10] AS country, v[11]::DOUBLE AS age,
    v[12] AS gender, v[13] AS income, v[14] AS customer_segment, v[15] AS feedback,
    split_part(v[16], '.', 1)::INTEGER AS ratings, v[17] AS txn_date, v[18]::DOUBLE AS txn_year,
    v[19] AS txn_month, v[20] AS txn_time,
    split_part(v[21], '.', 1)::INTEGER AS total_purchases, v[22]::DOUBLE AS amount,
    v[23]::DOUBLE AS total_amount, v[24] AS shipping_method, v[25] AS payment_method,
    v[26] AS order_status, v[27] AS products, v[28] AS product_category, v[29] AS product_brand,
    v[30] AS product_type
FROM accepted
