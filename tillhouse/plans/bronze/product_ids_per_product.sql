-- The distinct products, numbered from 10000 in the order of their descriptions.
WITH described AS (
    SELECT if(COLUMNS(*) IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, COLUMNS(*)) AS "\0"
    FROM (SELECT products, product_category, product_brand, product_type FROM raw_transactions)
)
SELECT
    products, product_category, product_brand, product_type,
    9999 + row_number() OVER (
        ORDER BY products NULLS FIRST, product_category NULLS FIRST, product_brand NULLS FIRST,
            product_type NULLS FIRST
    ) AS product_id,
    count(*) AS row_count
FROM described
GROUP BY products, product_category, product_brand, product_type
