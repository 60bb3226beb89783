-- Product ids with several descriptions.
WITH described AS (
    SELECT product_id, count(*) AS copies
    FROM (
        SELECT product_id, products, product_category, product_brand, product_type
        FROM silver_transactions
    )
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY product_id, products, product_category, product_brand, product_type
)
SELECT
    product_id,
    count(*) AS descriptions,
    sum(copies)::BIGINT AS row_count,
    (sum(copies) - max(copies))::BIGINT AS mislabelled_rows
FROM described
GROUP BY product_id
HAVING count(*) > 1
