-- The ten brands with the most units.
WITH totals AS (
    SELECT product_brand, sum(order_total_purchases)::BIGINT AS total_sales
    FROM gold_orders JOIN gold_products USING (product_id)
    GROUP BY product_brand
)
SELECT (row_number() OVER ranking)::INTEGER AS place, *
FROM totals
WINDOW ranking AS (ORDER BY total_sales DESC NULLS LAST, product_brand NULLS LAST)
ORDER BY place
LIMIT 10
