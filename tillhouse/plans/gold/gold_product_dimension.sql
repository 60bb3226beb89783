-- Each product id as its order with the lowest id describes it.
SELECT
    product_id, product_name, product_category, product_brand, product_type, customer_id,
    order_id
FROM gold_transactions
QUALIFY order_id = min(order_id) OVER (PARTITION BY product_id)
