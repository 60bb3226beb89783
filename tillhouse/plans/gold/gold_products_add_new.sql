-- The gold products and the first silver record of each product id that they lack.
SELECT * FROM gold_products
UNION ALL
SELECT
    product_id, products, product_category, product_brand, product_type, customer_id,
    transaction_id
FROM silver_transactions ANTI JOIN gold_products USING (product_id)
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_index = min(row_index) OVER (PARTITION BY product_id)
