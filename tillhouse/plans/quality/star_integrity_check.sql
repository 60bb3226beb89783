-- Null and unmatched ids along the eight links of the star.
SELECT 'gold_orders' AS from_table, 'customer_id' AS id_column, 'gold_customers' AS to_table,
    count(*) AS row_count, count(*) - count(customer_id) AS null_rows,
    count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM gold_customers))
        AS unmatched_rows
FROM gold_orders
UNION ALL
SELECT 'gold_orders' AS from_table, 'product_id' AS id_column, 'gold_products' AS to_table,
    count(*) AS row_count, count(*) - count(product_id) AS null_rows,
    count(product_id) - count(*) FILTER (product_id IN (SELECT product_id FROM gold_products))
        AS unmatched_rows
FROM gold_orders
UNION ALL
SELECT 'gold_customers' AS from_table, 'customer_id' AS id_column, 'gold_orders' AS to_table,
    count(*) AS row_count, count(*) - count(customer_id) AS null_rows,
    count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM gold_orders))
        AS unmatched_rows
FROM gold_customers
UNION ALL
SELECT 'gold_customers' AS from_table, 'order_id' AS id_column, 'gold_orders' AS to_table,
    count(*) AS row_count, count(*) - count(order_id) AS null_rows,
    count(order_id) - count(*) FILTER (order_id IN (SELECT order_id FROM gold_orders))
        AS unmatched_rows
FROM gold_customers
UNION ALL
SELECT 'gold_customers' AS from_table, 'product_id' AS id_column, 'gold_products' AS to_table,
    count(*) AS row_count, count(*) - count(product_id) AS null_rows,
    count(product_id) - count(*) FILTER (product_id IN (SELECT product_id FROM gold_products))
        AS unmatched_rows
FROM gold_customers
UNION ALL
SELECT 'gold_products' AS from_table, 'product_id' AS id_column, 'gold_orders' AS to_table,
    count(*) AS row_count, count(*) - count(product_id) AS null_rows,
    count(product_id) - count(*) FILTER (product_id IN (SELECT product_id FROM gold_orders))
        AS unmatched_rows
FROM gold_products
UNION ALL
SELECT 'gold_products' AS from_table, 'order_id' AS id_column, 'gold_orders' AS to_table,
    count(*) AS row_count, count(*) - count(order_id) AS null_rows,
    count(order_id) - count(*) FILTER (order_id IN (SELECT order_id FROM gold_orders))
        AS unmatched_rows
FROM gold_products
UNION ALL
SELECT 'gold_products' AS from_table, 'customer_id' AS id_column, 'gold_customers' AS to_table,
    count(*) AS row_count, count(*) - count(customer_id) AS null_rows,
    count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM gold_customers))
        AS unmatched_rows
FROM gold_products
