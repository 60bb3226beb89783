-- Columns and rows of the four gold tables.
SELECT 'gold_transactions' AS table_name,
    (SELECT count(*) FROM (DESCRIBE gold_transactions))::INTEGER AS column_count,
    count(*) AS row_count
FROM gold_transactions
UNION ALL
SELECT 'gold_orders' AS table_name,
    (SELECT count(*) FROM (DESCRIBE gold_orders))::INTEGER AS column_count,
    count(*) AS row_count
FROM gold_orders
UNION ALL
SELECT 'gold_customers' AS table_name,
    (SELECT count(*) FROM (DESCRIBE gold_customers))::INTEGER AS column_count,
    count(*) AS row_count
FROM gold_customers
UNION ALL
SELECT 'gold_products' AS table_name,
    (SELECT count(*) FROM (DESCRIBE gold_products))::INTEGER AS column_count,
    count(*) AS row_count
FROM gold_products
