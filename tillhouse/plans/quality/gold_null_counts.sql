-- Nulls per column of the four gold tables.
WITH counts AS (
    SELECT 'gold_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM gold_transactions)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'gold_orders' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM gold_orders)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'gold_customers' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM gold_customers)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'gold_products' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM gold_products)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
)
SELECT table_name, column_name, row_count - filled AS null_count, row_count FROM counts
