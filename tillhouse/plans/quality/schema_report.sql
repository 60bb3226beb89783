-- Position, type and filled values of each column of the raw, bronze and silver tables.
WITH raw AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        AS "\0"
    FROM raw_transactions
), bronze AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        AS "\0"
    FROM bronze_transactions
), silver AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
        AS "\0"
    FROM silver_transactions
), counts AS (
    SELECT 'raw_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM raw)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'bronze_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM bronze)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
    UNION ALL
    SELECT 'silver_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM silver)
        ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled
    )
)
SELECT
    table_name,
    column_name,
    ordinal_position::INTEGER AS column_no,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END
        AS data_type,
    row_count,
    filled AS non_null_count
FROM counts JOIN information_schema.columns USING (table_name, column_name)
