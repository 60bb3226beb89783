-- Rows and money per combination of missing bronze columns.
WITH wide AS (
    SELECT
        CASE
            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan' THEN NULL
            WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN COLUMNS(*)
        END AS "\0"
    FROM bronze_transactions
), gaps AS (
    SELECT
        concat_ws(',', *COLUMNS('^gap_')) AS missing_columns,
        if(isfinite(total_amount), total_amount, NULL) AS money
    FROM (
        SELECT total_amount, if(COLUMNS(*) IS NULL, alias(COLUMNS(*)), NULL) AS "gap_\0" FROM wide
    )
)
SELECT missing_columns, count(*) AS row_count, sum(money) AS lost_amount
FROM gaps
WHERE missing_columns <> ''
GROUP BY missing_columns
