-- The refused lines with their reason.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
), checked AS (
    SELECT *,
        CASE
            WHEN len(fields) IS DISTINCT FROM 30 THEN 'shape'
            WHEN NOT list_bool_and([
                fields[i] IN ('', 'NA', 'N/A', 'NaN', 'null')
                OR regexp_full_match(fields[i], '-?[0-9]+(\.[0-9]+)?') AND coalesce(if(
                    i IN (16, 21),
                    try_cast(split_part(fields[i], '.', 1) AS INTEGER) IS NOT NULL,
                    isfinite(try_cast(fields[i] AS DOUBLE))
                ), false)
                FOR i IN [1, 2, 9, 11, 16, 18, 21, 22, 23]
            ]) THEN 'number'
        END AS reason
    FROM split
)
SELECT file_name, line_no, line_text, reason
FROM checked
WHERE reason IS NOT NULL
