-- The kinds of value in each of the 30 fields, and the type that they suggest.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
), cells AS (
    SELECT unnest(fields) AS cell, generate_subscripts(fields, 1) AS field_no
    FROM split
    WHERE len(fields) = 30
), kinds AS (
    SELECT field_no,
        CASE
            WHEN cell IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
            WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN 'integer'
            WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM cells
)
SELECT
    field_no::INTEGER AS field_no,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE
        WHEN text_count > 0 OR missing_count = count(kind) THEN 'string'
        WHEN decimal_count > 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM range(1, 31) AS every_field(field_no) LEFT JOIN kinds USING (field_no)
GROUP BY field_no
