-- The first 16 fields of every well-shaped record, as text.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT
    file_name, line_no, nullif(fields[1], '') AS transaction_id,
    nullif(fields[2], '') AS customer_id, nullif(fields[3], '') AS full_name,
    nullif(fields[4], '') AS email, nullif(fields[5], '') AS phone,
    nullif(fields[6], '') AS address, nullif(fields[7], '') AS city,
    nullif(fields[8], '') AS state_name, nullif(fields[9], '') AS zipcode,
    nullif(fields[10], '') AS country, nullif(fields[11], '') AS age,
    nullif(fields[12], '') AS gender, nullif(fields[13], '') AS income,
    nullif(fields[14], '') AS customer_segment, nullif(fields[15], '') AS feedback,
    nullif(fields[16], '') AS ratings
FROM split
WHERE len(fields) = 30
