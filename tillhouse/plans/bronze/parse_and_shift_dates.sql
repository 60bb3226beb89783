-- Each raw order date parsed, flagged and moved to 2025.
WITH parsed AS (
    SELECT transaction_id, txn_date,
        CASE
            WHEN txn_date LIKE '0000-%' OR txn_date LIKE '%/0000' THEN NULL
            WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(txn_date, '%Y-%m-%d')
            WHEN regexp_full_match(txn_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(txn_date, '%m/%d/%Y')
            WHEN regexp_full_match(txn_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(txn_date[1:6] || '20' || txn_date[7:8], '%m-%d-%Y')
        END::DATE AS parsed_date
    FROM raw_transactions
)
SELECT
    if(isnan(transaction_id), NULL, transaction_id) AS transaction_id,
    txn_date AS date_text,
    parsed_date,
    (parsed_date + to_years((2025 - year(parsed_date))::INTEGER))::DATE AS shifted_date,
    CASE
        WHEN parsed_date IS NOT NULL THEN 'parsed'
        WHEN txn_date IS NULL OR txn_date IN ('', 'NA', 'N/A', 'NaN', 'null') THEN 'missing'
        ELSE 'invalid'
    END AS status
FROM parsed
