-- Spellings that differ from a more frequent one only in case, outer spaces or Unicode form.
WITH labels AS (
    UNPIVOT (
        SELECT
            city, country, income, customer_segment, order_month, payment_method,
            product_category, product_brand, product_type
        FROM gold_transactions
    ) ON COLUMNS(*) INTO NAME column_name VALUE label
), spellings AS (
    SELECT column_name, label, count(*) AS row_count FROM labels GROUP BY ALL
)
SELECT
    column_name,
    label,
    first_value(label) OVER (
        PARTITION BY column_name, lower(nfc_normalize(trim(label))) ORDER BY row_count DESC, label
    ) AS usual_label,
    row_count
FROM spellings
QUALIFY label != usual_label
