-- The gold customers after the last silver record of each customer has been merged in.
WITH changes AS (
    SELECT
        customer_id, full_name, email, phone, address, city, state_name, zipcode, country, age,
        gender, income, customer_segment, feedback, ratings, transaction_id, product_id
    FROM silver_transactions
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_index = max(row_index) OVER (PARTITION BY customer_id)
)
SELECT * FROM gold_customers WHERE customer_id NOT IN (SELECT customer_id FROM changes)
UNION ALL
SELECT * FROM changes
