-- The customers in the USA.
SELECT customer_id, customer_name, state_name, country, age, gender, income, customer_segment
FROM gold_customers
WHERE country = 'USA'
