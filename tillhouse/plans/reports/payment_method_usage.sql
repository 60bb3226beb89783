-- Orders per payment method.
SELECT payment_method, count(*) AS payment_count
FROM gold_orders
GROUP BY payment_method
ORDER BY payment_count DESC NULLS LAST, payment_method NULLS LAST
