-- The customers' seven numbers, each divided by its sample standard deviation.
WITH customers AS (
    SELECT
        customer_id,
        sum(order_total_amount) FILTER (isfinite(order_total_amount)) AS spent,
        count(*) AS orders,
        avg(order_amount) FILTER (isfinite(order_amount)) AS price,
        sum(order_total_purchases) AS units,
        avg(ratings) AS rating,
        first(age ORDER BY order_date NULLS LAST, order_id) AS age,
        first(income ORDER BY order_date NULLS LAST, order_id) AS label
    FROM gold_transactions
    GROUP BY customer_id
), incomes AS (
    SELECT label, row_number() OVER (ORDER BY label IS NULL, count(*) DESC, label) - 1 AS income
    FROM customers
    GROUP BY label
), points AS (
    SELECT customer_id, spent, orders, price, units, rating, age, income
    FROM customers JOIN incomes ON customers.label IS NOT DISTINCT FROM incomes.label
    WHERE COLUMNS(['spent', 'price', 'units', 'rating', 'age']) IS NOT NULL
)
SELECT
    customer_id,
    CASE WHEN max(COLUMNS(* EXCLUDE customer_id)) OVER () - min(COLUMNS(* EXCLUDE customer_id)) OVER ()
              > 1e-10 * greatest(1, max(abs(COLUMNS(* EXCLUDE customer_id))) OVER ())
         THEN COLUMNS(* EXCLUDE customer_id) / stddev_samp(COLUMNS(* EXCLUDE customer_id)) OVER ()
         ELSE 0 END AS "scaled_\0"
FROM points
