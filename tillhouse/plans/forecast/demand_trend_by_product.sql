-- The least-squares line of each product's monthly units, months without orders as zero.
WITH demand AS (
    SELECT product_id, sum(order_total_purchases) AS units,
        dense_rank() OVER (ORDER BY date_trunc('month', order_date)) - 1 AS x
    FROM gold_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND order_total_purchases IS NOT NULL
    GROUP BY product_id, date_trunc('month', order_date)
), grid AS (
    SELECT product_id, unnest(range((SELECT max(x) + 1 FROM demand))) AS x
    FROM (SELECT DISTINCT product_id FROM demand)
), lines AS (
    SELECT product_id, sum(y)::BIGINT AS total_units, count(*) AS n,
        if(n = 1, 0, regr_slope(y, x)) AS b, if(n = 1, avg(y), regr_intercept(y, x)) AS a
    FROM (SELECT *, coalesce(units, 0) AS y FROM grid LEFT JOIN demand USING (product_id, x))
    GROUP BY product_id
)
SELECT
    product_id,
    total_units,
    if(abs(b) < 1e-9, 0, b) AS slope,
    if(abs(a) < 1e-9, 0, a) AS intercept,
    if(abs(a + b * n) < 1e-9, 0, a + b * n) AS next_month_units
FROM lines
