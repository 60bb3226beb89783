-- The least-squares line of each product category's monthly sales.
WITH months AS (
    SELECT product_category, date_trunc('month', order_date) AS first_day,
        sum(order_total_amount) AS y
    FROM gold_orders JOIN gold_products USING (product_id)
    WHERE order_date IS NOT NULL AND isfinite(order_total_amount)
    GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY first_day) - 1 AS x
    FROM months
), sloped AS (
    SELECT *, count(*) OVER category AS n, if(n = 1, 0, regr_slope(y, x) OVER category) AS b,
        avg(y) OVER category AS mean_y, avg(x) OVER category AS mean_x
    FROM indexed
    WINDOW category AS (PARTITION BY product_category)
), lines AS (
    SELECT product_category, n, b, mean_y - b * mean_x AS a,
        if(n <= 2, 0, sqrt(avg(pow(y - mean_y - b * (x - mean_x), 2)))) AS error
    FROM sloped
    GROUP BY product_category, n, b, mean_x, mean_y
)
SELECT
    product_category,
    n::INTEGER AS month_count,
    if(abs(b) < 1e-4, 0, b) AS slope,
    if(abs(a) < 1e-4, 0, a) AS intercept,
    if(error < 1e-4, 0, error) AS rmse
FROM lines
