-- The least-squares line of monthly sales over the twelve months after the last one.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(order_total_amount) AS y
    FROM gold_orders
    WHERE order_date IS NOT NULL AND isfinite(order_total_amount)
    GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (ORDER BY first_day) - 1 AS x FROM months
), line AS (
    SELECT count(*) AS n, max(first_day) AS last_month, avg(x) AS mean_x, avg(y) AS mean_y,
        if(n = 1, 0, regr_slope(y, x)) AS slope
    FROM indexed
    HAVING n > 0
)
SELECT
    strftime(last_month + to_months(ahead::INTEGER), '%Y-%m') AS order_ym,
    (n - 1 + ahead)::INTEGER AS month_index,
    mean_y + slope * (n - 1 + ahead - mean_x) AS predicted_sales
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM line)
ORDER BY month_index
