-- Monthly sales beside their least-squares line.
WITH months AS (
    SELECT date_trunc('month', order_date) AS first_day, sum(order_total_amount) AS y
    FROM gold_transactions
    WHERE order_date IS NOT NULL AND isfinite(order_total_amount)
    GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (ORDER BY first_day) - 1 AS x FROM months
), sloped AS (
    SELECT *, count(*) OVER () AS n, if(n = 1, 0, regr_slope(y, x) OVER ()) AS slope FROM indexed
), fitted AS (
    SELECT *, if(n <= 2, y, avg(y) OVER () + slope * (x - avg(x) OVER ())) AS line FROM sloped
)
SELECT
    strftime(first_day, '%Y-%m') AS order_ym,
    x::INTEGER AS month_index,
    y AS order_total_amount,
    line AS predicted_sales,
    y - line AS difference,
    if(y >= line, 'up', 'down') AS direction,
    slope,
    sqrt(avg(pow(y - line, 2)) OVER ()) AS rmse
FROM fitted
ORDER BY month_index
