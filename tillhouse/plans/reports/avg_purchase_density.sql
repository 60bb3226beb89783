-- The Gaussian density of the customers' mean units per order at 200 points.
WITH averages AS (
    SELECT sum(order_total_purchases)::DOUBLE / count(order_total_purchases) AS v
    FROM gold_orders
    GROUP BY customer_id
    HAVING count(order_total_purchases) > 0
), spread AS (
    SELECT v, min(v) OVER () AS lo, max(v) OVER () AS hi,
        stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM averages
), kernels AS (
    SELECT *, unnest(range(200)) AS point FROM spread WHERE hi > lo
), curve AS (
    SELECT point, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM kernels)
    GROUP BY point, x
)
SELECT point::INTEGER AS point_no, x AS avg_purchase, if(height < 1e-100, 0, height) AS density
FROM curve
ORDER BY point_no
