-- uses: recognised_sales
WITH purchases AS (
    SELECT region, order_date, customer_id, sum(amount) AS amount
    FROM recognised_sales WHERE order_date IS NOT NULL GROUP BY ALL
), lookback AS (
    SELECT days.region, report_date, report_date - order_date AS age, customer_id, amount
    FROM (SELECT DISTINCT region, order_date AS report_date FROM purchases) AS days
    JOIN purchases ON days.region IS NOT DISTINCT FROM purchases.region
                  AND order_date BETWEEN report_date - 90 AND report_date
)
SELECT region, report_date,
       sum(if(age = 0, amount, 0))::DECIMAL(30, 2) AS revenue,
       sum(if(age < 7, amount, 0))::DECIMAL(30, 2) AS revenue_7d,
       sum(if(age BETWEEN 7 AND 13, amount, 0))::DECIMAL(30, 2) AS revenue_prev_7d,
       count(DISTINCT customer_id) AS active_customers
FROM lookback GROUP BY ALL
