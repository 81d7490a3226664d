-- uses: recognised_sales
SELECT grouping(month) = 0 AS by_month, grouping(region) = 0 AS by_region,
       grouping(product_category) = 0 AS by_category, month, region, product_category,
       sum(amount)::DECIMAL(30, 2) AS revenue,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM recognised_sales
GROUP BY CUBE (month, region, product_category) HAVING count(*) > 0
