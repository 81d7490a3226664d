-- uses: basket_members
WITH RECURSIVE found AS (
    SELECT order_id, [product_id] AS products FROM basket_members
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(products, product_id) AS grown
        FROM found JOIN basket_members USING (order_id)
        WHERE product_id > products[-1] AND len(products) < 4)
    QUALIFY count(*) OVER (PARTITION BY grown) >= 10
)
SELECT products[1] AS product_1, products[2] AS product_2,
       products[3] AS product_3, products[4] AS product_4,
       len(products)::INT AS set_size, count(*) AS baskets
FROM found WHERE len(products) > 1 GROUP BY ALL
