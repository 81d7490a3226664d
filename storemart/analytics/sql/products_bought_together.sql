-- uses: basket_members
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_members
)
SELECT a.product_id, b.product_id AS companion_id, count(*) AS together,
       together / a.baskets AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM members) / b.baskets AS lift,
       row_number() OVER (
           PARTITION BY a.product_id ORDER BY together DESC, b.product_id)::INT AS sort_order
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING together >= 2
QUALIFY sort_order <= 5
