-- uses: polled_entries
SELECT fetch_id, product_id,
       ifnull(title, 'Product ' || product_id) AS product_name,
       ifnull(category, 'Other') AS category,
       'General' AS subcategory,
       unit_price_cents
FROM polled_entries
QUALIFY item_pos = min(item_pos) OVER (PARTITION BY fetch_id, product_id)
