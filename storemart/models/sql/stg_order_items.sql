SELECT *,
       (unit_price_cents * 0.01)::DECIMAL(12, 2) AS unit_price,
       (quantity::BIGINT * unit_price_cents * 0.01)::DECIMAL(20, 2) AS line_total
FROM raw_order_items
