-- The accepted values of each code column.
SELECT unnest(names) AS column_name, accepted
FROM (VALUES
    (['status'], ['completed', 'pending', 'cancelled', 'refunded']),
    (['country'], ['ES', 'FR', 'DE', 'PT', 'IT']),
    (['preferred_language'], ['es', 'en', 'fr']),
    (['category', 'product_category'], ['Electronics', 'Clothing', 'Home', 'Sports', 'Books']),
    (['price_tier', 'product_price_tier'], ['budget', 'standard', 'premium']),
    (['customer_segment'], ['new', 'active', 'returning', 'churned']),
    (['lifetime_value_tier'], ['no_orders', 'bronze', 'silver', 'gold', 'platinum']),
    (['order_month'], range(1, 13)::TEXT[])
) AS lists (names, accepted)
