"""Analytics on top of the marts: revenue, products, customers, baskets and approximate metrics."""
