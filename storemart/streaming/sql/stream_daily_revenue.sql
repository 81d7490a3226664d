-- uses: latest_deliveries AS raw_orders, rpt_daily_revenue
SELECT * EXCLUDE (order_year, order_month) FROM rpt_daily_revenue
