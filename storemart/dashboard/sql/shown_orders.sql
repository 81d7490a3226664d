-- uses: dashboard_export
SELECT * FROM dashboard_export WHERE order_date IS NOT NULL AND region IS NOT NULL
