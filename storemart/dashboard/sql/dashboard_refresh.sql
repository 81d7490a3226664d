-- uses: dashboard_export
WITH shown AS (
    SELECT * FROM dashboard_export
    WHERE year(order_date) = 2025 AND region IN ('Valdorena', 'Puerto Almirel', 'Brezoña')
), figures (panel, label, figure) AS (
    SELECT 'kpi', 'total_revenue', sum(total_amount)::DOUBLE FROM shown
    UNION ALL SELECT 'kpi', 'total_orders', count(*) FROM shown
    UNION ALL SELECT 'kpi', 'avg_order_value', avg(total_amount) FROM shown
    UNION ALL SELECT 'kpi', 'active_customers', count(DISTINCT customer_id) FROM shown
    UNION ALL SELECT 'revenue_by_month', strftime(order_date, '%Y-%m'), sum(total_amount)
              FROM shown GROUP BY 2
    UNION ALL (SELECT 'top_categories', category, sum(total_amount) FROM shown
               WHERE category IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL SELECT 'orders_by_region', region, count(*) FROM shown GROUP BY 2
    UNION ALL SELECT 'segment_breakdown', customer_segment, count(*) FROM shown GROUP BY 2
    UNION ALL SELECT 'status_distribution', status, count(*) FROM shown GROUP BY 2
)
SELECT panel, label, ifnull(figure, 0) AS value,
       if(panel IN ('segment_breakdown', 'status_distribution'),
          100 * figure / sum(figure) OVER (PARTITION BY panel), NULL) AS share_pct
FROM figures WHERE label IS NOT NULL
