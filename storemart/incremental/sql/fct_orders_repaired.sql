-- uses: incremental_drift_audit
SELECT rebuilt.* REPLACE (if(drift IS NULL, merged.last_run, NULL) AS last_run)
FROM monthly_sources AS rebuilt
LEFT JOIN fct_orders_incremental AS merged USING (order_id)
LEFT JOIN incremental_drift_audit USING (order_id)
WHERE rebuilt.last_run = 4
