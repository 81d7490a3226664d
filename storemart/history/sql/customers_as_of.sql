-- uses: scd2_customers_tracked
SELECT customer_id, customer_name, email, country, valid_from, valid_to
FROM scd2_customers_tracked
WHERE valid_from <= TIMESTAMP '2025-01-01 02:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01 02:00:00')
