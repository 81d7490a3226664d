-- uses: customer_timeline
WITH events AS (
    SELECT * FROM customer_timeline
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run)
), periods AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to FROM events
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY run)::INT AS version_no,
       customer_name, email, country, signup_date, preferred_language,
       extracted_at AS valid_from, valid_to
FROM periods WHERE present
