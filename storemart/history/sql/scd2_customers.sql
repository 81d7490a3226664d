-- uses: customer_timeline
WITH RECURSIVE walk AS (
    SELECT customer_id, run, present AS is_open, signup_date AS open_date, present AS opens
    FROM customer_timeline WHERE run = 1
    UNION ALL
    SELECT customer_id, next.run, present,
           if(NOT is_open OR signup_date > open_date, signup_date, open_date),
           present AND ifnull(NOT is_open OR signup_date > open_date, false)
    FROM walk JOIN customer_timeline AS next USING (customer_id)
    WHERE next.run = walk.run + 1
), events AS (
    SELECT *, if(opens, signup_date::TIMESTAMP, extracted_at) AS valid_from,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to
    FROM customer_timeline JOIN walk USING (customer_id, run)
    WHERE opens OR NOT present
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY run)::INT AS version_no,
       customer_name, email, country, signup_date, preferred_language, valid_from, valid_to
FROM events WHERE opens
