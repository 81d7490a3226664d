-- uses: customer_timeline
WITH compared AS (
    SELECT extracted_at, present,
           lag(present, 1, false) OVER by_run AS was_present,
           count(tracked) OVER by_run AS times_seen,
           present AND was_present AS stayed,
           customer_name IS DISTINCT FROM lag(customer_name) OVER by_run AS new_name,
           email IS DISTINCT FROM lag(email) OVER by_run AS new_email,
           country IS DISTINCT FROM lag(country) OVER by_run AS new_country,
           signup_date > lag(signup_date) OVER by_run AS later_signup
    FROM customer_timeline
    WINDOW by_run AS (PARTITION BY customer_id ORDER BY run)
)
SELECT extracted_at,
       count(*) FILTER (present) AS customers,
       count(*) FILTER (present AND times_seen = 1) AS added,
       count(*) FILTER (present AND times_seen > 1 AND NOT was_present) AS returned,
       count(*) FILTER (was_present AND NOT present) AS removed,
       count(*) FILTER (stayed AND new_name) AS name_changed,
       count(*) FILTER (stayed AND new_email) AS email_changed,
       count(*) FILTER (stayed AND new_country) AS country_changed,
       count(*) FILTER (stayed AND (new_name OR new_email OR new_country)
                        AND later_signup IS NOT TRUE) AS silent_changes
FROM compared GROUP BY ALL
