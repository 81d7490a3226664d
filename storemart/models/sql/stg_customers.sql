SELECT customer_id,
       trim(customer_name, ' ') AS customer_name,
       lower(trim(email, ' ')) AS email,
       upper(trim(country, ' ')) AS country,
       signup_date,
       lower(trim(preferred_language, ' ')) AS preferred_language,
       (DATE '2026-03-31' - signup_date)::INT AS account_age_days
FROM raw_customers
