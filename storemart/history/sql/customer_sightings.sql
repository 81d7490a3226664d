SELECT *, dense_rank() OVER (ORDER BY extracted_at) AS run,
       json_array(customer_name, email, country)::TEXT AS tracked
FROM (
    SELECT DISTINCT customer_id, extracted_at,
           trim(customer_name, ' ') AS customer_name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date,
           lower(trim(preferred_language, ' ')) AS preferred_language
    FROM customer_extracts)
