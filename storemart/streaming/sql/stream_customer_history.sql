-- uses: batch_file_load
WITH seen AS (
    SELECT customer_id, batch_timestamp, trim(customer_name, ' ') AS customer_name,
           lower(trim(email, ' ')) AS email, upper(trim(country, ' ')) AS country
    FROM batch_file_load
    WHERE dataset = 'customers' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, batch_timestamp ORDER BY file_id DESC, record_pos DESC) = 1
), changes AS (
    SELECT *, json_array(customer_name, email, country)::TEXT AS tracked FROM seen
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customer_id ORDER BY batch_timestamp)
)
SELECT customer_id, batch_timestamp AS valid_from,
       lead(batch_timestamp) OVER (PARTITION BY customer_id ORDER BY batch_timestamp) AS valid_to,
       customer_name, email, country
FROM changes
