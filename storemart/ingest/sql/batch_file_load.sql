-- uses: good_batch_files
WITH elements AS (
    SELECT file_id, dataset, batch_timestamp, unnest(records) AS r,
           unnest(range(len(records)))::INT AS record_pos
    FROM (SELECT *, (batch -> dataset)::JSON[] AS records
          FROM (SELECT *, unnest(['orders', 'order_items', 'customers', 'products']) AS dataset
                FROM good_batch_files))
)
SELECT file_id, dataset, record_pos, batch_timestamp,
       (r ->> 'order_id')::BIGINT AS order_id, (r ->> 'customer_id')::BIGINT AS customer_id,
       try_cast(regexp_extract(r ->> 'order_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
       r ->> 'status' AS status, r ->> 'region' AS region, r ->> 'currency' AS currency,
       (r ->> 'order_item_id')::BIGINT AS order_item_id, (r ->> 'product_id')::BIGINT AS product_id,
       (r ->> 'quantity')::INT AS quantity, (r ->> 'unit_price_cents')::INT AS unit_price_cents,
       r ->> 'customer_name' AS customer_name, r ->> 'email' AS email, r ->> 'country' AS country,
       try_cast(regexp_extract(r ->> 'signup_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
       r ->> 'preferred_language' AS preferred_language, r ->> 'product_name' AS product_name,
       r ->> 'category' AS category, r ->> 'subcategory' AS subcategory
FROM elements
