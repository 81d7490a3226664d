WITH layouts (dataset, names) AS (VALUES
    ('raw_orders', ['order_id', 'customer_id', 'order_date', 'status', 'region', 'currency']),
    ('raw_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price_cents']),
    ('raw_customers',
     ['customer_id', 'customer_name', 'email', 'country', 'signup_date', 'preferred_language']),
    ('raw_products', ['product_id', 'product_name', 'category', 'subcategory', 'unit_price_cents'])
), split AS (
    SELECT line_id, dataset, names,
           regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM csv_lines JOIN layouts USING (dataset)
    WHERE line_no <> 1 AND csv_text <> ''
), fields AS (
    SELECT line_id, dataset, miscounted, name,
           nullif(if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part), '') AS text,
           CASE WHEN text IS NULL THEN true
                WHEN suffix(name, '_id')
                    THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN name IN ('quantity', 'unit_price_cents')
                    THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NOT NULL
                WHEN suffix(name, '_date')
                    THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                         AND ifnull(year(try_cast(text AS DATE)) > 0, false)
                ELSE true END AS fits
    FROM (SELECT line_id, dataset, len(names) <> len(parts) AS miscounted,
                 unnest(names) AS name, unnest(parts) AS part
          FROM split)
), judged AS (
    SELECT line_id, dataset,
           CASE WHEN bool_or(miscounted) THEN 'field_count'
                WHEN bool_and(fits) THEN 'loaded'
                ELSE 'bad_value' END AS outcome,
           if(outcome = 'loaded', map_from_entries(list((name, text)) FILTER (NOT miscounted)), NULL) AS v
    FROM fields GROUP BY 1, 2
)
SELECT line_id, dataset, outcome,
       v['order_id']::BIGINT AS order_id, v['customer_id']::BIGINT AS customer_id,
       v['order_date']::DATE AS order_date,
       v['status'] AS status, v['region'] AS region, v['currency'] AS currency,
       v['order_item_id']::BIGINT AS order_item_id, v['product_id']::BIGINT AS product_id,
       v['quantity']::INT AS quantity, v['unit_price_cents']::INT AS unit_price_cents,
       v['customer_name'] AS customer_name, v['email'] AS email, v['country'] AS country,
       v['signup_date']::DATE AS signup_date, v['preferred_language'] AS preferred_language,
       v['product_name'] AS product_name, v['category'] AS category, v['subcategory'] AS subcategory
FROM judged
