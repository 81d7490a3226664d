-- Every customer in every run, whether the extract holds them or not.
-- uses: customer_sightings
SELECT *, tracked IS NOT NULL AS present
FROM (SELECT customer_id, unnest((SELECT list(DISTINCT {'run': run, 'extracted_at': extracted_at})
                                  FROM customer_sightings), recursive := true)
      FROM (SELECT DISTINCT customer_id FROM customer_sightings))
LEFT JOIN customer_sightings USING (customer_id, run, extracted_at)
