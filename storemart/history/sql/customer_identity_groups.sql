WITH RECURSIVE held AS (
    SELECT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers
    UNION SELECT customer_id, lower(trim(email, ' ')) FROM customer_extracts
), personal AS (
    SELECT * FROM held WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 10
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM personal AS a JOIN personal AS b USING (address)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM held
    UNION SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
