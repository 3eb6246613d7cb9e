WITH shop AS (SELECT DISTINCT * FROM shopper_records),
hw AS (SELECT coalesce(max(customer_id), 0) AS h FROM loaded_customers_dim),
cust AS (
    SELECT customer_key, min(seq) AS first_seq FROM shop WHERE customer_key IS NOT NULL GROUP BY customer_key
    UNION ALL
    SELECT customer_key, seq AS first_seq FROM shop WHERE customer_key IS NULL
),
ids AS (SELECT *, (SELECT h FROM hw) + row_number() OVER (ORDER BY first_seq) AS customer_id FROM cust)
SELECT s.seq, s.customer_key, CAST(i.customer_id AS BIGINT) AS customer_id
FROM shop s JOIN ids i ON s.customer_key = i.customer_key
UNION ALL
SELECT first_seq AS seq, customer_key, CAST(customer_id AS BIGINT) FROM ids WHERE customer_key IS NULL
