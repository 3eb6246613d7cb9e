WITH docs AS (SELECT DISTINCT id, customer.id AS customer_id FROM (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1)),
counts AS (SELECT customer_id, count(*) AS documents FROM docs WHERE customer_id IS NOT NULL GROUP BY customer_id),
firsts AS (SELECT customer.id AS customer_id, min(loaded_at) AS first_loaded_at FROM purchase_docs
           WHERE customer.id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.documents, f.first_loaded_at
FROM counts c JOIN firsts f ON c.customer_id = f.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM loaded_customers_dim)
