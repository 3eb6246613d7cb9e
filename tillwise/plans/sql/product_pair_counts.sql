WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
p AS (SELECT DISTINCT d.id, e.product_id FROM docs d, unnest(d.items) AS t(e) WHERE e.product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM p a JOIN p b ON a.id = b.id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
