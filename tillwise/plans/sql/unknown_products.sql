WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
),
elems AS (
    SELECT d.id, d.items[u.pos].product_id AS product_id, CAST(d.items[u.pos].price AS DECIMAL(10,2)) AS price
    FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
)
SELECT product_id, count(*) AS lines, count(DISTINCT id) AS transactions, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM elems
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id
