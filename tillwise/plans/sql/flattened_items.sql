WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
)
SELECT d.id AS transaction_id, d.customer.id AS customer_id, CAST(d.store_id AS INTEGER) AS store_id,
       d.date AS transaction_date, CAST(u.pos - 1 AS INTEGER) AS item_id,
       d.items[u.pos].product_id AS product_id,
       CAST(d.items[u.pos].price AS DECIMAL(10,2)) AS item_price
FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
WHERE len(d.items) > 0
