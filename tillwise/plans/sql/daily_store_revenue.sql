WITH fact AS (
WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_file) AS rn FROM purchase_docs
    ) WHERE rn = 1
), flat AS (
    SELECT d.id AS transaction_id, d.customer.id AS customer_id, d.store_id,
           d.date AS transaction_date, u.pos - 1 AS item_id,
           d.items[u.pos].product_id AS product_id,
           CAST(d.items[u.pos].price AS DECIMAL(10,2)) AS item_price
    FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
    WHERE len(d.items) > 0
)
SELECT transaction_id || '-' || CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY item_id) AS VARCHAR) AS transaction_item_id,
       transaction_id, customer_id, CAST(store_id AS INTEGER) AS store_id, transaction_date, product_id, item_price,
       CAST(sum(item_price) OVER (PARTITION BY transaction_id) AS DECIMAL(20,2)) AS total_price
FROM flat
)
SELECT transaction_date, store_id, count(DISTINCT transaction_id) AS transactions, count(*) AS items,
       CAST(sum(item_price) AS DECIMAL(20,2)) AS revenue
FROM fact GROUP BY transaction_date, store_id
