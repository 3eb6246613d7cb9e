WITH batches AS (
    SELECT batch_file, row_number() OVER (ORDER BY min(loaded_at), batch_file) AS batch_rank
    FROM purchase_docs GROUP BY batch_file
),
one_per_batch AS (
    SELECT DISTINCT ON (batch_file, id) id, date, store_id, items, customer, batch_file
    FROM purchase_docs ORDER BY batch_file, id, loaded_at
),
docs AS (
    SELECT d.id, d.date, d.store_id, d.items, d.customer, b.batch_rank
    FROM one_per_batch d JOIN batches b ON d.batch_file = b.batch_file
),
flat AS (
    SELECT d.id AS transaction_id, d.batch_rank, d.customer.id AS customer_id, d.store_id, d.date AS transaction_date,
           u.pos AS n, d.items[u.pos].product_id AS product_id,
           CAST(d.items[u.pos].price AS DECIMAL(10,2)) AS item_price
    FROM docs d, LATERAL (SELECT unnest(range(1, len(d.items) + 1)) AS pos) u
    WHERE len(d.items) > 0
),
fact_rows AS (
    SELECT transaction_id || '-' || CAST(n AS VARCHAR) AS transaction_item_id, transaction_id, customer_id,
           CAST(store_id AS INTEGER) AS store_id, transaction_date, product_id, item_price,
           CAST(sum(item_price) OVER (PARTITION BY batch_rank, transaction_id) AS DECIMAL(20,2)) AS total_price,
           batch_rank
    FROM flat
),
firsts AS (SELECT transaction_item_id, min(batch_rank) AS first_rank FROM fact_rows GROUP BY transaction_item_id)
SELECT f.transaction_item_id, f.transaction_id, f.customer_id, f.store_id, f.transaction_date, f.product_id,
       f.item_price, f.total_price
FROM fact_rows f JOIN firsts x ON f.transaction_item_id = x.transaction_item_id AND f.batch_rank = x.first_rank
