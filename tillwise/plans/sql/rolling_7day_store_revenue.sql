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
),
d AS (
    SELECT store_id, CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}$') THEN try_strptime(transaction_date, '%Y%m%d')::DATE END AS day,
           item_price
    FROM fact
),
daily AS (
    SELECT store_id, day, coalesce(sum(item_price), 0) AS rev FROM d
    WHERE store_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT store_id, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1),
cal AS (SELECT s.store_id, CAST(t.day AS DATE) AS day FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day) t)
SELECT c.store_id, c.day, CAST(coalesce(x.rev, 0) AS DECIMAL(20,2)) AS day_revenue,
       CAST((SELECT coalesce(sum(y.rev), 0) FROM daily y WHERE y.store_id = c.store_id AND y.day BETWEEN c.day - 6 AND c.day)
            AS DECIMAL(20,2)) AS revenue_7d
FROM cal c LEFT JOIN daily x ON x.store_id = c.store_id AND x.day = c.day
