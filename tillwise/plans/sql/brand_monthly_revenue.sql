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
cat AS (
    SELECT product_id, min(primary_color) AS primary_color,
           arg_min({'b': product_brand, 'g': gender}, {'b0': product_brand IS NOT NULL, 'b': product_brand, 'g0': gender IS NOT NULL, 'g': gender}) AS bg
    FROM (
        SELECT trim(product_id, '"') AS product_id, trim(product_brand, '"') AS product_brand, trim(gender, '"') AS gender,
               CASE WHEN trim(primary_color, '"') IS NULL OR trim(primary_color, '"') IN ('', 'NA') THEN 'NA'
                    ELSE trim(primary_color, '"') END AS primary_color
        FROM product_catalog
    ) GROUP BY product_id
)
SELECT strftime(CASE WHEN regexp_matches(f.transaction_date, '^[0-9]{8}$') THEN try_strptime(f.transaction_date, '%Y%m%d')::DATE END, '%Y-%m') AS month,
       c.bg.b AS product_brand, c.bg.g AS gender, count(*) AS units, CAST(sum(f.item_price) AS DECIMAL(20,2)) AS revenue
FROM fact f LEFT JOIN cat c ON f.product_id = c.product_id
WHERE CASE WHEN regexp_matches(f.transaction_date, '^[0-9]{8}$') THEN try_strptime(f.transaction_date, '%Y%m%d')::DATE END IS NOT NULL
GROUP BY 1, 2, 3
