WITH cat AS (
    SELECT trim(product_id, '"') AS product_id, trim(product_brand, '"') AS product_brand, trim(gender, '"') AS gender,
           coalesce(nullif(trim(primary_color, '"'), ''), 'NA') AS primary_color
    FROM product_catalog
),
colours AS (SELECT product_id, min(primary_color) AS primary_color FROM cat GROUP BY product_id),
brands AS (
    SELECT * FROM cat
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_brand NULLS FIRST, gender NULLS FIRST) = 1
)
SELECT transaction_item_id, transaction_id,
       CASE WHEN regexp_matches(transaction_date, '^[0-9]{8}$') THEN CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE) END AS day,
       store_id, f.customer_id, first_name, last_name, email, address, f.product_id, product_brand, gender,
       colours.primary_color, item_price
FROM {transactions_fact} f
LEFT JOIN {customer_current_merge} c ON c.customer_id = f.customer_id
LEFT JOIN colours ON colours.product_id = f.product_id
LEFT JOIN brands ON brands.product_id = f.product_id
