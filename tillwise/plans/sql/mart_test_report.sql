WITH docs AS (SELECT * FROM purchase_docs QUALIFY row_number() OVER (PARTITION BY batch_file, id) = 1),
fact AS (
    SELECT id || '-' || pos AS item, customer.id AS customer_id, items[pos].product_id AS product_id, date, items[pos].price AS price
    FROM (SELECT *, unnest(range(1, len(items) + 1)) AS pos FROM docs)
),
tests AS (
    SELECT 'fact_key_unique' AS test, count(*) OVER (PARTITION BY item) > 1 AS fails FROM fact
    UNION ALL SELECT 'fact_customer_known', customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM loaded_customers_dim) FROM fact
    UNION ALL SELECT 'fact_product_known', product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog) FROM fact
    UNION ALL SELECT 'fact_date_valid', date IS NULL OR NOT regexp_matches(date, '^[0-9]{8}$') OR try_strptime(date, '%Y%m%d') IS NULL FROM fact
    UNION ALL SELECT 'fact_price_filled', price IS NULL FROM fact
    UNION ALL SELECT 'dim_customer_unique', count(*) OVER (PARTITION BY customer_id) > 1 FROM loaded_customers_dim
)
SELECT test, count(*) AS checked, CAST(count_if(fails) AS BIGINT) AS failures, NOT bool_or(fails) AS passed FROM tests GROUP BY test
