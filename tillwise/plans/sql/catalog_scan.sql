WITH s AS (
    SELECT trim(product_id, '"') AS product_id, trim(product_name, '"') AS product_name,
           trim(product_brand, '"') AS product_brand, trim(gender, '"') AS gender,
           trim(price_inr, '"') AS price_inr, trim(num_images, '"') AS num_images,
           trim(description, '"') AS description, trim(primary_color, '"') AS primary_color
    FROM product_catalog
)
SELECT product_id, product_name, product_brand, gender, price_inr, num_images, description,
       CASE WHEN primary_color IS NULL OR primary_color = '' OR primary_color = 'NA' THEN 'NA' ELSE primary_color END
           AS primary_color,
       CASE WHEN regexp_matches(price_inr, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN CAST(trim(price_inr) AS DOUBLE) END AS price
FROM s
