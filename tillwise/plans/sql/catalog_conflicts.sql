WITH c AS (
    SELECT trim(product_id, '"') AS product_id,
           CASE WHEN regexp_matches(trim(price_inr, '"'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
                THEN CAST(trim(trim(price_inr, '"')) AS DOUBLE) END AS price
    FROM product_catalog
)
SELECT product_id, count(*) AS listings,
       coalesce(list_sort(list_distinct(list(price) FILTER (WHERE price IS NOT NULL))), []::DOUBLE[]) AS prices,
       count(DISTINCT price) > 1 AS price_conflict
FROM c GROUP BY product_id HAVING count(*) > 1
