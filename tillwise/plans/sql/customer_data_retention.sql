WITH seen AS (
    SELECT DISTINCT customer.id AS id FROM purchase_docs
    WHERE loaded_at >= (SELECT max(loaded_at) FROM purchase_docs) - INTERVAL 8760 HOURS AND customer.id IS NOT NULL
)
SELECT customer_id, CASE WHEN id IS NOT NULL THEN first_name END AS first_name, CASE WHEN id IS NOT NULL THEN last_name END AS last_name,
       CASE WHEN id IS NOT NULL THEN email END AS email, CASE WHEN id IS NOT NULL THEN phone END AS phone,
       CASE WHEN id IS NOT NULL THEN extension END AS extension, CASE WHEN id IS NOT NULL THEN address END AS address,
       CASE WHEN id IS NOT NULL THEN card_number END AS card_number
FROM {customers_dim_append} LEFT JOIN seen ON id = customer_id
